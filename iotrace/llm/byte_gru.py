"""A bidirectional gated recurrent network over bytes, in numpy.

One network reads a byte string forwards, another backwards; from both states it
gives every position a probability for each class. Strings are handled in groups of
equal length, so no group needs padding.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_weights(classes: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Random weights; a direction's three blocks are its reset gate, update gate and candidate state."""
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = {"out": draw(2 * hidden, classes, scale=hidden**-0.5), "out_bias": np.zeros(classes, np.float32)}
    for way in ("forward", "backward"):
        weights[f"{way}_bytes"] = draw(256, 3 * hidden, scale=0.3)
        weights[f"{way}_state"] = draw(hidden, 3 * hidden, scale=hidden**-0.5)
    return weights


def _read(strings: np.ndarray, by_byte: np.ndarray, by_state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each byte, and what the way back through time needs."""
    size = by_state.shape[0]
    state, states, steps = np.zeros((len(strings), size), np.float32), [], []
    for column in strings.T:
        inputs, recurrent = by_byte[column], state @ by_state
        gates = _sigmoid(inputs[:, :2 * size] + recurrent[:, :2 * size])
        reset, update = gates[:, :size], gates[:, size:]
        candidate = np.tanh(inputs[:, 2 * size:] + reset * recurrent[:, 2 * size:])
        steps.append((state, reset, update, candidate, recurrent[:, 2 * size:]))
        state = candidate + update * (state - candidate)
        states.append(state)
    return np.stack(states, axis=1), steps


def _way_back(strings: np.ndarray, steps: list[tuple], by_state: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of both weight blocks by backpropagation through time."""
    state_gradient, carried, inputs = np.zeros_like(by_state), 0, []
    for t in reversed(range(len(steps))):
        state, reset, update, candidate, recurrent = steps[t]
        error = errors[:, t] + carried
        to_candidate = error * (1 - update) * (1 - candidate**2)
        to_update = error * (state - candidate) * update * (1 - update)
        to_reset = to_candidate * recurrent * reset * (1 - reset)
        to_recurrent = np.concatenate([to_reset, to_update, to_candidate * reset], axis=1)
        state_gradient += state.T @ to_recurrent
        carried = error * update + to_recurrent @ by_state.T
        inputs.append(np.concatenate([to_reset, to_update, to_candidate], axis=1))
    chosen = np.eye(256, dtype=np.float32)[strings.T[::-1].ravel()]
    return chosen.T @ np.concatenate(inputs), state_gradient


def position_probabilities(weights: Weights, strings: np.ndarray) -> np.ndarray:
    """Class probabilities of every position (string, position, class)."""
    return _classify(weights, strings)[0]


def _classify(weights: Weights, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    ahead, ahead_steps = _read(strings, weights["forward_bytes"], weights["forward_state"])
    back, back_steps = _read(strings[:, ::-1], weights["backward_bytes"], weights["backward_state"])
    states = np.concatenate([ahead, back[:, ::-1]], axis=2)
    scores = states @ weights["out"] + weights["out_bias"]
    odds = np.exp(scores - scores.max(axis=2, keepdims=True))
    return odds / odds.sum(axis=2, keepdims=True), states, (ahead_steps, back_steps)


def gradients(weights: Weights, strings: np.ndarray, classes: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions, and its gradient by weight."""
    probabilities, states, (ahead_steps, back_steps) = _classify(weights, strings)
    rows, hidden = np.arange(len(strings)), states.shape[2] // 2
    loss = -np.log(probabilities[rows, :, classes] + 1e-9).mean()
    error = probabilities.copy()
    error[rows, :, classes] -= 1
    error /= strings.size
    to_states = error @ weights["out"].T
    found = {"out": np.einsum("sth,stc->hc", states, error), "out_bias": error.sum(axis=(0, 1))}
    found["forward_bytes"], found["forward_state"] = _way_back(
        strings, ahead_steps, weights["forward_state"], to_states[:, :, :hidden])
    found["backward_bytes"], found["backward_state"] = _way_back(
        strings[:, ::-1], back_steps, weights["backward_state"], to_states[:, ::-1, hidden:])
    return float(loss), found


def train(strings: list[bytes], labels: np.ndarray, classes: int, hidden: int = 16, steps: int = 400,
          batch: int = 256, rate: float = 0.02, seed: int = 7) -> Weights:
    """Fit the network by Adam to strings of which every position has the string's label.

    A step draws strings of one length, lengths by the positions they hold and
    classes evenly.
    """
    rng = np.random.default_rng(seed)
    weights = new_weights(classes, hidden, rng)
    mean, square = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    sizes = np.array([len(s) for s in strings])
    share = 1 / np.bincount(labels, minlength=classes)[labels]
    lengths = np.unique(sizes)
    groups = [np.flatnonzero(sizes == n) for n in lengths]
    matrices = [np.frombuffer(b"".join(strings[i] for i in group), np.uint8).reshape(len(group), -1) for group in groups]
    by_length = np.array([share[group].sum() for group in groups]) * lengths
    for step in range(1, steps + 1):
        k = rng.choice(len(groups), p=by_length / by_length.sum())
        weight = share[groups[k]]
        drawn = rng.choice(len(groups[k]), batch, p=weight / weight.sum())
        _, found = gradients(weights, matrices[k][drawn], labels[groups[k][drawn]])
        for name, gradient in found.items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient**2 - square[name])
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return weights
