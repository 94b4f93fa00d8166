"""Cheapest edits that turn a sequence of roles into a conversation.

A conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn. Rows are read one after another in one of four states, which tell
the role of the last turn kept. A node is a row still to be read in some state; edits
are arcs between nodes:

* ``D`` deletes the row, for 3,
* ``I`` inserts a turn of the role that is due before the row, for 2,
* ``K`` keeps the row, for nothing,
* ``R`` keeps it under the role that is due, for 2.

Keeping a row that breaks off costs 1 more. Costs are found by doubling: matrices of
the costs from state to state over 1, 2, 4, ... rows. Nodes are then ranked by the
least strings of 1, 2, 4, ... edits that begin there, and every node points to the
arc with the least letter and, after it, the least rank.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
LETTERS = np.array(["D", "I", "K", "R"])
DELETE, INSERT, KEEP, CHANGE = range(4)
NEVER = 1 << 40
#: Cost of ending in each state.
FINISHED = np.array([0, NEVER, NEVER, 0])
#: The state after a turn of the role that is due in each state.
_DUE = np.array([USER, USER, ASSISTANT, USER])
#: By the role of a row (0: none of the three) and the state: the state after keeping it, or -1.
_KEPT = np.array([[-1] * 4, [SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1]])


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least costs from state to state over two stretches."""
    return np.min(first[..., :, :, None] + second[..., None, :, :], axis=-2)


def _inserted() -> np.ndarray:
    once = np.full((4, 4), NEVER)
    once[range(4), range(4)], once[range(4), _DUE] = 0, 2
    return _then(once, once)


def rank_nodes(source: np.ndarray, letter: np.ndarray, target: np.ndarray, nodes: int) -> np.ndarray:
    """Rank of every node by the least string of letters on a path from it to a node without arcs.

    Arcs may not form circles. ``letter`` counts from 0, and a string comes before those that it begins.
    """
    none = np.iinfo(np.int64).max // 2
    rank = np.full(nodes, none)
    np.minimum.at(rank, source, letter + 1)
    ends = np.flatnonzero(rank == none)
    rank[ends] = 0
    least = letter + 1 == rank[source]
    # Where the least strings of the current length lead to; several places if letters repeat.
    start, end = np.concatenate([source[least], ends]), np.concatenate([target[least], ends])
    while True:
        follows = np.full(nodes, none)
        np.minimum.at(follows, start, rank[end])
        best = rank[end] == follows[start]
        start, end = start[best], end[best]
        finished = not rank[end].any()
        order = np.argsort(start, kind="stable")
        counts = np.bincount(start, minlength=nodes)
        offsets = np.cumsum(counts) - counts
        rank = np.unique(rank * (rank.max() + 1) + follows, return_inverse=True)[1]
        if finished:
            return rank
        times = counts[end]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        start, end = np.repeat(start, times), end[order[np.repeat(offsets[end], times) + within]]
        start, end = np.divmod(np.unique(start * nodes + end), nodes)


class Paths:
    """Cheapest edits of pieces of conversations that follow each other.

    ``sizes`` are the pieces' numbers of rows. For every row, ``role`` is its state if
    kept, 0 for other roles; ``doomed`` rows must be deleted, ``broken`` ones break off.
    """

    def __init__(self, sizes: np.ndarray, role: np.ndarray, doomed: np.ndarray, broken: np.ndarray):
        # Each piece has one more layer of nodes, behind its last row.
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        self._piece = np.repeat(np.arange(len(sizes)), sizes + 1)
        layers = len(self._piece)
        self.is_row = np.ones(layers, bool)
        self.is_row[self.last] = False
        at, state = np.arange(layers)[:, None], np.arange(4)[None, :]
        role, doomed, broken = (self._spread(of_row)[:, None] for of_row in (role, doomed, broken))
        kept, row = _KEPT[role, state], self.is_row[:, None]
        self._cost = np.stack(np.broadcast_arrays(
            np.where(row, 3, NEVER), 2, np.where(row & (doomed == 0) & (kept >= 0), broken, NEVER),
            np.where(row & (doomed == 0), 2 + broken, NEVER)), axis=2)
        self._target = 4 * np.stack(np.broadcast_arrays(at + 1, at, at + 1, at + 1), axis=2) + np.stack(
            np.broadcast_arrays(state, _DUE[state], kept, _DUE[state]), axis=2)
        self._target = np.where(self._cost < NEVER, self._target, 0).reshape(layers, 4, 4)

    def _spread(self, of_row: np.ndarray) -> np.ndarray:
        spread = np.zeros(len(self.is_row), np.int64)
        spread[self.is_row] = of_row
        return spread

    @cached_property
    def spans(self) -> np.ndarray:
        """Least costs from each state before a layer to each state behind its piece."""
        step = np.full((len(self.is_row), 4, 4), NEVER)
        layer, state = np.indices(self._cost.shape[:2])
        for edit in (DELETE, KEEP, CHANGE):
            to = self._target[..., edit] % 4
            step[layer, state, to] = np.minimum(step[layer, state, to], self._cost[..., edit])
        step[self.last] = np.where(np.eye(4, dtype=bool), 0, NEVER)
        spans, length = np.minimum(_then(_inserted(), step), NEVER), 1
        while length <= np.max(self.last - self.first):
            more = np.flatnonzero(self._piece[length:] == self._piece[:-length])
            spans[more] = np.minimum(_then(spans[more], spans[more + length]), NEVER)
            length *= 2
        return spans

    def choose(self, after: np.ndarray) -> None:
        """Fix the edits, given the cost ``after`` each piece of going on in each state."""
        self.remaining = np.min(self.spans + after[self._piece][:, None, :], axis=2)
        cheapest = self._cost + self.remaining.reshape(-1)[self._target] == self.remaining[..., None]
        cheapest &= (self._cost < NEVER) & (self.remaining < NEVER)[..., None]
        cheapest[self.last] &= (self.remaining[self.last] != after)[..., None]
        cheapest, nodes = cheapest.reshape(-1, 4), self.remaining.size
        source, letter = np.nonzero(cheapest)
        target = self._target.reshape(-1, 4)[source, letter]
        rank = rank_nodes(source, letter, target, nodes)
        order = np.lexsort((rank[target], letter, source))
        source, chosen = np.unique(source[order], return_index=True)
        self.edit, pointer = np.full(nodes, -1), np.arange(nodes)
        self.edit[source], pointer[source] = letter[order][chosen], target[order][chosen]
        self._pointers = [pointer]
        while (pointer[pointer] != pointer).any():
            pointer = pointer[pointer]
            self._pointers.append(pointer)

    def walk(self, starts: np.ndarray) -> np.ndarray:
        """All nodes with an edit on the paths from some nodes of different pieces."""
        found = starts[self.edit[starts] >= 0]
        for pointer in reversed(self._pointers):
            further = pointer[found]
            found = np.concatenate([found, further[self.edit[further] >= 0]])
        return np.unique(found)

    def end(self, starts: np.ndarray) -> np.ndarray:
        """States in which the paths from some nodes leave their pieces."""
        return self._pointers[-1][starts] % 4

    def after_edit(self, nodes: np.ndarray) -> np.ndarray:
        """States after the edits of some nodes."""
        return self._pointers[0][nodes] % 4
