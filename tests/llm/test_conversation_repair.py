"""Repaired conversations, against a search over all edits one by one."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from iotrace.llm import conversation_repair, turn_paths

def cheapest_edits(rows):
    """Cost and least letters of the edits, from (initial, must go, breaks off) of each row."""
    open_paths, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(open_paths)
        if at == len(rows) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(open_paths, (cost + 2, edits + "I", at, due))
        if at < len(rows):
            initial, doomed, broken = rows[at]
            heapq.heappush(open_paths, (cost + 3, edits + "D", at + 1, last))
            if not doomed:
                heapq.heappush(open_paths, (cost + 2 + broken, edits + "R", at + 1, due))
                if (last, initial) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                    heapq.heappush(open_paths, (cost + broken, edits + "K", at + 1, initial))


def expected_report(key, rows):
    rows = sorted(((turn, role or " ", text or " ") for turn, role, text in rows), key=lambda row: (row[0] is not None, row[0] or 0))
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest_edits([(row[1][0], fault in ("blank", "duplicate"), fault == "truncated") for row, fault in zip(rows, faults)])
    left, repaired = iter(rows), []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit in "IR":
            role = "assistant" if repaired and repaired[-1][0] == "u" else "user"
        if edit != "D":
            repaired.append(f"{role}:{text}")
    return (key, gaps, *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


@pytest.mark.parametrize("block_rows", [5, 16_384])
def test_repair_equals_search_over_all_edits(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block_rows)
    draw = random.Random(4)
    # Made-up turns with every fault: blank, repeated, cut off, without a role or number, under an unknown role.
    texts, roles = ["Yes.", "No?", "and then", "Well!  ", "", " \n", None], ["user", "assistant"] * 3 + ["system", "tool", None]
    conversations = {key: [(turn if draw.random() < 0.95 else None, draw.choice(roles), f"{draw.choice(['', turn])}{text}" if (
        text := draw.choice(texts)) else text) for turn in draw.sample(range(40), draw.choice([1, 2, 5, 9, 23]))] for key in range(60)}
    conversations[None] = [(0, "system", "Be kind."), (1, "user", "Hello."), (2, "assistant", "Hello.")]
    rows = [(key, *row) for key, turns in conversations.items() for row in turns]
    # Rows without a number keep the order of the table.
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    asked = spark.createDataFrame([(key,) for key in [*conversations, 99, 99]], "conv_id long")
    found = {tuple(row) for row in conversation_repair.repair_report(df, asked).collect()}
    assert found == {expected_report(key, turns) for key, turns in conversations.items()} | {expected_report(99, [])}


def test_repaired_turns_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string, at int")
    assert conversation_repair.repair_conversations(empty).columns == ["conversation", "at", "role", "text"]
    assert conversation_repair.repair_conversations(empty).isEmpty()


def test_ranks_order_nodes_by_their_least_strings():
    draw = random.Random(6)
    for _ in range(100):
        nodes = draw.randint(2, 12)
        arcs = [(v, draw.randrange(2), draw.randrange(v + 1, nodes)) for v in range(nodes - 1) for _ in range(draw.randint(0, 3))]
        least = [""] * nodes
        for v in reversed(range(nodes)):
            least[v] = min((f"{letter}{least[to]}" for start, letter, to in arcs if start == v), default="")
        source, letter, target = np.array(arcs or [(0, 0, 1)]).T
        if arcs:
            ranks = turn_paths.rank_nodes(source, letter, target, nodes)
            assert list(ranks) == [sorted(set(least)).index(string) for string in least]
