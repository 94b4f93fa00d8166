"""Repairing conversations whose turns are missing, repeated, blank or under a wrong role.

Every conversation gets the cheapest edits after which it is one (see ``turn_paths``);
of equally cheap ones, those whose letters come first in the alphabet. Turns are put in
one order and cut into blocks, so a conversation of any length is spread over many
tasks. A block needs to know of a conversation that goes on beyond it only what each
state costs there, and in which state it was entered; both are summed up per block.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iotrace.llm.storage import stored
from iotrace.llm.turn_paths import FINISHED, LETTERS, START, Paths
from iotrace.operators.ordering import with_global_position

BLOCK_ROWS = 16_384
INITIALS = "sua"
ROLES = {2: "user", 3: "assistant"}
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
_WORD = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``rows`` (``conversation``, ``turn``, ``role``, ``text``, ``row``) without text, in order, with what is wrong with each.

    ``fault`` is ``blank``, ``duplicate`` (same role and text as an earlier turn),
    ``truncated`` (no full stop, exclamation or question mark at the end) or null.
    """
    light = rows.select("conversation", "turn", "role", "row", F.sha2("text", 256).alias("content"),
                        (~F.col("text").rlike(_WORD)).alias("blank"), (~F.col("text").rlike(_ENDED)).alias("broken"))
    again = (light.groupBy("conversation", "role", "content").agg(
        F.min(F.struct("turn", "row"))["row"].alias("first"), F.count(F.lit(1)).alias("uses")).filter("uses > 1")
        .select(F.col("conversation").alias("_conversation"), F.col("role").alias("_role"), F.col("content").alias("_content"), "first"))
    same = (F.col("conversation").eqNullSafe(F.col("_conversation")) & (F.col("role") == F.col("_role"))
            & (F.col("content") == F.col("_content")))
    fault = F.when(F.col("blank"), "blank").when(F.col("row") != F.col("first"), "duplicate").when(F.col("broken"), "truncated")
    marked = light.join(again, same, "left").select(
        "conversation", "turn", "row", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    placed = with_global_position(marked, [F.col("conversation"), F.col("turn"), F.col("row")])
    return stored(placed.withColumn("block", F.floor(F.col("position") / BLOCK_ROWS)), "turns")


def _pieces(turns: pa.Table) -> tuple[pa.Table, list, Paths]:
    """A block in order, the conversations of its pieces, and their paths."""
    turns = turns.sort_by("position")
    found = [(conversation, sum(1 for _ in same)) for conversation, same in groupby(turns.column("conversation").to_pylist())]
    faults = np.array(turns.column("fault").to_pylist(), object)
    roles = np.array([INITIALS.find(initial or " ") + 1 for initial in turns.column("initial").to_pylist()])
    return turns, [conversation for conversation, _ in found], Paths(
        np.array([size for _, size in found]), roles, np.isin(faults, ["blank", "duplicate"]), (faults == "truncated").astype(np.int64))


def _edge_costs(turns: pa.Table) -> pa.Table:
    """Costs from state to state over the first and the last piece of a block."""
    turns, conversations, paths = _pieces(turns)
    edges = sorted({0, len(conversations) - 1})
    return pa.table({
        "conversation": pa.array([conversations[i] for i in edges], turns.schema.field("conversation").type),
        "block": turns.column("block")[:len(edges)], "costs": pa.array([paths.spans[paths.first[i]].ravel().tolist() for i in edges])})


def _costs_beyond(pieces: pa.Table) -> pa.Table:
    """For each piece of one conversation, the cost of what follows it by state, and whether another precedes it."""
    pieces, after, found = pieces.sort_by("block"), FINISHED, []
    for costs in reversed(pieces.column("costs").to_pylist()):
        found.append(after.tolist())
        after = np.min(np.reshape(costs, (4, 4)) + after, axis=1)
    return pa.table({"block": pieces.column("block"), "conversation": pieces.column("conversation"),
                     "after": pa.array(found[::-1]), "carried": pa.array([i > 0 for i in range(len(found))])})


def _edits(turns: pa.Table, beyond: pa.Table) -> pa.Table:
    """The edits of a block; for a piece carried over from the block before, those for each state it may be entered in.

    Such a state is told apart by ``entry``. A line without an edit tells in which
    ``state`` a piece that has others before or behind it is left.
    """
    turns, conversations, paths = _pieces(turns)
    after, carried, shared = np.tile(FINISHED, (len(conversations), 1)), False, []
    for piece in beyond.to_pylist():
        at = 0 if conversations[0] == piece["conversation"] else len(conversations) - 1
        after[at], carried = piece["after"], carried or piece["carried"]
        shared.append(at)
    paths.choose(after)
    row_of_layer = np.cumsum(paths.is_row) - 1
    lines = []
    for entry in range(4 if carried else 1):
        starts = 4 * paths.first + START
        starts = starts if not entry else starts[:1] + entry
        nodes = paths.walk(starts)
        layer, edit = nodes // 4, paths.edit[nodes]
        piece = np.searchsorted(paths.last, layer)
        own = LETTERS[edit] != "I"
        lines.append(pa.table({
            "piece": piece, "carried": carried & (piece == 0), "entry": np.full(len(nodes), entry),
            "row": pa.array(row_of_layer[layer], mask=~own), "place": layer, "left": paths.remaining.reshape(-1)[nodes],
            "edit": pa.array(LETTERS[edit].tolist(), pa.string()), "state": paths.after_edit(nodes)}))
        ends = np.array([at for at in sorted(set(shared)) if at == 0 or not entry], np.int64)
        lines.append(pa.table({
            "piece": ends, "carried": carried & (ends == 0), "entry": np.full(len(ends), entry),
            "row": pa.nulls(len(ends), pa.int64()), "place": ends, "left": ends,
            "edit": pa.nulls(len(ends), pa.string()), "state": paths.end(4 * paths.first[ends] + entry)}))
    lines = pa.concat_tables(lines)
    of_piece = pa.array(conversations, turns.schema.field("conversation").type)
    return pa.table({
        "conversation": of_piece.take(lines.column("piece").combine_chunks()), "block": pa.repeat(turns.column("block")[0], len(lines)),
        **{name: lines.column(name) for name in ("carried", "entry", "place", "left", "edit", "state")},
        **{name: turns.column(name).take(lines.column("row")) for name in ("row", "fault")}})


def _entries(pieces: pa.Table) -> pa.Table:
    """In which state the pieces of one conversation are entered, each where the one before is left."""
    state, found = START, []
    for block, lines in groupby(pieces.sort_by("block").to_pylist(), key=lambda line: line["block"]):
        found.append((block, state))
        state = next(line["state"] for line in lines if line["entry"] == state)
    blocks, states = zip(*found[1:], strict=True) if found[1:] else ((), ())
    return pa.table({"entered_block": pa.array(blocks, pa.int64()), "entered": pa.array(states, pa.int64())})


def turn_edits(turns: DataFrame) -> DataFrame:
    """The edits for ``ordered_turns``: ``conversation``, ``at`` (their order), ``edit``, ``state`` after it, ``row`` and ``fault``.

    ``row`` and ``fault`` are null for inserted turns.
    """
    key = turns.schema["conversation"].dataType.simpleString()
    edges = turns.groupBy("block").applyInArrow(_edge_costs, f"conversation {key}, block long, costs array<long>")
    beyond = edges.groupBy("conversation").applyInArrow(
        _costs_beyond, f"block long, conversation {key}, after array<long>, carried boolean")
    edits = stored(turns.groupBy("block").cogroup(beyond.groupBy("block")).applyInArrow(
        _edits, f"conversation {key}, block long, carried boolean, entry long, place long, left long, edit string, state long, "
                "row long, fault string"), "edits")
    entries = edits.filter("edit IS NULL").groupBy("conversation").applyInArrow(_entries, "entered_block long, entered long")
    taken = ~F.col("carried") | (F.col("entry") == F.col("entered"))
    return edits.filter("edit IS NOT NULL").join(entries, F.col("block") == F.col("entered_block"), "left").filter(taken).select(
        "conversation", F.struct("block", "place", (-F.col("left")).alias("step")).alias("at"), "edit", "state", "row", "fault")


def numbered(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns that repairing needs, stored, with a number for each row. A null role or text becomes a space."""
    return stored(df.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("row")), "conversations")


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """``conversation``, ``at``, ``role`` and ``text`` of every turn after the edits."""
    due = F.when(F.col("state") == 2, ROLES[2]).otherwise(ROLES[3])
    kept = edits.filter("edit IN ('K', 'R')").join(rows.select("row", "role", "text"), "row").select(
        "conversation", "at", F.when(F.col("edit") == "R", due).otherwise(F.col("role")).alias("role"), "text")
    return kept.unionByName(edits.filter("edit = 'I'").select("conversation", "at", due.alias("role"), F.lit("").alias("text")))


def repair_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every turn of the repaired conversations: ``conversation``, ``at`` (sorts its turns), ``role`` and ``text``.

    Turns are read by number, those without one first and equal ones as they stand in
    the table. Blank and repeated turns are deleted, null roles and texts are blank.
    Rows without a conversation form one of their own. Other columns are ignored. A
    conversation of which nothing is left has no rows.
    """
    rows = numbered(df, conversation, turn, role, text)
    return repaired_turns(rows, turn_edits(ordered_turns(rows)))


def _illegal_pairs(turns: DataFrame) -> DataFrame:
    """``turns`` with ``illegal``: whether this role cannot follow that of the turn before in its conversation."""
    own = F.struct("conversation", "initial")
    behind = turns.groupBy((F.col("block") + 1).alias("next_block")).agg(F.max_by(own, "position").alias("behind"))
    in_block = F.lag(own).over(Window.partitionBy("block").orderBy("position"))
    before = F.coalesce("before", "behind")
    pair = F.concat(before["initial"], "initial")
    return (turns.withColumn("before", in_block).join(behind, F.col("block") == F.col("next_block"), "left")
            .withColumn("illegal", before.isNotNull() & before["conversation"].eqNullSafe(F.col("conversation"))
                        & ~F.coalesce(pair, F.lit("")).isin("su", "ua", "au")))


def repair_report(df: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations`` (``conv_id``), what its repair costs, and digests of the result.

    ``audit`` has the letter of every edit in order: D for deleted, I for inserted, K
    for kept, R for a changed role. Conversations without rows in ``df`` have zeros.
    """
    rows = numbered(df, "conv_id", "turn", "role", "text")
    turns = ordered_turns(rows)
    edits = stored(turn_edits(turns), "chosen-edits")
    faults = _illegal_pairs(turns).groupBy("conversation").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    in_order = lambda value: F.transform(F.array_sort(F.collect_list(F.struct("at", value.alias("value")))), lambda x: x["value"])
    cost = sum((F.when(F.col("edit") == edit, cost).otherwise(0) for edit, cost in COSTS.items()), F.lit(0))
    broken = F.coalesce((F.col("fault") == "truncated") & (F.col("edit") != "D"), F.lit(False)).cast("int")
    audits = edits.groupBy("conversation").agg(
        F.sum(cost + broken).alias("cost"), F.array_join(in_order(F.col("edit")), "").alias("audit"))
    texts = repaired_turns(rows, edits).groupBy("conversation").agg(
        F.array_join(in_order(F.concat("role", F.lit(":"), "text")), "\n").alias("repaired"))
    found = conversations.select("conv_id").distinct()
    for part in (faults, audits, texts):
        part = part.withColumnRenamed("conversation", "_conversation")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("_conversation")), "left").drop("_conversation")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return found.select("conv_id", *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
