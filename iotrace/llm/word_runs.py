"""Finding stretches of text that repeat themselves, whatever the length of what they repeat.

A run is a stretch of words in which words one period apart are equal, over at least
four periods, and which cannot be extended. Periods are sought by octave: those from
``p`` to before ``2p`` words together. Every run of an octave spans a boundary, a
multiple of ``2p``, at which ``p`` words recur one period later. From there the
Z-functions of the text before and after the boundary give the ends of the run.

Texts are cut into overlapping tiles, longer ones for longer periods, that are
solved on their own. A run that is longer than a tile comes back in fragments, which
meet by text and period and are stitched together. Runs depend on nothing but the
text, so texts are known by their hash, and copies share their runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iotrace.llm.storage import stored

#: A run has at least so many periods, and so many words.
PERIODS, WORDS = 4, 6
#: Words of a tile for all periods up to a 32nd of it; longer periods get longer tiles.
TILE_WORDS = 65_536
_TILE = "text_hash string, lowest int, highest int, offset long, words array<int>"
_FRAGMENT = "text_hash string, period long, start long, end long"
#: ``start`` counts words from 0, ``period`` and ``length`` are numbers of words.
RUNS = "array<struct<start:long,period:long,length:long>>"


def tile_spans(words: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """Lowest and highest octave, start and end of all tiles of a text.

    Neighbours share half a tile, at least 16 periods, so each run lies in one tile or
    overlaps itself by more than a period in the next.
    """
    last = (words // PERIODS).bit_length() - 1
    if words <= tile_words:
        if words >= WORDS:
            yield 0, last, 0, words
        return
    lowest, highest = 0, (tile_words // 32).bit_length() - 1
    while lowest <= last:
        length = max(tile_words, 32 << highest)
        for start in range(0, max(1, words - length // 2), length // 2):
            yield lowest, min(highest, last), start, min(words, start + length)
        lowest = highest = highest + 1


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of texts, with a number for each distinct word of a text."""
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            part = batch.slice(first, 512)
            tiles, contents = [], []
            for text_hash, text in zip(part.column("text_hash").to_pylist(), part.column("text").to_pylist(), strict=True):
                # ASCII white space, which is what splitting bytes goes by.
                words = text.encode().split()
                numbers = np.fromiter(map({}.setdefault, words, count()), np.int32, len(words))
                for lowest, highest, start, end in tile_spans(len(words)):
                    tiles.append((text_hash, lowest, highest, start))
                    contents.append(numbers[start:end])
            if tiles:
                hashes, lowest, highest, offsets = zip(*tiles, strict=True)
                ends = np.cumsum([0, *map(len, contents)])
                yield pa.record_batch({
                    "text_hash": pa.array(hashes), "lowest": pa.array(lowest, pa.int32()),
                    "highest": pa.array(highest, pa.int32()), "offset": pa.array(offsets, pa.int64()),
                    "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(contents)))})


def _names(words: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """64-bit names of all stretches of 1, 2, 4, ... words; tiles come longest first, and too short ones are left out."""
    names, length, ends = [words.astype(np.uint64)], 1, np.cumsum(sizes)
    while 2 * length <= sizes[0]:
        left = names[-1][:ends[np.count_nonzero(sizes >= 2 * length) - 1]]
        both = (left[:-length] * np.uint64(0x9E3779B97F4A7C15) + left[length:]) * np.uint64(0xD6E8FEB86659FD93)
        names.append(both ^ (both >> np.uint64(32)))
        length *= 2
    return names


def _agreement(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, way: int) -> np.ndarray:
    """For how many words the text at ``left`` and that at ``right``, further on, agree forwards (1) or backwards (-1)."""
    agreed = np.zeros(len(left), np.int64)
    for level in reversed(range(len(names))):
        length = 1 << level
        a, b = (at + agreed if way > 0 else at - agreed - length for at in (left, right))
        inside = (a >= 0) & (b < len(names[level]))
        same = names[level][np.where(inside, a, 0)] == names[level][np.where(inside, b, 0)]
        agreed += length * (inside & same)
    return agreed


def solve_tiles(tiles: list[np.ndarray], lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tile, period, start and end of all runs within tiles; of equal stretches only that with the smallest period."""
    order = np.argsort([-len(tile) for tile in tiles], kind="stable")
    # A number of its own after each tile keeps runs from crossing into the next.
    words = np.concatenate([np.append(tiles[i], -1 - i) for i in order])
    sizes = np.array([len(tiles[i]) + 1 for i in order])
    ends, names, found = np.cumsum(sizes), _names(words, sizes), []
    for octave in range(int(lowest.min()), int(highest.max()) + 1):
        least = 1 << octave
        used = names[octave][:ends[np.count_nonzero(sizes > PERIODS * least) - 1]] if sizes[0] > PERIODS * least else words[:0]
        rows = np.pad(used, (0, -len(used) % (2 * least))).reshape(-1, 2 * least)
        boundary, period = np.nonzero(rows[:, least:] == rows[:, :1])
        boundary, period = boundary * 2 * least, period + least
        start = boundary - _agreement(names, boundary, boundary + period, -1)
        end = boundary + period + _agreement(names, boundary, boundary + period, 1)
        tile = np.searchsorted(ends, start, "right")
        kept = ((end - start >= np.maximum(WORDS, PERIODS * period))
                & (lowest[order[tile]] <= octave) & (octave <= highest[order[tile]]))
        found.append(np.stack([tile, start, end, period])[:, kept])
    tile, start, end, period = np.concatenate(found, axis=1)
    first = np.lexsort((period, end, start))
    first = first[np.diff(start[first], prepend=-1).astype(bool) | np.diff(end[first], prepend=-1).astype(bool)]
    tile, begin = tile[first], (ends - sizes)[tile[first]]
    return order[tile], period[first], start[first] - begin, end[first] - begin


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            part = batch.slice(first, 512)
            words = part.column("words")
            ends = np.cumsum(words.value_lengths().to_numpy())
            tiles = np.split(words.flatten().to_numpy(), ends[:-1])
            tile, period, start, end = solve_tiles(tiles, part.column("lowest").to_numpy(), part.column("highest").to_numpy())
            offset = part.column("offset").to_numpy()[tile]
            yield pa.record_batch({"text_hash": part.column("text_hash").take(pa.array(tile)), "period": pa.array(period),
                                   "start": pa.array(start + offset), "end": pa.array(end + offset)})


def _stitched(fragments: DataFrame) -> DataFrame:
    """Fragments of one period joined where they overlap by a period; less is where two runs meet."""
    by_start = Window.partitionBy("text_hash", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True))
    return (fragments.distinct().withColumn("begins", begins.cast("int"))
            .withColumn("run", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text_hash", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))


def text_runs(texts: DataFrame) -> DataFrame:
    """``text_hash`` and ``runs``, ordered by start and period, of each distinct ``text`` that has any."""
    hashed = texts.filter("text IS NOT NULL").select(F.sha2("text", 256).alias("text_hash"), "text")
    runs = _stitched(hashed.mapInArrow(_tiles, _TILE).mapInArrow(_solve, _FRAGMENT))
    return (runs.groupBy("text_hash", "start", "end").agg(F.min("period").alias("period"))
            .groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct(
                "start", "period", (F.col("end") - F.col("start")).alias("length")))).alias("runs")))


def _collapse(text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the text without the words that its runs repeat."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for whole, runs in zip(batch.column(text).to_pylist(), batch.column("runs").to_pylist(), strict=True):
                words = (whole or "").encode().split()
                if runs:
                    depth = np.zeros(len(words) + 1, np.int64)
                    for run in runs:
                        depth[run["start"] + run["period"]] += 1
                        depth[run["start"] + run["length"]] -= 1
                    words = [word for word, covered in zip(words, np.cumsum(depth)[:-1].tolist(), strict=True) if not covered]
                texts.append(b" ".join(words).decode())
            yield batch.append_column("collapsed", pa.array(texts, pa.string()))

    return collapse


def find_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with its ``runs`` and ``collapsed``, the text without the repeated words of its runs.

    ``runs`` has the ``start``, ``period`` and ``length`` in words of every run, in
    order of start and period. Of each run ``collapsed`` keeps the first period; its
    words are joined by single spaces. A null or blank text has no runs and an empty
    ``collapsed``. Repeated rows stay repeated; columns called like the new ones are
    replaced.
    """
    kept = [name for name in df.columns if name not in ("runs", "collapsed")]
    runs = stored(text_runs(df.select(F.col(text).alias("text"))), "word-runs")
    rows = df.select(*kept).withColumn("_hash", F.sha2(text, 256)).join(
        runs.withColumnRenamed("text_hash", "_hash"), "_hash", "left").select(
        *kept, F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return rows.mapInArrow(_collapse(text), rows.withColumn("collapsed", F.lit("")).schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, the first of equals; null without runs."""
    periods = lambda a, b: (b["length"] * a["period"] - a["length"] * b["period"])
    return F.get(F.array_sort(runs, lambda a, b: F.when(periods(a, b) != 0, F.signum(periods(a, b))).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")), 0)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its strongest run, and digests of all runs and of the collapsed text."""
    found = find_repeats(docs.select("doc_id", "text")).withColumn("strongest", strongest_run(F.col("runs")))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
