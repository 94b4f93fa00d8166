"""Exact search for the rows with the highest inner products, from sorted lists.

This is aggregation without random access (Fagin, Lotem and Naor, 2003). Each
component of a block of vectors is a list sorted by value, read from the end at
which it adds most to a query's score. A value not yet read can add no more than the
last one read and no less than the last one of its list. These bounds are held
against the k-th score found so far; reading stops once nearly no row can still
reach it, and only the rows left are scored in full.

Queries and rows are packed into blocks, and every block of queries meets every
block of rows. A task takes the blocks of rows one after another, so the bar that
its first block sets spares most of the reading in the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotrace.llm.storage import stored

BLOCK_ROWS = 2048
BLOCK_QUERIES = 512
#: Least rows and queries of a task.
SLICE_ROWS = 4096
SLICE_QUERIES = 16_384
#: The lists are read in so many steps.
STEPS = 16
#: Share of rows left at which full scores are cheaper than reading on.
FEW = 0.02
_PACKED = "ids binary, vectors binary, width int"


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down to an integer; null if one is null or not finite."""
    return F.when(is_finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of up to ``size`` rows; shorter vectors are filled up with zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                lengths = part.column("vector").value_lengths().to_numpy()
                vectors = np.zeros((part.num_rows, lengths.max()))
                vectors[np.arange(lengths.max()) < lengths[:, None]] = part.column("vector").flatten().to_numpy()
                yield pa.record_batch({
                    "ids": pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                    "vectors": pa.array([vectors.tobytes()], pa.binary()), "width": pa.array([lengths.max()], pa.int32())})

    return pack


def _unpack(ids: bytes, vectors: bytes, width: int, to_width: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.pad(np.frombuffer(vectors).reshape(len(numbers), width), ((0, 0), (0, to_width - width)))


def able_rows(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """Which rows may be among the ``k`` best of each query, given the score ``least`` that they must reach.

    ``own`` marks pairs that do not count.
    """
    lists, n = np.sort(rows, axis=0), len(rows)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    able = ~own
    for step in range(1, STEPS + 1):
        read = -(-n * step // STEPS)
        # The last value read from each end: components that count for a query are read from the top, others from the bottom.
        top, bottom = lists[n - read], lists[read - 1]
        open_lists = np.isneginf(least).any()
        if step < STEPS and not open_lists and np.mean(up @ top + down @ bottom >= least) > FEW:
            continue  # A row that no list has shown yet could still qualify.
        if open_lists and n >= k:
            lower = (up @ np.where(rows >= top, rows, lists[0]).T + down @ np.where(rows <= bottom, rows, lists[-1]).T)
            lower[own] = -np.inf
            least = np.maximum(least, np.partition(lower, n - k, axis=1)[:, n - k])
        upper = up @ np.maximum(rows, top).T + down @ np.minimum(rows, bottom).T
        able = (upper >= least[:, None]) & ~own
        if np.mean(able) <= FEW:
            break
    return able


class _Best:
    """The ``k`` best rows so far of each query of a block."""

    def __init__(self, ids: np.ndarray, k: int):
        self._ids, self._k = ids, k
        self._query, self._row, self._score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def least(self) -> np.ndarray:
        """The score that a further row must reach."""
        held = np.bincount(self._query, minlength=len(self._ids))
        least = np.full(len(self._ids), -np.inf)
        last = np.cumsum(held)[held == self._k] - 1
        least[held == self._k] = self._score[last]
        return least

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        query, row, score = (np.concatenate(both) for both in (
            (self._query, query), (self._row, row), (self._score, score)))
        order = np.lexsort((row, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < self._k]
        self._query, self._row, self._score = query[kept], row[kept], score[kept]

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch({"query_id": pa.array(self._ids[self._query]), "id": pa.array(self._row),
                                "score": pa.array(self._score.astype(np.int64))})


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best rows of each query, from pairs of blocks in which the pairs of a block of queries follow each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                pair = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                width = max(pair["width"], pair["asked_width"])
                query_ids, queries = _unpack(pair["asked_ids"], pair["asked_vectors"], pair["asked_width"], width)
                ids, rows = _unpack(pair["ids"], pair["vectors"], pair["width"], width)
                if pair["asked_ids"] != asked:
                    if best:
                        yield best.batch()
                    asked, best = pair["asked_ids"], _Best(query_ids, k)
                query, row = np.nonzero(able_rows(queries, rows, query_ids[:, None] == ids, best.least(), k))
                best.add(query, ids[row], np.einsum("ij,ij->i", queries[query], rows[row]))
        if best:
            yield best.batch()

    return search


def search_top(queries: DataFrame, rows: DataFrame, k: int, key: str = "id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product of each query: ``query_id``, ``rank``, ``id`` and ``score``.

    Both tables have an integer key and an array of integers; other columns are
    ignored. Rows with the query's own key are left out, equal scores go to the
    smaller key, and a query with fewer rows gets them all. Null keys, null vectors
    and those with a null or infinite component take no part. A shorter vector counts
    as filled up with zeros. Repeated rows take a place each, a repeated query is
    searched once. Scores are exact below 2^53.
    """

    def blocks(df: DataFrame, size: int, slice_rows: int, name: str) -> DataFrame:
        valid = stored(df, name)
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return stored(valid.repartition(max(1, min(tasks, -(-valid.count() // slice_rows)))).mapInArrow(_pack(size), _PACKED),
                      f"{name}-blocks")

    def valid(df: DataFrame) -> DataFrame:
        return df.filter(F.col(key).isNotNull() & is_finite(F.col(vector))).select(
            F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    asked = blocks(valid(queries).dropDuplicates(["id"]), BLOCK_QUERIES, SLICE_QUERIES, "queries")
    asked = asked.select(*[F.col(name).alias(f"asked_{name}") for name in asked.columns])
    pairs = asked.hint("shuffle_replicate_nl").crossJoin(blocks(valid(rows), BLOCK_ROWS, SLICE_ROWS, "rows"))
    found = pairs.mapInArrow(_search(k), "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    found = search_top(rows.filter(F.col("vec_id") % 50 == 0), rows, k=5, key="vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
