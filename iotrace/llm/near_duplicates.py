"""Groups of documents whose word shingles overlap, by MinHash with Bayesian verification.

Documents with equal shingle sets are taken together first. Those that agree on a
band of their MinHash signatures are candidates. Two candidates are compared batch
by batch of their signatures, and given up as soon as the posterior probability that
they are similar enough falls below ``MISS``. Survivors are confirmed on their full
shingle sets, so no reported link is wrong; a pair at the threshold shares no band
with a probability below ``MISS_BAND``.

Candidates are first compared with the first document of their band only, which
connects most copies at a cost that grows with their number. A band is then looked at
again only if its documents are still in several components: those outside the
largest one are compared with all that they are not connected with, in blocks of
``BLOCK`` by different tasks. No link that could join two components is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm.components import connected_components
from iotrace.llm.storage import stored

HASHES = 120
BATCH = 20
MISS = 1e-5
MISS_BAND = 1e-4
BLOCK = 512
#: At most about 100 MB, as rows hold a few numbers each.
MAX_BROADCAST_ROWS = 1_000_000
_rng = np.random.default_rng(20)
_FACTORS = (_rng.integers(0, 2**31, HASHES) * 2 + 1).astype(np.uint32)[:, None]
_OFFSETS = _rng.integers(0, 2**32, HASHES).astype(np.uint32)[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def rows_per_band(percent: int) -> int:
    """The most hashes a band may have for a pair at the threshold to be missed with at most ``MISS_BAND``."""
    fits = [r for r in range(1, 13) if HASHES % r == 0 and (1 - (percent / 100) ** r) ** (HASHES // r) <= MISS_BAND]
    return max(fits, default=1)


def least_matches(percent: int) -> np.ndarray:
    """For each number of hashes compared, the matches below which a pair is given up.

    With an even prior, the probability of a similarity of at least ``t`` after ``m``
    matches in ``n`` is that of at most ``m`` successes in ``n + 1`` draws at ``t``.
    """
    t = percent / 100
    needed = [0]
    for n in range(1, HASHES + 1):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed.append(m)
    return np.array(needed)


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes."""

    def __init__(self, words: int):
        self._length, self._known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct shingles of a whole text; texts shorter than a shingle are one, wordless ones none.

        Only A-Z is lower-cased and only ASCII white space separates words, as for byte strings.
        """
        words = (text or "").encode().lower().split()
        if len(self._known) > 1_000_000:
            self._known = {}
        known = self._known
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.array([known[word] for word in words], np.uint64)
        length = min(self._length, len(words))
        if not length:
            return hashes
        mixed = np.full(len(words) - length + 1, length, np.uint64)
        for i in range(length):
            mixed = (mixed ^ hashes[i:len(words) - length + 1 + i]) * _MIX
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(low), 2048):
        least = np.minimum(least, (low[first:first + 2048] * _FACTORS + _OFFSETS).min(axis=1))
    return least


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    bands = signatures.reshape(len(signatures), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = (keys ^ bands[:, :, i]) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _summaries(words: int, rows: int, at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                sets = [shingler(text) for text in part.column(at).to_pylist()]
                keys = band_keys(np.stack([signature(s) for s in sets]), rows)
                yield (part.append_column("_size", pa.array([len(s) for s in sets], pa.int64()))
                       .append_column("_set", pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()))
                       .append_column("_bands", pa.array([k if len(s) else [] for k, s in zip(keys, sets, strict=True)],
                                                         pa.list_(pa.int64()))))

    return summarise


def _shingle_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                sets = [shingler(text) for text in part.column("text").to_pylist()]
                yield (part.select(["node"]).append_column("signature", pa.array([signature(s).tobytes() for s in sets], pa.binary()))
                       .append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary())))

    return shingle


def _common(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the given pairs of sets."""
    used = np.unique(np.concatenate([i, j]))
    owners = np.repeat(used, [len(sets[k]) for k in used])
    values, columns, counts = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True, return_counts=True)
    shared = counts > 1
    columns, owners = (np.cumsum(shared) - 1)[columns[shared[columns]]], owners[shared[columns]]
    found, width = np.zeros(len(i), np.int64), 1 << 16
    for first in range(0, int(shared.sum()), width):
        inside = (columns >= first) & (columns < first + width)
        bits = np.zeros((len(sets), min(width, int(shared.sum()) - first)), bool)
        bits[owners[inside], columns[inside] - first] = True
        packed = np.packbits(bits, axis=1)
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
        step = max(1, 2**22 // packed.shape[1])
        for k in range(0, len(i), step):
            found[k:k + step] += np.bitwise_count(packed[i[k:k + step]] & packed[j[k:k + step]]).sum(axis=1, dtype=np.int64)
    return found


def likely_pairs(signatures: np.ndarray, i: np.ndarray, j: np.ndarray, rows: int, band: int,
                 needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidate pairs ``i``, ``j`` that their signatures do not rule out.

    Pairs that share an earlier band than ``band`` are left to that one.
    """
    if band:
        earlier = band_keys(signatures, rows)[:, :band]
        fresh = np.ones(len(i), bool)
        for column in earlier.T:
            fresh &= column[i] != column[j]
        i, j = i[fresh], j[fresh]
    matches = np.zeros(len(i), np.int64)
    for first in range(0, HASHES, BATCH):
        batch = signatures[:, first:first + BATCH]
        matches += (batch[i] == batch[j]).sum(axis=1)
        likely = matches >= needed[first + BATCH]
        i, j, matches = i[likely], j[likely], matches[likely]
    return i, j


def similar_groups(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest index it is linked with, over the candidate pairs ``i``, ``j``."""
    group = np.arange(len(sets))
    if not len(i):
        return group
    sizes, common = np.array([len(s) for s in sets]), _common(sets, i, j)
    similar = 100 * common >= percent * (sizes[i] + sizes[j] - common)
    i, j, before = i[similar], j[similar], None
    while before is None or (before != group).any():
        before = group.copy()
        np.minimum.at(group, i, before[j])
        np.minimum.at(group, j, before[i])
        group = group[group]
    return group


_PLACE = "band int, key long, low int, high int, node long, block int, component long"


def _compare_members(percent: int, rows: int, link: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads groups of candidates; returns their links, or else the places of members with a likely partner."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = least_matches(percent)
        for batch in batches:
            for band, key, low, high, members in zip(
                    *(batch.column(c) for c in ("band", "key", "low", "high", "members")), strict=True):
                band, key, low, high, members = band.as_py(), key.as_py(), low.as_py(), high.as_py(), members.values
                nodes, blocks, known = (members.field(c).to_numpy() for c in ("node", "block", "component"))
                signatures = np.stack([np.frombuffer(s.as_buffer(), np.uint32) for s in members.field("signature")])
                if low == high:
                    i, j = np.triu_indices(len(nodes), 1)
                else:
                    i, j = (k.ravel() for k in np.meshgrid(np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)))
                apart = known[i] != known[j]
                i, j = likely_pairs(signatures, i[apart], j[apart], rows, band, needed)
                if link:
                    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members.field("shingles")]
                    group = similar_groups(sets, i, j, percent)
                    moved = group != np.arange(len(nodes))
                    yield pa.record_batch({"a": nodes[moved], "b": nodes[group[moved]]})
                else:
                    used = np.unique(np.concatenate([i, j]))
                    same = [pa.array(np.full(len(used), v, t)) for v, t in ((band, "i4"), (key, "i8"), (low, "i4"), (high, "i4"))]
                    yield pa.record_batch([*same, nodes[used], blocks[used], known[used]],
                                          ["band", "key", "low", "high", "node", "block", "component"])

    return compare


def _for_join(small: DataFrame) -> DataFrame:
    """A stored table, sent to every executor if its size allows, so that the other side of a join stays in place."""
    return F.broadcast(small) if small.count() <= MAX_BROADCAST_ROWS else small


def _groups(placed: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The members of the blocks ``low`` and ``high`` of each ``band`` and ``key``, from a stored table of places."""
    return _for_join(placed).join(sets.select("node", *columns), "node").groupBy("band", "key", "low", "high").agg(
        F.collect_list(F.struct("node", "block", "component", *columns)).alias("members"))


def _links(places: DataFrame, sets: DataFrame, percent: int, rows: int) -> DataFrame:
    """Links between the blocks ``low`` and ``high`` of each ``band`` and ``key``, but none inside a ``component``.

    Signatures are compared first: they rule out most candidates and are far smaller than their sets.
    """
    likely = _groups(stored(places, "places"), sets, "signature").mapInArrow(_compare_members(percent, rows, False), _PLACE)
    return stored(_groups(stored(likely, "likely"), sets, "signature", "shingles").mapInArrow(
        _compare_members(percent, rows, True), "a long, b long"), "links")


def _block(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")


def _upto(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _with_first(buckets: DataFrame) -> DataFrame:
    """Each candidate beside the first one of its bucket, once for all bands that they share."""
    stars = stored(buckets.filter("node != first").select(F.col("first").alias("key"), "node").distinct(), "stars")
    firsts = stars.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    others = stars.join(firsts, "key").select("key", "node", _block("blocks").alias("high"), _block("blocks").alias("block"))
    firsts = firsts.select("key", F.col("key").alias("node"), _upto("blocks").alias("high"), F.lit(-1).alias("block"))
    return firsts.unionByName(others).select("*", F.lit(0).alias("band"), F.lit(-1).alias("low"), F.col("node").alias("component"))


def _still_apart(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Candidates of buckets in several components: those outside the bucket's largest one beside all others."""
    placed = stored(buckets.filter("size > 2").join(components, "node", "left").select(
        "band", "key", "node", F.coalesce("component", "node").alias("component")), "placed")
    shares = placed.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("n"))
    split = shares.groupBy("band", "key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("inside"), F.sum("n").alias("size"))
    outside = F.ceil((F.col("size") - F.col("inside")) / BLOCK).cast("int")
    small = F.col("size") <= BLOCK  # then one block holds everyone
    split = split.filter("inside < size").select(
        "band", "key", "largest", outside.alias("outer"), F.ceil(F.col("inside") / BLOCK).cast("int").alias("inner"),
        F.when(small, 0).otherwise(outside).alias("shift"), F.when(small, 1).otherwise(
            outside + F.ceil(F.col("inside") / BLOCK).cast("int")).alias("blocks"))
    placed = placed.join(split, ["band", "key"])
    columns = ["band", "key", "node", "component"]
    outer = placed.filter("component != largest").select(*columns, _block("outer").alias("block"), _upto("blocks").alias("other"))
    inner = placed.filter("component = largest").select(
        *columns, F.when(F.col("shift") == 0, 0).otherwise(F.col("shift") + _block("inner")).alias("block"),
        _upto("outer").alias("other"))
    return outer.unionByName(inner).select(
        *columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _components(nodes: DataFrame, texts: DataFrame, words: int, percent: int, rows: int) -> DataFrame:
    """Components of similar candidates among ``nodes`` (``node``, ``bands``), whose ``texts`` are by ``node``."""
    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = stored(members.groupBy("band", "key").count().filter("count > 1").drop("count"), "shared-bands")
    members = stored(members.join(_for_join(shared), ["band", "key"]), "members")
    hashes = [F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"members_{salt}") for salt in (1, 2)]
    buckets = members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("size"), F.min("node").alias("first"), *hashes)
    # Close copies share many bands with just each other; the first of these serves for all.
    buckets = stored(buckets.groupBy("size", "first", "members_1", "members_2").agg(F.min(F.struct("band", "key")).alias("bucket"))
                     .select("bucket.*", "size", "first"), "bands")
    buckets = stored(members.join(buckets, ["band", "key"]), "candidates")
    wanted = stored(buckets.select("node").distinct(), "candidate-nodes")
    sets = stored(texts.join(_for_join(wanted), "node")
                  .mapInArrow(_shingle_sets(words), "node long, signature binary, shingles binary"), "shingles")
    links = _links(_with_first(buckets), sets, percent, rows)
    components = connected_components(links)
    more = _links(_still_apart(buckets, components), sets, percent, rows)
    return components if more.isEmpty() else connected_components(links.union(more))


def group_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``df`` with ``n_shingles``, ``component_id`` and ``is_first``.

    Two documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` % in common; ``component_id`` is the smallest key that a document
    reaches over links, and exactly one row of each component, one with that key, is
    the first. A text without words is linked with nothing. Rows with a null key take
    part; a component of only such rows has a null id. Repeated rows are linked.
    """
    kept = df.drop("n_shingles", "component_id", "is_first")
    rows = rows_per_band(percent)
    schema = kept.withColumns({"_size": F.lit(0).cast("long"), "_set": F.lit(None).cast("binary"), "_bands": F.array().cast("array<long>")}).schema
    docs = kept.mapInArrow(_summaries(words, rows, kept.columns.index(text)), schema)
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")

    first = F.min(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col("_row").alias("row")))
    sets = stored(docs.filter(F.col("_set").isNotNull()).groupBy("_set").agg(
        F.min("_row").alias("node"), first.alias("first"), F.count(F.lit(1)).alias("copies")), "sets")
    by_node = docs.withColumnRenamed("_row", "node")
    nodes = by_node.select("node", F.col("_bands").alias("bands")).join(_for_join(sets.select("node")), "node", "left_semi")
    texts = by_node.select("node", F.col(text).alias("text"))
    components = _components(nodes, texts, words, percent, rows)
    members = stored(sets.join(components, "node", "left").select(
        "_set", "first", "copies", F.coalesce("component", "node").alias("component")), "members")
    # Documents alone in their component need no row here, which leaves most of them where they are.
    firsts = members.groupBy("component").agg(F.min("first").alias("of_all"), F.sum("copies").alias("size")).filter("size > 1")
    classes = stored(members.join(firsts, "component").select("_set", "of_all"), "classes")
    found = F.col("of_all").isNotNull()
    return docs.join(_for_join(classes), "_set", "left").select(
        *kept.columns, F.col("_size").alias("n_shingles"),
        F.when(found, F.col("of_all.key")).otherwise(F.col(key)).alias("component_id"),
        F.when(found, F.col("of_all.row") == F.col("_row")).otherwise(True).alias("is_first"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on three-word shingles with at least 85 % in common."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs, words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"))
