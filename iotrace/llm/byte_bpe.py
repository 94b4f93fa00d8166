"""Byte-level BPE in numpy: texts to token ids and back.

A text is cut into pieces by the vocabulary's pattern and each piece starts as its
bytes. Pieces of similar length form a padded matrix. Each round, every row joins
its leftmost pair of lowest rank; pairs are found in a hash table of all joins that
the vocabulary allows, and rows with nothing left to join leave the matrix.

A Python worker remembers the pieces it has encoded, up to ``MAX_PIECES``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabularies cut texts: contractions, words, numbers, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_PIECES = 300_000
#: Longer pieces are encoded one at a time, joining many equal pairs in a round.
LONG = 256
_NONE = np.int64(2**62)


class PairTable:
    """Open-addressing hash table from two token ids to the id of their join."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        self._bits = max(4, int(4 * len(joined)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._joined = np.full(1 << self._bits, _NONE, np.int64)
        keys = left.astype(np.int64) << 32 | right
        slots, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):
            free = self._keys[slots[waiting]] == -1
            self._keys[slots[waiting[free]]] = keys[waiting[free]]
            placed = self._keys[slots[waiting]] == keys[waiting]
            self._joined[slots[waiting[placed]]] = joined[waiting[placed]]
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + 1) & ((1 << self._bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joins, ``_NONE`` where there is none; negative ids are padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots, found = self._slots(keys), np.full(keys.shape, _NONE, np.int64)
        waiting = np.flatnonzero((left >= 0) & (right >= 0))
        flat_keys, flat_slots, flat_found = keys.ravel(), slots.ravel(), found.ravel()
        while len(waiting):
            stored = self._keys[flat_slots[waiting]]
            hit = stored == flat_keys[waiting]
            flat_found[waiting[hit]] = self._joined[flat_slots[waiting[hit]]]
            waiting = waiting[~hit & (stored != -1)]
            flat_slots[waiting] = (flat_slots[waiting] + 1) & ((1 << self._bits) - 1)
        return found


class Vocabulary:
    """Byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        joins = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self._pairs = PairTable(*np.array(joins, np.int64).reshape(-1, 3).T)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._split = regex.compile(PATTERN)
        self._forget()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._piece_ids, self._piece_sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def _encode_alike(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of pieces that fit one matrix."""
        width = max(map(len, pieces))
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(len(pieces), width)
        sizes = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < sizes[:, None], self._byte_ids[padded], -1)
        ranks = self._pairs.find(ids[:, :-1], ids[:, 1:])
        done: list[np.ndarray] = [np.empty(0)] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            over = best == _NONE
            for row, left in zip(rows[over], ids[over], strict=True):
                done[row] = left[left >= 0]
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                break
            each, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ids[each, at] = best
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            before, after = at > 0, at < ids.shape[1] - 1
            ranks[each[before], at[before] - 1] = self._pairs.find(ids[each[before], at[before] - 1], best[before])
            ranks[each[after], at[after]] = self._pairs.find(best[after], ids[each[after], at[after] + 1])
        return done

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece.

        Joining the leftmost pair of lowest rank again and again comes to joining all
        pairs of that rank from left to right, until a join makes a pair of lower rank.
        """
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self._pairs.find(ids[:-1], ids[1:])
            best = ranks.min()
            if best == _NONE:
                break
            at = np.flatnonzero(ranks == best)
            run_starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            in_run = np.arange(len(at)) - np.repeat(run_starts, np.diff(run_starts, append=len(at)))
            at = at[in_run % 2 == 0]
            joined = ids.copy()
            joined[at] = best
            # As each join finds its neighbours: those to the left already joined, those to the right not yet.
            left = np.where(np.isin(at - 2, at), best, ids[np.maximum(at - 1, 0)])
            lower = (at > 0) & (self._pairs.find(left, np.full(len(at), best)) < best)
            right = ids[np.minimum(at + 2, len(ids) - 1)]
            lower |= (at + 2 < len(ids)) & (self._pairs.find(np.full(len(at), best), right) < best)
            if lower.any():
                at = at[:lower.argmax() + 1]
                joined = ids.copy()
                joined[at] = best
            ids = np.delete(joined, at + 1)
        return ids

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, in matrices of similar lengths."""
        raw = [piece.encode() for piece in pieces]
        ids: list[np.ndarray] = [np.empty(0)] * len(raw)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            buckets.setdefault(min(len(piece), LONG + 1) if len(piece) <= 16 else len(piece).bit_length() + 16, []).append(i)
        for members in buckets.values():
            short = [i for i in members if len(raw[i]) <= LONG]
            for first in range(0, len(short), 4096):
                part = short[first:first + 4096]
                for i, found in zip(part, self._encode_alike([raw[i] for i in part]), strict=True):
                    ids[i] = found
            for i in set(members) - set(short):
                ids[i] = self._encode_long(raw[i])
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces)), strict=True))
        self._piece_ids = np.concatenate([self._piece_ids, *ids]).astype(np.int64)
        self._piece_sizes = np.concatenate([self._piece_sizes, [len(i) for i in ids]]).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if len(self._known) > MAX_PIECES:
            self._forget()
        pieces = [self._split.findall(text) for text in texts]
        if new := list(dict.fromkeys(p for of_text in pieces for p in of_text if p not in self._known)):
            self._learn(new)
        used = np.array([self._known[p] for of_text in pieces for p in of_text], np.int64)
        sizes = self._piece_sizes[used]
        ids = gather(self._piece_ids, (np.cumsum(self._piece_sizes) - self._piece_sizes)[used], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, pieces)])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return gather(self._bytes, self._starts[ids], self._sizes[ids]).tobytes()


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given stretches of ``values``, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, loaded once per Python worker."""
    return Vocabulary.load(path)


def encode_texts(df: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` in place of its text column, by the rank file at this path.

    No special tokens are added or recognised. Null and empty texts have no ids.
    """
    others = [c for c in df.columns if c not in (text, "token_ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids, sizes = vocabulary(ranks).encode([t or "" for t in part.column(len(others)).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                 pa.array(ids, pa.int32()))
                yield part.select(range(len(others))).append_column("token_ids", lists)

    rows = df.select(*others, F.col(text).alias("_text"))
    return rows.mapInArrow(encode, df.select(*others, F.array().cast("array<int>").alias("token_ids")).schema)


def decode_ids(df: DataFrame, ranks: str) -> DataFrame:
    """``df`` with ``decoded``, the bytes of its ``token_ids``; null ids give no bytes."""
    rows = df.drop("decoded")
    at = rows.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [vocabulary(ranks).decode(ids.values.to_numpy(zero_copy_only=False).astype(np.int64))
                         if ids.is_valid else b"" for ids in part.column(at)]
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit(b"")).schema)


def document_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode its ids, with digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
