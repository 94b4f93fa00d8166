"""Token ids on disk with random access to any token.

Ids are stored as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).
An id is cut into 8-bit chunks, lowest first. Level ``k`` holds the chunk ``k`` of
every id that has one, and a bitmap telling which of them continue on the next
level. A directory of ones before every 512th bit gives the position there, so the
id at any place is read in a few steps without decoding its neighbours.

A file holds blocks of whole documents in ascending order of their keys. Layout of
a block, all numbers little-endian: the magic ``DACT``, its length in bytes
(uint64), the number of documents, of ids and of levels (3 x uint64), the documents'
keys (int64), flags of null keys (uint8) and numbers of ids (uint64); then for each
level the number of chunks (uint64), the chunks, the bitmap and the directory
(uint64); last a line feed.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotrace.llm.binary_files import WRITTEN, file_order, read_binary, write_binary
from iotrace.llm.byte_bpe import gather
from iotrace.llm.token_counts import load_tokenizer
from iotrace.session import fresh_dir

MAGIC = b"DACT"
_HEADER = struct.Struct("<4sQQQQ")
_STEP = 512
#: A block is closed once it has this many ids.
BLOCK_IDS = 2_000_000
#: A worker forgets its words once it knows more than these, some 200 MB.
MAX_WORDS = 1_000_000
#: Words encoded and documents looked up at once. The tokenizer's results for a word take many times the room of its ids.
WORDS_AT_ONCE, DOCUMENTS_AT_ONCE = 4096, 1024
WORDS_IN_TEXT = 256


def pack_block(keys: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One block without its final line feed."""
    values = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32)
    total, levels = len(values), []
    while len(values):
        more = values > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(np.add.reduceat(more.astype(np.uint64), np.arange(0, len(more), _STEP)))])
        levels.append(struct.pack("<Q", len(values)) + values.astype(np.uint8).tobytes() + bits.tobytes()
                      + ones[:-1].astype("<u8").tobytes())
        values = values[more] >> 8
    body = b"".join([
        np.array([key or 0 for key in keys], "<i8").tobytes(), np.array([key is None for key in keys], np.uint8).tobytes(),
        np.array([len(d) for d in documents], "<u8").tobytes(), *levels])
    return _HEADER.pack(MAGIC, _HEADER.size + len(body), len(keys), total, len(levels)) + body


class Block:
    """A block inside ``data``, read in place."""

    def __init__(self, data: bytes, at: int = 0):
        magic, self.size, documents, self.total, levels = _HEADER.unpack_from(data, at)
        if magic != MAGIC or at + self.size > len(data):
            raise ValueError(f"no whole token block at byte {at}")
        self._data, self._at = data, at + _HEADER.size
        keys, nulls = self._take("<i8", documents), self._take(np.uint8, documents)
        self.keys = [None if null else int(key) for key, null in zip(keys, nulls, strict=True)]
        self.lengths = self._take("<u8", documents).astype(np.int64)
        self._levels = []
        for _ in range(levels):
            chunks = int(self._take("<u8", 1)[0])
            self._levels.append((self._take(np.uint8, chunks), self._take(np.uint8, -(-chunks // 8)),
                                 self._take("<u8", -(-chunks // _STEP)).astype(np.int64)))

    def _take(self, kind, count: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, count, self._at)
        self._at += found.nbytes
        return found

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` of the block to before ``stop``.

        Neighbours on one level that continue are neighbours on the next, so each
        level needs one look into its directory.
        """
        places = np.arange(stop - start)
        found = np.zeros(len(places), np.uint32)
        for level, (chunks, bits, ones) in enumerate(self._levels):
            if not len(places):
                break
            end = start + len(places)
            found[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[start >> 3:(end + 7) >> 3], bitorder="little")[start & 7:][:len(places)]
            places, start = places[more.astype(bool)], self._ones_before(bits, ones, start)
        return found

    @staticmethod
    def _ones_before(bits: np.ndarray, ones: np.ndarray, place: int) -> int:
        """From the directory up to the 512-bit step, then from the step's bits."""
        step = place // _STEP
        rest = np.unpackbits(bits[step * _STEP // 8:(place + 7) >> 3], bitorder="little")[:place % _STEP]
        return int(ones[step]) + int(rest.sum())


def read_blocks(data: bytes) -> Iterator[Block]:
    """All blocks of a file."""
    at = 0
    while at < len(data):
        block = Block(data, at)
        yield block
        at += block.size + 1


class WordEncoder:
    """Encodes texts by a byte-level tokenizer, each distinct word once.

    The tokenizer joins a space only to what follows it. So a text may be cut before
    any space that follows another character, and its ids are those of its parts.
    """

    #: White space of any kind before a space.
    _RUN = r"[\x09-\x0D\x1C-\x1F\x{85}\p{Z}] "

    def __init__(self, tokenizer: str):
        self._tokenizer = load_tokenizer(tokenizer)
        # A byte-level token has one character for each of its bytes.
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encoded(self, parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the parts and how many each has, in stretches.

        Encoding few texts is cheaper than encoding many words, so parts are joined where a
        text may be cut. The bytes that the ids stand for tell where each part ends.
        """
        groups, last = [], "\n"
        for part in parts:
            if part[:1] == " " and last and not last[-1].isspace() and len(groups[-1]) < WORDS_IN_TEXT:
                groups[-1].append(part)
            else:
                groups.append([part])
            last = part
        for group, found in zip(groups, self._ids_of(["".join(group) for group in groups]), strict=True):
            ends = np.cumsum([len(part.encode()) for part in group])
            reached = np.cumsum(self._bytes[found])
            places = np.searchsorted(reached, ends) + 1
            if len(group) == 1:
                yield found, np.array([len(found)])
            elif places[-1] == len(found) and (reached[places - 1] == ends).all():
                yield found, np.diff(places, prepend=0)
            else:  # a special token stands for other bytes than its own
                ids = self._ids_of(group)
                yield np.concatenate(ids), np.fromiter(map(len, ids), np.int64)

    def _ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers(self, parts: list[str]) -> np.ndarray:
        """Places of distinct parts in the table of what has been encoded."""
        new = [part for part in parts if part not in self._known]
        found, sizes = [self._ids], [self._sizes]
        for first in range(0, len(new), WORDS_AT_ONCE):
            for ids, lengths in self._encoded(new[first:first + WORDS_AT_ONCE]):
                found.append(ids)
                sizes.append(lengths)
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
        self._ids, self._sizes = np.concatenate(found), np.concatenate(sizes)
        return np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))

    def _looked_up(self, parts: pa.Array, before: str = "") -> np.ndarray:
        words = parts.dictionary_encode()
        return self._numbers([before + word for word in words.dictionary.to_numpy(zero_copy_only=False)])[words.indices.to_numpy()]

    def _joined(self, used: np.ndarray, parts: np.ndarray) -> list[np.ndarray]:
        """Ids of texts with so many parts each, at least one."""
        sizes = self._sizes[used]
        ids = gather(self._ids, (np.cumsum(self._sizes) - self._sizes)[used], sizes)
        return np.split(ids, np.cumsum(np.add.reduceat(sizes, np.cumsum(parts) - parts))[:-1])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; none for null."""
        if len(self._known) > MAX_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        found = np.empty(len(texts), object)
        spaced = pc.match_substring_regex(texts, self._RUN).to_numpy(zero_copy_only=False)
        plain, odd = np.flatnonzero(~spaced), np.flatnonzero(spaced)
        if len(plain):
            words = pc.split_pattern(texts.take(pa.array(plain)), " ")
            parts = words.value_lengths().to_numpy().astype(np.int64)
            first = np.cumsum(parts) - parts
            used = self._looked_up(words.flatten(), " ")
            used[first] = self._looked_up(words.flatten().take(pa.array(first)))
            found[plain] = np.fromiter(self._joined(used, parts), object, len(plain))
        if len(odd):
            cut = [re.split(r"(?<=\S)(?= )", text) for text in texts.take(pa.array(odd)).to_pylist()]
            used = self._looked_up(pa.array(chain.from_iterable(cut), pa.string()))
            found[odd] = np.fromiter(self._joined(used, np.fromiter(map(len, cut), np.int64)), object, len(odd))
        return list(found)


@lru_cache(maxsize=1)
def _word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, so that its tasks share what they have encoded."""
    return WordEncoder(tokenizer)


def _encoder(tokenizer: str, end_id: int, block_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, total, encoder = [], [], 0, _word_encoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(first, DOCUMENTS_AT_ONCE)
                keys += part.column("key").to_pylist()
                documents += [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(part.column("text"))]
                total += sum(map(len, documents[-part.num_rows:]))
                if total >= block_ids:
                    yield pa.record_batch({"block": pa.array([pack_block(keys, documents)], pa.binary())})
                    keys, documents, total = [], [], 0
        if keys:
            yield pa.record_batch({"block": pa.array([pack_block(keys, documents)], pa.binary())})

    return encode


def write_tokens(df: DataFrame, key: str, path: str, tokenizer: str, end_id: int, text: str = "text",
                 block_ids: int = BLOCK_IDS) -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of an integer key, one block a file.

    ``end_id`` is appended to every document. A null or empty text has only that id.
    Null keys come first; documents with equal keys follow each other in any order.
    """
    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = ordered.repartitionByRange(partitions, "key").sortWithinPartitions("key").mapInArrow(
        _encoder(tokenizer, end_id, block_ids), "block binary")
    write_binary(blocks, "block", path, "\n", rows_per_file=1)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            for block in read_blocks(content.as_buffer()):
                ends = np.cumsum(block.lengths)
                checksums = [zlib.crc32(block.ids(int(end - n), int(end)).astype("<u4").tobytes())
                             for end, n in zip(ends, block.lengths, strict=True)]
                yield pa.record_batch({
                    "path": pa.array([path] * len(ends), pa.string()), "key": pa.array(block.keys, pa.int64()),
                    "before": pa.array(ends - block.lengths, pa.int64()), "n_tokens": pa.array(block.lengths, pa.int64()),
                    "ids_crc32": pa.array(checksums, pa.int64())})


def describe_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` in the whole sequence, ``n_tokens`` and ``ids_crc32`` of every document, read from the files."""
    found = read_binary(spark, path, WRITTEN).mapInArrow(
        _described, "path string, key long, before long, n_tokens long, ids_crc32 long")
    # One row per file of two million ids; only these are put in order by one task.
    earlier = Window.orderBy(file_order(F.col("path"))).rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("path").agg(F.sum("n_tokens").alias("ids")).select(
        "path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    return found.join(files, "path").select("key", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_ids(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and describe each document from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "token-ids")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", path, tokenizer, end_id=2)
    return describe_tokens(spark, path).withColumnRenamed("key", "doc_id")
