"""Web archives (WARC 1.1): writing pages as records, and reading damaged archives.

Every record is written as a gzip member of its own; members with many records are
read as well. The reader checks each member, header and payload digest. Where a check fails it searches for the next member or version line
from which a whole record can be read, goes on from there, and reports the bytes in
between as a gap, so one bad byte costs one record and never goes unnoticed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm.binary_files import read_binary, write_binary
from iotrace.llm.storage import stored
from iotrace.session import fresh_dir

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_MEMBER_START, _VERSION_LINE = re.compile(re.escape(_MEMBER)), re.compile(re.escape(_VERSION))
_START = re.compile(_MEMBER_START.pattern + b"|" + _VERSION_LINE.pattern)
_STEP = 1 << 16
#: Closes a member whose own last byte, the top byte of its size, is not zero.
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)
RECORDS_PER_FILE = 5_000

_COLUMNS = {
    "file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "problem": pa.string(), "page_id": pa.int64(),
    "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(),
    "refers_to": pa.int64(), "payload": pa.binary(),
}


@dataclass
class Record:
    """One record, or with ``problem`` set, the gap where none could be read."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """Headers and payload of the captured response."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def pack_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzip member with the page as a response, or as a revisit without its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if revisit:
        headers["WARC-Refers-To"] = _urn(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    member = zlib.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", wbits=31)
    return member if member.endswith(b"\0") else member + _EMPTY_MEMBER


def _inflate(data: memoryview, at: int) -> tuple[bytes, int, Exception | None]:
    """A member's content, where it ends, and what is wrong with it; then the content is what came before."""
    member, parts = zlib.decompressobj(wbits=31), []
    while not member.eof:
        if at >= len(data):
            return b"".join(parts), at, ValueError("member is cut off")
        before = member.copy()
        try:
            parts.append(member.decompress(data[at:at + _STEP]))
        except zlib.error as error:
            while True:
                try:
                    parts.append(before.decompress(data[at:at + 1]))
                except zlib.error:
                    return b"".join(parts), at, error
                at += 1
        at = min(at + _STEP, len(data))
    return b"".join(parts), at - len(member.unused_data), None


def _parse(data: bytes | memoryview, at: int) -> tuple[Record, int]:
    """The checked record whose version line is at ``at``, and where it ends."""
    head_end, size = -1, 4096
    while head_end < 0:
        piece = bytes(data[at:at + size])
        head_end = piece.find(b"\r\n\r\n")
        if head_end < 0 and at + size >= len(data):
            raise ValueError("header is cut off")
        size *= 4
    if not piece.startswith(_VERSION):
        raise ValueError("no version line")
    headers = _fields(piece[:head_end])
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no valid length")
    first = at + head_end + 4
    end = first + int(headers["content-length"])
    if bytes(data[end:end + 4]) != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    record = Record(at, end + 4 - at, headers, bytes(data[first:end]))
    expected = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and expected.startswith("sha1:") and (
            payload_digest(record.http[1]) != expected.removeprefix("sha1:")):
        raise ValueError("payload does not match its digest")
    return record, end + 4


def _record_at(data: bytes | memoryview, at: int) -> tuple[list[Record], int]:
    record, end = _parse(data, at)
    return [record], end


def _records_at(data: memoryview, at: int) -> tuple[list[Record], int]:
    """The records of the member or version line at ``at``, with gaps where a member lost some, and where to go on."""
    if bytes(data[at:at + 3]) != _MEMBER:
        return _record_at(data, at)
    content, end, fault = _inflate(data, at)
    found = list(_scan(content, _VERSION_LINE, _record_at))
    gaps = [record for record in found if record.problem]
    if len(gaps) == len(found) and (fault or gaps):
        raise fault or ValueError(gaps[0].problem)
    if fault:
        if not gaps:
            if len(found) == 1 and isinstance(fault, zlib.error):
                raise fault  # The damage can only be in this record.
            found.append(Record(at, 0, problem=str(fault)))
        # The damaged part may have run on into the next member.
        following = _MEMBER_START.search(data, at + 1, end) or _START.search(data, end)
        end = following.start() if following else len(data)
    return [Record(at, end - at, record.headers, record.block, record.problem) for record in found], end


def _scan(data: bytes | memoryview, start: re.Pattern[bytes],
          read: Callable[[bytes | memoryview, int], tuple[list[Record], int]]) -> Iterator[Record]:
    """What ``read`` finds from the beginning on; where it fails, a gap up to the next ``start`` at which it does not."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            found, end = read(data, at)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None and found:
            yield Record(gap, at - gap, problem=problem)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Record(gap, len(data) - gap, problem=problem)


def read_records(content: bytes) -> Iterator[Record]:
    """All whole records of an archive, compressed or not, and the gaps between them, in order.

    Records of one member share its offset and length, as does a gap inside it.
    """
    return _scan(memoryview(content), _START, _records_at)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html``.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` is stored; the others refer to it. Rows repeating that id are stored
    as well, as are payloads that have no id at all. A null ``html`` is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    shared = rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("copies"))
    # Kept apart so that Spark sees how few payloads are shared and can split those with many copies.
    shared = stored(shared.filter(F.col("copies") > 1).select("digest", "stored"), "payloads")
    linked = rows.join(shared, "digest", "left").select("page_id", "url", "html", F.when(
        ~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                members = [pack_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)[:-1]
                           for row in batch.slice(first, 256).to_pylist()]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    write_binary(linked.mapInArrow(pack, "member binary"), "member", path, "\0", records_per_file)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(_COLUMNS.items()))
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            rows = []
            for record in read_records(content.as_buffer()):
                row = {"file": path, "offset": record.offset, "length": record.length, "problem": record.problem}
                if record.problem is None:
                    http, payload = record.http
                    kind = record.headers.get("warc-type")
                    whole = len(payload) if kind == "response" else int(http.get("content-length", 0))
                    row |= {"page_id": _page_of(record.headers.get("warc-record-id")), "record_type": kind,
                            "url": record.headers.get("warc-target-uri"), "payload_bytes": whole, "payload": payload,
                            "payload_digest": record.headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                            "refers_to": _page_of(record.headers.get("warc-refers-to"))}
                rows.append(row)
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record, and per gap with its ``problem``, of all archives in a folder."""
    schema = ", ".join(f"{name} {str(kind).replace('int64', 'long')}" for name, kind in _COLUMNS.items())
    return read_binary(spark, path).mapInArrow(_rows, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and describe the records as read back."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).filter(F.col("problem").isNull()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
