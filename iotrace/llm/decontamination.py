"""Finding and removing benchmark passages in training documents.

Texts are compared as sequences of normalised words. Every window of ten
consecutive words of a benchmark item (the whole item if it is shorter) is put
into a hash set; every window of every document is looked up there and a hit is
confirmed word by word.

While all windows take at most ``max_broadcast_bytes``, about seven times the text of
the benchmark, they are sent to all tasks as a constant, and the documents are scanned
in one pass without a shuffle. Of a larger set only one bit per hash is sent. Windows of
documents whose bit is set, nearly all of them true hits, are joined with the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm.expressions import covered, let, lower_ascii, split_words, window_hash, window_starts

#: Everything in ASCII but lower-case letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
MAX_BROADCAST_BYTES = 8_000_000
#: Bits of the filter for large sets: 16 for each window, and no more than 16 MB.
BITS_PER_WINDOW, MAX_BITS = 16, 1 << 27
_ENTRIES = "array<array<struct<gram:string,items:array<string>>>>"


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), SEPARATORS)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``length``, ``gram`` (words), ``hash`` and the ``items`` that hold them."""
    words = F.col("words")
    length = F.least(F.size(words), F.lit(window))
    starts = F.sequence(F.lit(0), F.size(words) - length)
    grams = F.transform(starts, lambda i: F.struct(
        length.alias("length"), F.xxhash64(F.slice(words, i + 1, length)).alias("hash"),
        F.array_join(F.slice(words, i + 1, length), " ").alias("gram")))
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
            .filter(F.size("words") > 0)
            .select("item_id", F.explode(grams).alias("window")).select("item_id", "window.*")
            .groupBy("length", "hash", "gram").agg(F.collect_set("item_id").alias("items")))


def _hash_set(windows: DataFrame, buckets: int) -> Column:
    """The windows as a constant array of buckets, indexed by hash modulo ``buckets``."""
    entry = F.struct("gram", "items")
    filled = windows.groupBy(F.pmod("hash", F.lit(buckets)).cast("int").alias("bucket")).agg(
        F.to_json(F.collect_list(entry)).alias("entries")).collect()
    table = ["null"] * buckets
    for row in filled:
        table[row["bucket"]] = row["entries"]
    return F.from_json(F.lit(f"[{','.join(table)}]"), _ENTRIES)


def _scan(words: Column, table: Column, buckets: int, lengths: list[int]) -> Column:
    """Hits of one document as ``start``, ``length`` and ``items``."""

    def hits(length: int) -> Column:
        def bucket(start: Column) -> Column:
            return F.get(table, F.pmod(window_hash(words, start, length), F.lit(buckets)).cast("int"))

        def confirmed(start: Column) -> Column:
            gram = F.array_join(F.slice(words, start + 1, length), " ")
            same = F.filter(bucket(start), lambda entry: entry["gram"] == gram)
            # Windows are distinct, so at most one is the same; its items are empty if they have no id.
            return F.struct(start.alias("start"), F.lit(length).alias("length"), F.get(same, F.lit(0))["items"].alias("items"))

        candidates = F.filter(window_starts(words, length), lambda start: bucket(start).isNotNull())
        return F.filter(F.transform(candidates, confirmed), lambda hit: hit["items"].isNotNull())

    return F.concat(*[hits(length) for length in lengths])


def _hash_bits(windows: DataFrame, bits: int) -> Column:
    """A constant array of 64-bit numbers that has, for each window, the bit of its hash modulo ``bits`` set."""
    bit = F.pmod("hash", F.lit(bits))
    one = F.expr(f"shiftleft(1L, cast(pmod(hash, {bits}L) % 64 as int))")
    filled = windows.groupBy(F.floor(bit / 64).alias("place")).agg(F.bit_or(one).alias("bits")).collect()
    numbers = ["0"] * (bits // 64)
    for row in filled:
        numbers[row["place"]] = str(row["bits"])
    return F.from_json(F.lit(f"[{','.join(numbers)}]"), "array<bigint>")


def _joined_hits(docs: DataFrame, windows: DataFrame, lengths: list[int], total: int) -> DataFrame:
    """Rows of ``docs`` (``_row``, ``_words``) with their hits; only windows that pass the filter are moved."""
    words = F.col("_words")
    bits = min(MAX_BITS, 64 << (BITS_PER_WINDOW * total // 64).bit_length())

    def spans_of(length: int, table: Column) -> Column:
        def is_set(start: Column) -> Column:
            bit = F.pmod(window_hash(words, start, length), F.lit(bits))
            place = F.get(table, F.floor(bit / 64).cast("int"))
            return F.getbit(place, (bit % 64).cast("int")) == 1

        return F.transform(F.filter(window_starts(words, length), is_set), lambda start: F.struct(
            start.alias("start"), window_hash(words, start, length).alias("hash"),
            F.array_join(F.slice(words, start + 1, length), " ").alias("gram")))

    spans = let(_hash_bits(windows, bits), lambda table: F.concat(*[spans_of(length, table) for length in lengths]))
    found = (docs.select("_row", F.explode(spans).alias("span")).select("_row", "span.*")
             .join(windows, ["hash", "gram"])
             .groupBy("_row").agg(F.collect_list(F.struct("start", "length", "items")).alias("_hits")))
    return docs.join(found, "_row", "left")


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                       max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Every row of ``docs`` with ``contamination``: ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``n_hit`` counts words inside any benchmark window, ``items`` lists the ids of
    the items found, as strings in ascending order, and ``spans`` the windows hit
    as zero-based word ``start`` and ``length``. An item without an id is found as
    well, but not listed. A null or wordless text has no
    words and no hits; null and wordless items, and an empty benchmark, match
    nothing. Repeated rows are judged alike. A column called ``contamination`` is replaced.
    """
    docs = docs.drop("contamination")
    windows = benchmark_windows(benchmark, window)
    sizes = windows.groupBy("length").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum(F.octet_length("gram") + F.aggregate("items", F.lit(0), lambda n, i: n + F.octet_length(i))).alias("bytes")
    ).collect()
    total, lengths = sum(row["windows"] for row in sizes), sorted(row["length"] for row in sizes)
    none = F.array().cast("array<struct<start:int,length:int,items:array<string>>>")

    def summary(words: Column, hits: Column) -> Column:
        ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"], h["length"])))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            covered(ordered, lambda s: s["length"], lambda s: s["start"]).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda h: h["items"])))).alias("items"),
            ordered.alias("spans"))

    if not total:
        return docs.withColumn("contamination", let(_words(F.col(text)), lambda words: summary(words, none)))
    if sum(row["bytes"] for row in sizes) <= max_broadcast_bytes:
        buckets = 4 * total
        return docs.withColumn("contamination", let(_hash_set(windows, buckets), lambda table: let(
            _words(F.col(text)), lambda words: let(
                _scan(words, table, buckets, lengths), lambda hits: summary(words, hits)))))
    keyed = docs.withColumns({"_row": F.expr("uuid()"), "_words": _words(F.col(text))}).checkpoint()
    return (_joined_hits(keyed, windows, lengths, total)
            .withColumn("contamination", summary(F.col("_words"), F.coalesce("_hits", none)))
            .select(*docs.columns, "contamination"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = F.col("contamination")
    return find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", found).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"))
