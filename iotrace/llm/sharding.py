"""Stable assignment of rows to shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone, so no
ring or lookup table is kept, and appending a shard moves rows only into the
new one (about ``1 / (n + 1)`` of them). The walk is the published one of
Lamping and Veach (2014), with its 64-bit generator, so other implementations
agree on the shard of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MULTIPLIER = 2862933555777941757
_TWO_64 = 2**64
_UNSIGNED = "decimal(20,0)"


def _unsigned(value: int) -> Column:
    return F.lit(str(value)).cast(_UNSIGNED)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard in ``[0, shards)`` of an integer key; a null key counts as 0.

    Every step jumps ahead to the next shard count at which the key would move
    and stops past ``shards``, after at most ``shards`` and on average
    ``ln(shards)`` steps. Decimals hold the unsigned 64-bit products exactly.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    seed = (key.cast(_UNSIGNED) + F.when(key < 0, _unsigned(_TWO_64)).otherwise(_unsigned(0))).cast(_UNSIGNED)

    def step(walk: Column, _: Column) -> Column:
        state = ((walk["state"] * F.lit(_MULTIPLIER) + 1) % _unsigned(_TWO_64)).cast(_UNSIGNED)
        draw = F.floor(state / _unsigned(2**33)).cast("double") + 1
        jump = F.floor((walk["next"] + 1) * (F.lit(float(2**31)) / draw)).cast("long")
        moved = F.struct(state.alias("state"), walk["next"].alias("shard"), jump.alias("next"))
        return F.when(walk["next"] < shards, moved).otherwise(walk)

    start = F.struct(seed.alias("state"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda walk: walk["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, the row's gapless position from 0 within its shard.

    A shard is numbered in blocks of keys, each sorted by a task of its own, and
    the blocks' sizes give their offsets, so a shard of any size is never sorted
    in one task. Rows with equal or null keys share a shard and get different
    slots. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    blocks = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = df.drop("shard", "slot").withColumns({
        "shard": jump_shard(F.col(key), shards),
        "_block": F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int"),
    })
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows")).select(
        "shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_block").orderBy(key)
    return (rows.join(offsets, ["shard", "_block"])
            .withColumn("slot", (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
            .select(*[c for c in rows.columns if c not in ("shard", "_block")], "shard", "slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write assigned rows under ``path``, one ``shard=<n>`` folder per shard."""
    df.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Assign all documents to shards by id, with the shard each takes when one more is appended.

    A null text has size 1 and the checksum of an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    sized = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
