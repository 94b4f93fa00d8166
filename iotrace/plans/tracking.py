"""A detector's quality day by day, from a small summary of each day.

Scored rows are read once, on their own day. What is kept of a day are its confusion
counts and at most a thousand points of its score distribution, so the areas over all
days so far need no earlier rows. A day that is added again replaces what was kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from iotrace.operators import metrics as met
from iotrace.operators.features import usable_rows
from iotrace.plans import tracework as tw
from iotrace.session import fresh_dir
from iotrace.sources import tables
from iotrace.sources.batches import BatchTable, new_attempt

CELLS = ["tn", "fp", "fn", "tp"]
POINTS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("p", T.LongType()), T.StructField("n", T.LongType()),
])
COUNTS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ["batch_id", "rows", *CELLS]])


def add_days(spark: SparkSession, scored: DataFrame, path: str) -> None:
    """Summarise the days of scored rows (``day``, ``label``, ``score``, ``prediction``) and keep that under ``path``.

    A day must come whole. Batches are numbered by days since 1970.
    """
    table, attempt = BatchTable(spark, path), new_attempt()
    rows = scored.withColumn("batch_id", F.unix_date("day").cast("long"))
    cell = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))
    table.write(rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), *[
        cell(i // 2, i % 2).alias(name) for i, name in enumerate(CELLS)]), attempt, kind="counts")
    table.write(met.curve_summary(rows, "batch_id"), attempt)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{path.rstrip('/')}/counts/attempt={attempt}")
    table.commit([row["batch_id"] for row in counts.select("batch_id").collect()], attempt)


def quality_by_day(spark: SparkSession, path: str) -> DataFrame:
    """For each day its ``rows``, and counts and areas over all rows up to and including it."""
    table = BatchTable(spark, path)
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    counts = table.read(COUNTS_SCHEMA, kind="counts").select(
        "batch_id", "rows", F.sum("rows").over(so_far).alias("rows_to_date"), *[F.sum(c).over(so_far).alias(c) for c in CELLS])
    days = F.array(*[F.lit(day).cast("long") for day in sorted(table.current())]).cast("array<long>")
    points = table.read(POINTS_SCHEMA).withColumn("until", F.explode(F.filter(days, lambda day: day >= F.col("batch_id"))))
    areas = met.summary_areas(points, "until")
    return counts.join(areas, counts["batch_id"] == areas["until"], "left").select(
        F.date_from_unix_date(F.col("batch_id").cast("int")).alias("day"), "rows", "rows_to_date", *CELLS, "auc_roc", "auc_pr")


def track_detector_quality(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The write-read rule's quality by the day on which recordings were uploaded."""
    path = path or fresh_dir(spark, "quality")
    days = tables.recordings(spark, root).select("recording_id", F.to_date("uploaded_at").alias("day"))
    rows = usable_rows(tw.feature_rows(spark, root)).join(days, "recording_id")
    ratio = F.col("write_read_ratio")
    add_days(spark, rows.select("day", "label", ratio.alias("score"), (ratio >= 0.5).cast("long").alias("prediction")), path)
    return quality_by_day(spark, path)
