"""Feature statistics for centring and scaling, and inverse-frequency class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iotrace.schema import FEATURES


def feature_scaling_stats(rows: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """One row per feature: vector index, name, mean and sample standard deviation.

    A single aggregate computes all means and deviations in one pass (partial
    aggregation per task); the 2 x 19 results are then unpivoted. A constant
    feature (or a single row) has deviation 0.
    """
    aggs = []
    for i, f in enumerate(feature_cols):
        v = F.col(f).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias(f"s{i}")]
    wide = rows.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(i).alias("index"), F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"),
                   F.col(f"s{i}").alias("stddev")) for i, f in enumerate(feature_cols)]
    )
    return wide.select(F.inline(entries))


def class_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """Per label: rows and weight n / (k * rows), so rows x weight is equal for every class."""
    per = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return per.select(label, "rows", (n.cast("double") / (k * F.col("rows"))).alias("weight"))


SCALING_STATS_BODY = " UNION ALL ".join(
    f"SELECT {i} AS index, '{f}' AS feature, AVG(CAST({f} AS DOUBLE)) AS mean, "
    f"COALESCE(STDDEV_SAMP(CAST({f} AS DOUBLE)), 0.0) AS stddev FROM usable"
    for i, f in enumerate(FEATURES)
)

CLASS_WEIGHTS_BODY = """
SELECT label, rows, CAST(SUM(rows) OVER () AS DOUBLE) / (COUNT(*) OVER () * rows) AS weight
FROM (SELECT label, COUNT(*) AS rows FROM usable GROUP BY label)
"""
