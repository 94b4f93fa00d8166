"""Quality by day from summaries, against exact metrics over all rows so far."""

from __future__ import annotations

from pyspark.sql import functions as F

from iotrace.operators import metrics
from iotrace.plans import tracking


def test_areas_so_far_are_near_the_exact_ones(spark, tmp_path):
    # One day has scores in a narrow band, one many equal ones, one a single class.
    rows = spark.range(40_000).select(
        F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 4).cast("int")).alias("day"),
        (F.rand(1) < F.when(F.col("id") % 4 == 0, 0.0).otherwise(0.1)).cast("long").alias("label"),
        F.rand(2).alias("u"), F.col("id")).select(
        "day", "label", (F.when(F.col("id") % 4 == 1, 0.5 + (F.col("u") + 0.3 * F.col("label")) / 1e6)
                         .when(F.col("id") % 4 == 2, F.round(F.col("u") + 0.2 * F.col("label"), 1))
                         .otherwise(F.col("u") + 0.4 * F.col("label"))).alias("score")).withColumn(
        "prediction", (F.col("score") > 0.7).cast("long")).persist()
    path, days = str(tmp_path), [row["day"] for row in rows.select("day").distinct().orderBy("day").collect()]
    for some in ([days[0], days[2]], [days[3]], [days[1]], [days[3]]):
        tracking.add_days(spark, rows.filter(F.col("day").isin(some)), path)
    assert tracking.BatchTable(spark, path).read(tracking.POINTS_SCHEMA).groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 1001
    found = {row["day"]: row for row in tracking.quality_by_day(spark, path).collect()}
    assert sorted(found) == days and found[days[0]]["auc_roc"] is None
    for day in days:
        so_far, got = rows.filter(F.col("day") <= day), found[day]
        assert (got["rows"], got["rows_to_date"]) == (10_000, so_far.count())
        assert {c: got[c] for c in tracking.CELLS} == metrics.confusion_counts(so_far).first().asDict()
        exact = metrics.exact_areas(so_far).first()
        if exact["auc_roc"] is not None:
            assert abs(got["auc_roc"] - exact["auc_roc"]) < 0.004 and abs(got["auc_pr"] - exact["auc_pr"]) < 0.02
