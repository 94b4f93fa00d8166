"""Evaluation of the fixed rule scorer on the usable feature rows.

The write-read ratio is the score and class 1 is predicted when it reaches
0.5. Because the rule has no fitted state, these jobs pin the metric
operators to exact reference values; model jobs reuse the same operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.operators import metrics as met
from iotrace.operators.canonical import CANONICAL_CTE, normalise_trace
from iotrace.operators.delays import detection_delays
from iotrace.operators.features import USABLE_CTE, clean_trace_rows, feature_table, usable_rows
from iotrace.operators.intervals import metric_intervals as intervals
from iotrace.plans import tracework as tw
from iotrace.sources import tables

SCORER_NAME = "write_read_ratio"


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rule scorer's (label, score, prediction) over every usable row."""
    return met.fixed_scorer(usable_rows(tw.feature_rows(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return met.confusion_counts(scored_rows(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return met.accuracy(confusion_matrix(spark, root))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    return met.per_class_metrics(confusion_matrix(spark, root))


def auc_roc(spark: SparkSession, root: str) -> DataFrame:
    return met.exact_areas(scored_rows(spark, root)).select("auc_roc")


def auc_pr(spark: SparkSession, root: str) -> DataFrame:
    return met.exact_areas(scored_rows(spark, root)).select("auc_pr")


def binned_auc(spark: SparkSession, root: str, bins: int = 1000) -> DataFrame:
    return met.binned_areas(scored_rows(spark, root), bins=bins)


def alert_thresholds(spark: SparkSession, root: str, limits: tuple[float, ...] = (0.001, 0.01, 0.05)) -> DataFrame:
    """The scores from which to raise alerts so that false alarms stay within each share of benign rows."""
    return met.alert_thresholds(scored_rows(spark, root), limits)


def evaluate_scorer(spark: SparkSession, root: str) -> DataFrame:
    """The scorer's name and headline metrics in one row, as the trainers report them."""
    row = met.evaluate(spark, scored_rows(spark, root), SCORER_NAME)
    return row.select(
        F.col("model").alias("name"), "auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall", "f1_weighted"
    )


def metric_intervals(spark: SparkSession, root: str, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Each headline metric of the scorer with an interval that allows for recordings' operations being alike."""
    rows = usable_rows(tw.feature_rows(spark, root))
    ratio = F.col("write_read_ratio")
    scored = rows.select("recording_id", "label", ratio.alias("score"), (ratio >= 0.5).cast("long").alias("prediction")).persist()
    try:
        return intervals(spark, scored, level=level, seed=seed)
    finally:
        scored.unpersist()


def detection_delay(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """How long each malicious process of any recording works before the scorer raises an alert on it."""
    every = reduce(DataFrame.union, map(normalise_trace, tables.trace_tables(spark, root)))
    rows = usable_rows(feature_table(clean_trace_rows(every))).dropDuplicates(["recording_id", "row_index"])
    return detection_delays(rows.withColumn("alert", F.col("write_read_ratio") >= threshold))


# Reference SQL (DuckDB): the scorer over the usable rows, then each metric.
_SCORED = (
    tw._FEATURE_CTES
    + ",\nscored AS (SELECT label, write_read_ratio AS score, CAST(write_read_ratio >= 0.5 AS BIGINT) AS prediction FROM usable)"
)

CONFUSION_MATRIX_SQL = tw._with(_SCORED, met.CONFUSION_BODY)
ACCURACY_SQL = tw._with(_SCORED, met.ACCURACY_BODY)
PER_CLASS_METRICS_SQL = tw._with(_SCORED, met.PER_CLASS_BODY)
AUC_ROC_SQL = tw._with(_SCORED, met.AUC_ROC_BODY)
AUC_PR_SQL = tw._with(_SCORED, met.AUC_PR_BODY)
EVALUATE_SCORER_SQL = tw._with(
    _SCORED,
    f"""
SELECT 'write_read_ratio' AS name, r.auc_roc, p.auc_pr, a.accuracy, c0.f1, c0.precision, c0.recall, cw.f1 AS f1_weighted
FROM ({met.AUC_ROC_BODY}) r, ({met.AUC_PR_BODY}) p, ({met.ACCURACY_BODY}) a,
     (SELECT * FROM ({met.PER_CLASS_BODY}) WHERE class = '0') c0,
     (SELECT * FROM ({met.PER_CLASS_BODY}) WHERE class = 'weighted') cw
""",
)
ALERT_THRESHOLDS_SQL = tw._with(_SCORED, """
SELECT max_false_share, threshold, COALESCE(fp, 0) AS fp, COALESCE(tp, 0) AS tp,
       CASE WHEN p > 0 THEN COALESCE(tp, 0) / p END AS recall, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision
FROM (
  SELECT max_false_share, MIN(score) AS threshold, CAST(MAX(fp) AS BIGINT) AS fp, CAST(MAX(tp) AS BIGINT) AS tp,
         (SELECT COUNT(*) FROM scored WHERE label = 1) AS p
  FROM (VALUES (CAST(0.001 AS DOUBLE)), (0.01), (0.05)) limits(max_false_share)
  LEFT JOIN (
    SELECT DISTINCT score, SUM(CAST(label = 0 AS BIGINT)) OVER (ORDER BY score DESC) AS fp,
           SUM(CAST(label = 1 AS BIGINT)) OVER (ORDER BY score DESC) AS tp
    FROM scored
  ) ON fp <= max_false_share * (SELECT COUNT(*) FROM scored WHERE label = 0)
  GROUP BY max_false_share
)""")

DETECTION_DELAY_SQL = "WITH admitted AS (SELECT recording_id FROM trace_v1 UNION SELECT recording_id FROM trace_v2),\n" + (
    CANONICAL_CTE + ",\n" + USABLE_CTE) + """,
operations AS (SELECT DISTINCT ON (recording_id, row_index) * FROM usable),
onsets AS (
  SELECT recording_id, process_id, COUNT(*) AS malicious, MIN(ts) AS onset
  FROM operations WHERE label = 1 GROUP BY ALL
),
alerts AS (
  SELECT recording_id, process_id, MIN(ts) AS first_alert
  FROM operations JOIN onsets USING (recording_id, process_id)
  WHERE write_read_ratio >= 0.5 AND ts >= onset GROUP BY ALL
),
writes AS (
  SELECT recording_id, process_id, COUNT(*) AS writes, CAST(SUM(size_bytes) AS BIGINT) AS bytes
  FROM operations JOIN onsets USING (recording_id, process_id) LEFT JOIN alerts USING (recording_id, process_id)
  WHERE is_write = 1 AND ts >= onset AND (first_alert IS NULL OR ts < first_alert) GROUP BY ALL
)
SELECT recording_id, process_id, malicious, onset, first_alert, first_alert - onset AS delay_us,
       COALESCE(writes, 0) AS writes_before, COALESCE(bytes, 0) AS bytes_before
FROM onsets LEFT JOIN alerts USING (recording_id, process_id) LEFT JOIN writes USING (recording_id, process_id)
"""
