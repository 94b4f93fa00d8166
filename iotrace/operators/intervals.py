"""Confidence intervals of a scorer's metrics that allow for groups of alike rows.

Operations of one recording resemble each other, so a resample draws a weight per
recording, not per row: a Poisson number with mean 1, from a hash of the recording, the
resample and the seed. Nothing depends on how the rows are partitioned, and all resamples
are summed up in one pass over small counts per recording.
"""

from __future__ import annotations

import itertools
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.functions.hashing import uniform01
from iotrace.operators import metrics as met
from iotrace.operators.ordering import exclusive_prefix_sums

#: Reported metric -> its column among the class metrics; the two areas come from the curves.
COUNTED = {"accuracy": "accuracy", "f1": "f1_0", "precision": "precision_0", "recall": "recall_0", "f1_weighted": "f1_w"}
METRICS = ["auc_roc", "auc_pr", *COUNTED]
CELLS = ["tn", "fp", "fn", "tp"]


def poisson_weight(seed: int, *keys: str) -> Column:
    """A Poisson number with mean 1 that depends on the seed and the keys alone."""
    reached = itertools.accumulate(math.exp(-1) / math.factorial(n) for n in range(18))
    draw = uniform01("resample", seed, *keys)
    return sum(((draw >= share).cast("int") for share in reached), F.lit(0))


def with_score_steps(scored: DataFrame, steps: int) -> DataFrame:
    """Replace scores by the numbers of at most ``2 * steps`` stretches in the same order.

    A stretch holds at most one part in ``steps`` of the positives and of the negatives,
    beside one score that may hold any number. Rows without a score are left out.
    """
    known = scored.where(F.col("score").isNotNull())
    walk = exclusive_prefix_sums(met.score_groups(known), [F.col("score").desc()], ["p", "n"]).persist()
    try:
        total = walk.agg(F.sum("p").alias("p"), F.sum("n").alias("n")).first()
        step = [F.floor(F.col(f"before_{c}") * steps / F.lit(max(total[c] or 0, 1))) for c in ("p", "n")]
        cuts = [row["cut"] for row in walk.groupBy(*step).agg(F.min(F.col("score").cast("double")).alias("cut")).collect()]
    finally:
        walk.unpersist()
    edges = sorted({float("-inf"), float("inf"), *(cut for cut in cuts if cut == cut)})
    if len(edges) == 2:
        edges.insert(1, 0.0)
    return Bucketizer(splits=edges, inputCol="score", outputCol="step", handleInvalid="keep").transform(
        known.withColumn("score", F.col("score").cast("double"))).drop("score").withColumnRenamed("step", "score")


def metric_intervals(spark: SparkSession, scored: DataFrame, by: str = "recording_id", level: float = 0.95, seed: int = 42,
                     resamples: int = 1000, steps: int = 500) -> DataFrame:
    """``value``, ``low`` and ``high`` of each headline metric of scored rows (``by``, ``label``, ``score``, ``prediction``).

    The ends cut off equal shares of the metric's distribution over ``resamples`` draws;
    draws that leave it undefined are ignored, and an undefined value has null ends. For
    the areas, scores are first gathered in ``steps`` (see ``with_score_steps``); what that
    changes on the full rows is taken off the ends again.
    """
    value = met.evaluate(spark, scored, "value").first()
    cell = lambda i: F.count_if((F.col("label") == i // 2) & (F.col("prediction") == i % 2))
    counts = scored.groupBy(by).agg(*[cell(i).alias(name) for i, name in enumerate(CELLS)])
    points = with_score_steps(scored, steps).groupBy(by, "score").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).where("p + n > 0")
    curves = points.groupBy(by).agg(F.collect_list(F.struct("score", "p", "n")).alias("points"))  # at most 2 * steps each
    # Resample 0 counts every recording once.
    draws = F.explode(F.sequence(F.lit(0), F.lit(resamples)))
    weight = F.when(F.col("resample") == 0, 1).otherwise(poisson_weight(seed, by, "resample"))
    drawn = lambda table: table.withColumn("resample", draws).withColumn("weight", weight).where("weight > 0")

    sums = drawn(counts).groupBy("resample").agg(*[F.sum(F.col(c) * F.col("weight")).alias(c) for c in CELLS])
    columns = met.class_metrics_columns()
    sums = sums.select("resample", *[columns[source].alias(name) for name, source in COUNTED.items()])
    resampled = drawn(curves).select("resample", "weight", F.inline("points")).groupBy("resample", "score").agg(
        *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in ("p", "n")])
    areas = met.summary_areas(resampled, "resample")

    cut = (1 - level) / 2
    ends = {}
    for table, names in ((sums, list(COUNTED)), (areas, ["auc_roc", "auc_pr"])):
        row = table.agg(*[column for name in names for column in (
            F.percentile(F.when(F.col("resample") > 0, F.col(name)), F.array(F.lit(cut), F.lit(1 - cut))).alias(name),
            F.max(F.when(F.col("resample") == 0, F.col(name))).alias(f"{name}_whole"))]).first()
        for name in names:
            if value[name] is not None and row[name] is not None:
                ends[name] = [min(max(value[name] + end - row[f"{name}_whole"], 0.0), 1.0) for end in row[name]]
    return spark.createDataFrame([(name, value[name], *ends.get(name, (None, None))) for name in METRICS],
                                 "metric string, value double, low double, high double")
