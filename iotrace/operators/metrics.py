"""Evaluation of a scorer: confusion counts, class metrics and curve areas.

Every operator takes a table of ``(label, score, prediction)`` rows, so a
fitted model and a fixed rule are evaluated the same way. Class 1 is the
positive (malicious) class.

* The confusion counts are one aggregate; all four cells are always present.
* Exact ROC and PR areas group rows by score (a map-side partial aggregate),
  then walk the distinct scores from the highest down with distributed
  running totals (``iotrace.operators.ordering``). Ties count one half.
* Binned areas replace the distinct scores with about ``bins`` quantile
  thresholds; the walk then runs over a bounded table.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotrace.operators.ordering import exclusive_prefix_sums
from iotrace.schema import METRIC_SCHEMA


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp (0 for empty cells, also with a single class)."""

    def cell(lab: int, pred: int):
        hit = (F.col(label) == lab) & (F.col(prediction) == pred)
        return F.coalesce(F.sum(hit.cast("long")), F.lit(0)).alias({(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}[(lab, pred)])

    return scored.agg(cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1))


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def _f1(p, r):
    return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r))


def class_metrics_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> dict[str, object]:
    """Per-class precision/recall/F1 and weighted means as expressions over the counts."""
    tn, fp, fn, tp = (F.col(c) for c in (tn, fp, fn, tp))
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    n0, n1 = tn + fp, fn + tp
    n = n0 + n1

    def weighted(a, b):
        return F.when(n > 0, (n0 * F.coalesce(a, F.lit(0.0)) + n1 * F.coalesce(b, F.lit(0.0))) / n)

    return {
        "accuracy": _ratio(tp + tn, n),
        "precision_0": p0, "recall_0": r0, "f1_0": f0,
        "precision_1": p1, "recall_1": r1, "f1_1": f1,
        "precision_w": weighted(p0, p1), "recall_w": weighted(r0, r1), "f1_w": weighted(f0, f1),
    }


def accuracy(counts: DataFrame) -> DataFrame:
    return counts.select(class_metrics_columns()["accuracy"].alias("accuracy"))


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """Three rows, classes '0', '1' and 'weighted', each with precision, recall and F1."""
    m = class_metrics_columns()
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("class"), m[f"precision_{s}"].alias("precision"),
                     m[f"recall_{s}"].alias("recall"), m[f"f1_{s}"].alias("f1"))
            for name, s in (("0", "0"), ("1", "1"), ("weighted", "w"))
        ]
    )
    return counts.select(F.inline(rows))


def score_groups(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score (partial aggregation before the shuffle)."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("p"),
        F.sum((F.col(label) == 0).cast("long")).alias("n"),
    )


def _areas_from_walk(walk: DataFrame, by: list[str] = ()) -> DataFrame:
    """ROC and PR areas, one for each value of ``by``, from groups carrying p, n and the totals before them."""
    tp_before, fp_before = F.col("before_p"), F.col("before_n")
    tp, fp = tp_before + F.col("p"), fp_before + F.col("n")
    prec = tp.cast("double") / (tp + fp)
    prev = F.when((tp_before + fp_before) > 0, tp_before.cast("double") / (tp_before + fp_before)).otherwise(prec)
    sums = walk.groupBy(*by).agg(
        F.sum("p").alias("P"),
        F.sum("n").alias("N"),
        F.sum(F.col("n").cast("double") * (tp_before + F.col("p") / 2.0)).alias("roc_num"),
        F.sum(F.col("p") * (prec + prev) / 2.0).alias("pr_num"),
    )
    P, N = F.col("P"), F.col("N")
    return sums.select(
        *by, F.when((P > 0) & (N > 0), F.col("roc_num") / (P.cast("double") * N)).alias("auc_roc"),
        F.when(P > 0, F.col("pr_num") / P).alias("auc_pr"),
    )


def exact_areas(scored: DataFrame, label: str = "label", score: str = "score", num_ranges: int | None = None) -> DataFrame:
    """One row: exact ROC and PR areas over all distinct scores (null when undefined)."""
    groups = score_groups(scored, label, score).where(F.col("score").isNotNull())
    walk = exclusive_prefix_sums(groups, [F.col("score").desc()], ["p", "n"], num_ranges=num_ranges)
    return _areas_from_walk(walk)


def areas_by(scored: DataFrame, by: list[str]) -> DataFrame:
    """Exact ROC and PR areas for each combination of the columns ``by``."""
    groups = scored.where(F.col("score").isNotNull()).groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
    walk = exclusive_prefix_sums(groups, [*map(F.col, by), F.col("score").desc()], ["p", "n"])
    firsts = walk.groupBy(*by).agg(F.min("before_p").alias("first_p"), F.min("before_n").alias("first_n"))
    return _areas_from_walk(walk.join(firsts, by).withColumns({
        f"before_{c}": F.col(f"before_{c}") - F.col(f"first_{c}") for c in ("p", "n")}), by)


def binned_areas(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 1000,
                 relative_error: float = 1e-4) -> DataFrame:
    """One row: ROC and PR areas over at most ``bins`` quantile thresholds of the score.

    The thresholds (a bounded list) come from one approximate-quantile pass;
    rows are then bucketed JVM-side and the curve is walked over at most
    ``bins`` buckets, whatever the number of rows.
    """
    probs = [i / bins for i in range(1, bins)]
    cuts = scored.where(F.col(score).isNotNull()).approxQuantile(score, probs, relative_error)
    splits = [float("-inf")] + sorted({float(c) for c in cuts if c == c}) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_bucket", handleInvalid="skip").transform(
        scored.where(F.col(score).isNotNull()).select(label, F.col(score).cast("double").alias(score))
    )
    groups = score_groups(bucketed, label, "_bucket")
    earlier = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    walk = groups.select(
        "score", "p", "n",
        F.coalesce(F.sum("p").over(earlier), F.lit(0)).alias("before_p"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_n"),
    )
    return _areas_from_walk(walk)


def curve_summary(scored: DataFrame, by: str, steps: int = 500) -> DataFrame:
    """At most ``2 * steps`` points per value of ``by`` that stand for its score distribution: ``score``, ``p`` and ``n``.

    Neighbouring scores share a point as long as it holds no more than one part in
    ``steps`` of the positives and of the negatives, beside one score that may hold any
    number. Points of many summaries can be put together; a ROC area over them is off by
    about one part in ``steps``, whatever the distribution.
    """
    groups = scored.where(F.col("score").isNotNull()).groupBy(by, "score").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
    walk = exclusive_prefix_sums(groups, [F.col(by), F.col("score").desc()], ["p", "n"])
    totals = walk.groupBy(by).agg(*[f(c).alias(name) for c in ("p", "n") for f, name in (
        (F.sum, f"total_{c}"), (lambda v: F.min(f"before_{v}"), f"first_{c}"))])
    step = lambda c: F.floor(steps * (F.col(f"before_{c}") - F.col(f"first_{c}")) / F.greatest(F.col(f"total_{c}"), F.lit(1)))
    return (walk.join(totals, by).groupBy(by, step("p").alias("step_p"), step("n").alias("step_n"))
            .agg(F.max_by("score", F.col("p") + F.col("n")).alias("score"), F.sum("p").alias("p"), F.sum("n").alias("n"))
            .select(by, "score", "p", "n"))


def summary_areas(points: DataFrame, by: str) -> DataFrame:
    """ROC and PR areas for each value of ``by`` from the points of summaries, which are few."""
    earlier = Window.partitionBy(by).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    groups = points.groupBy(by, "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    return _areas_from_walk(groups.withColumns({
        f"before_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("p", "n")}), [by])


def alert_thresholds(scored: DataFrame, limits: tuple[float, ...] = (0.001, 0.01, 0.05), label: str = "label",
                     score: str = "score") -> DataFrame:
    """Per limit the lowest score from which alerts hit at most that share of the benign rows, and what they find.

    An alert is a row that reaches the threshold, which is null if no score keeps the limit.
    Rows without a score raise no alert but count among all rows.
    """
    groups = score_groups(scored, label, score).persist()
    try:
        totals = groups.agg(F.coalesce(F.sum("p"), F.lit(0)).alias("p"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
        walk = exclusive_prefix_sums(groups.where(F.col("score").isNotNull()), [F.col("score").desc()], ["p", "n"])
    finally:
        groups.unpersist()
    fp, tp = F.col("before_n") + F.col("n"), F.col("before_p") + F.col("p")
    found = []
    for limit in limits:
        kept = fp / F.lit(float(totals["n"] or 1)) <= limit
        found.append(F.struct(
            F.lit(float(limit)).alias("max_false_share"), F.min(F.when(kept, F.col("score").cast("double"))).alias("threshold"),
            F.coalesce(F.max(F.when(kept, fp)), F.lit(0)).alias("fp"), F.coalesce(F.max(F.when(kept, tp)), F.lit(0)).alias("tp")))
    alerts = F.col("tp") + F.col("fp")
    return walk.agg(F.array(*found).alias("found")).select(F.inline("found")).select(
        "*", (F.col("tp") / F.lit(totals["p"] or None).cast("double")).alias("recall"),
        F.when(alerts > 0, F.col("tp") / alerts).alias("precision"))


def evaluate(spark: SparkSession, scored: DataFrame, name: str, label: str = "label", score: str = "score",
             prediction: str = "prediction") -> DataFrame:
    """One metric row as the trainers report it.

    ``precision``, ``recall`` and ``f1`` are those of class 0 (benign), the
    by-label default of the original reports; ``f1_weighted`` is the
    count-weighted F1 over both classes. The areas use ``score``. Each part
    is a small aggregate whose single-row result is assembled on the driver.
    """
    counts = confusion_counts(scored, label, prediction)
    m = class_metrics_columns()
    c = counts.select("tn", "fp", "fn", "tp", m["accuracy"].alias("accuracy"), m["precision_0"].alias("precision"),
                      m["recall_0"].alias("recall"), m["f1_0"].alias("f1"), m["f1_w"].alias("f1_weighted")).first()
    a = exact_areas(scored, label, score).first()
    row = (name, a["auc_roc"], a["auc_pr"], c["accuracy"], c["precision"], c["recall"], c["f1"], c["f1_weighted"],
           int(c["tn"]), int(c["fp"]), int(c["fn"]), int(c["tp"]))
    return spark.createDataFrame([row], METRIC_SCHEMA)


def fixed_scorer(vectors_or_features: DataFrame, score_col: str = "write_read_ratio", threshold: float = 0.5) -> DataFrame:
    """The rule scorer: the write-read ratio as score, class 1 when it reaches ``threshold``."""
    s = F.col(score_col).cast("double")
    return vectors_or_features.select("label", s.alias("score"), (s >= threshold).cast("long").alias("prediction"))


# Reference SQL (DuckDB) over a ``scored(label, score, prediction)`` CTE.
CONFUSION_BODY = """
SELECT CAST(COALESCE(SUM(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tn,
       CAST(COALESCE(SUM(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS fp,
       CAST(COALESCE(SUM(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS fn,
       CAST(COALESCE(SUM(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tp
FROM scored
"""

ACCURACY_BODY = f"""
SELECT CASE WHEN tn + fp + fn + tp > 0 THEN CAST(tp + tn AS DOUBLE) / (tn + fp + fn + tp) END AS accuracy
FROM ({CONFUSION_BODY})
"""

PER_CLASS_BODY = f"""
WITH c AS ({CONFUSION_BODY}),
m AS (
  SELECT tn + fp AS n0, fn + tp AS n1,
         CASE WHEN tn + fn > 0 THEN CAST(tn AS DOUBLE) / (tn + fn) END AS p0,
         CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) END AS r0,
         CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS p1,
         CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS r1
  FROM c
),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM m
)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1 FROM f
UNION ALL SELECT '1', p1, r1, f1 FROM f
UNION ALL SELECT 'weighted',
  CASE WHEN n0 + n1 > 0 THEN (n0 * COALESCE(p0, 0) + n1 * COALESCE(p1, 0)) / (n0 + n1) END,
  CASE WHEN n0 + n1 > 0 THEN (n0 * COALESCE(r0, 0) + n1 * COALESCE(r1, 0)) / (n0 + n1) END,
  CASE WHEN n0 + n1 > 0 THEN (n0 * COALESCE(f0, 0) + n1 * COALESCE(f1, 0)) / (n0 + n1) END
FROM f
"""

AREAS_CTE = """
g AS (
  SELECT score, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p, SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n
  FROM scored WHERE score IS NOT NULL GROUP BY score
),
w AS (
  SELECT score, p, n,
         COALESCE(SUM(p) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS tpb,
         COALESCE(SUM(n) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fpb
  FROM g
),
s AS (
  SELECT SUM(p) AS P, SUM(n) AS N, SUM(n * (tpb + p / 2.0)) AS roc_num,
         SUM(p * ((tpb + p) / (tpb + p + fpb + n) +
                  CASE WHEN tpb + fpb > 0 THEN tpb / (tpb + fpb) ELSE (tpb + p) / (tpb + p + fpb + n) END) / 2.0) AS pr_num
  FROM w
)"""

AUC_ROC_BODY = "WITH " + AREAS_CTE + "\nSELECT CAST(CASE WHEN P > 0 AND N > 0 THEN roc_num / (P * N) END AS DOUBLE) AS auc_roc FROM s"
AUC_PR_BODY = "WITH " + AREAS_CTE + "\nSELECT CAST(CASE WHEN P > 0 THEN pr_num / P END AS DOUBLE) AS auc_pr FROM s"
