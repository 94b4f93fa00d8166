"""Intervals, folds of whole recordings, calibration, importance and delays on rows built here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from iotrace.operators import calibration, models
from iotrace.operators.delays import detection_delays
from iotrace.operators.intervals import METRICS, metric_intervals

SCORED = "recording_id long, label long, score double, prediction long"


def scored_rows(seed: int, recordings: int, size: int) -> list[tuple]:
    """Rows whose recordings differ in how well the score works."""
    draw, rows = random.Random(seed), []
    for recording in range(recordings):
        gap = draw.gauss(1, 0.7)
        for i in range(size):
            score = draw.gauss(gap * (i % 3 == 0), 1)
            rows.append((recording, int(i % 3 == 0), score, int(score > 0.5)))
    return rows


def plain_auc(rows: list[tuple], weights: list[int]) -> float:
    won, ones, zeros = 0.0, 0, 0
    for recording, label, _, _ in sorted(rows, key=lambda row: row[2]):
        ones, won, zeros = (ones + weights[recording], won + weights[recording] * zeros, zeros) if label else (
            ones, won, zeros + weights[recording])
    return won / (ones * zeros)


def test_intervals_match_a_plain_bootstrap(spark):
    rows = scored_rows(1, 30, 40)
    frame = spark.createDataFrame(rows, SCORED)
    found = {row["metric"]: row for row in metric_intervals(spark, frame).collect()}
    assert list(found) == METRICS and all(row["low"] <= row["value"] <= row["high"] for row in found.values())
    assert found["auc_roc"]["value"] == pytest.approx(plain_auc(rows, [1] * 30))
    draw = random.Random(2)

    def weight() -> int:
        n, left = 0, draw.random()
        while left > math.exp(-1):
            n, left = n + 1, left * draw.random()
        return n

    areas, right = [], []
    for _ in range(3000):
        weights = [weight() for _ in range(30)]
        areas.append(plain_auc(rows, weights))
        right.append(sum(weights[r] * (label == p) for r, label, _, p in rows) / sum(weights[r] for r, *_ in rows))
    for name, values in (("auc_roc", areas), ("accuracy", right)):
        values.sort()
        at = lambda share: values[int(share * len(values))]
        assert at(0.005) - 0.002 <= found[name]["low"] <= at(0.045) + 0.002
        assert at(0.955) - 0.002 <= found[name]["high"] <= at(0.995) + 0.002
    assert metric_intervals(spark, frame.repartition(5)).collect() == list(found.values())


def test_intervals_without_spread_or_value(spark):
    one = metric_intervals(spark, spark.createDataFrame(scored_rows(3, 1, 50), SCORED)).collect()
    assert all(row["low"] == pytest.approx(row["value"]) == pytest.approx(row["high"]) for row in one)
    benign = spark.createDataFrame([(1, 0, 0.2, 0), (2, 0, None, 0)], SCORED)
    found = {row["metric"]: tuple(row)[1:] for row in metric_intervals(spark, benign).collect()}
    assert found["auc_roc"] == (None, None, None) and found["accuracy"] == (1.0, 1.0, 1.0)
    assert {tuple(row)[1:] for row in metric_intervals(spark, benign.limit(0)).collect()} == {(None, None, None)}


@pytest.fixture(scope="module")
def operations(spark):
    """Label 1 is likelier with a high ``signal``; ``noise`` has no part in it, and ``fixed`` never changes."""
    return spark.range(3000).select(
        (F.col("id") % 50).alias("recording_id"), F.col("id").alias("row_index"), F.rand(1).alias("signal"), F.rand(2).alias("noise"),
        F.lit(1.0).alias("fixed"), F.rand(3).alias("luck")).withColumn("label", (F.col("luck") < F.col("signal")).cast("long")).persist()


FEATURES = ["signal", "noise", "fixed"]


@pytest.mark.parametrize("family", ["linear_svm", "decision_tree"])
def test_calibration_is_the_closest_rising_curve(spark, operations, family, tmp_path):
    train, held = operations.where("row_index % 2 = 0"), operations.where("row_index % 4 = 1")
    fm = calibration.calibrate(models.fit(family, train, {"maxDepth": 4} if family == "decision_tree" else None, FEATURES), held)
    saved = PipelineModel.load(models.save(fm, str(tmp_path / family)))
    rows = sorted((row["score"], row["label"], row["probability"]) for row in calibration.calibrated_scores(saved, family, held).collect())
    blocks = []  # neighbouring scores are pooled until their shares of label 1 rise
    for score in sorted({row[0] for row in rows}):
        blocks.append([sum(r[1] for r in rows if r[0] == score), sum(r[0] == score for r in rows)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            ones, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + ones, blocks[-1][1] + size]
    assert [row[2] for row in rows] == pytest.approx([ones / size for ones, size in blocks for _ in range(size)])
    test = sorted((r["score"], r["probability"]) for r in calibration.calibrated_scores(saved, family, operations).collect())
    assert all(0 <= a[1] <= b[1] <= 1 for a, b in zip(test, test[1:]))


def test_delays_count_from_the_first_malicious_operation(spark):
    rows = [  # recording, process, time, label, is_write, size, alert
        (1, 7, 50, 0, 1, 10, True), (1, 7, 100, 1, 1, 20, False), (1, 7, 90, 0, 1, 5, False), (1, 7, 130, 0, 1, 40, False),
        (1, 7, 150, 0, 0, 1, True), (1, 7, 150, 1, 1, 80, False), (1, 7, 200, 1, 1, 99, True),
        (1, 8, 10, 1, 1, 3, True), (2, 7, 10, 1, 0, 3, False), (2, 7, 20, 0, 1, 4, False), (2, 9, 10, 0, 1, 3, True)]
    frame = spark.createDataFrame(rows, "recording_id long, process_id long, ts long, label long, is_write long, size_bytes long, alert boolean")
    assert sorted(tuple(row) for row in detection_delays(frame).collect()) == [
        (1, 7, 3, 100, 150, 50, 2, 60), (1, 8, 1, 10, 10, 0, 0, 0), (2, 7, 1, 10, None, None, 1, 4)]
