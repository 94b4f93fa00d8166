"""Repeatable sampling, splitting and fold assignment.

Each row draws a uniform number from its own key (see
``iotrace.functions.hashing``), so the result depends only on the rows and
the seed, never on partitioning or task retries. Nothing is collected: the
strata need no driver-side list because the draw itself is per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iotrace.functions.hashing import bucket_of, uniform01
from iotrace.operators.summaries import class_balance

ROW_KEY = ["recording_id", "row_index"]

SAMPLE_PURPOSE = "sample"
SPLIT_PURPOSE = "split"
RECORDING_SPLIT_PURPOSE = "split_recording"
FOLD_PURPOSE = "fold"


def _fraction_for(label: str, fraction: float | dict) -> Column:
    if isinstance(fraction, dict):
        out = None
        for value, frac in fraction.items():
            cond = F.col(label) == F.lit(value)
            out = F.when(cond, F.lit(float(frac))) if out is None else out.when(cond, F.lit(float(frac)))
        return out.otherwise(F.lit(0.0))
    return F.lit(float(fraction))


def stratified_sample(
    df: DataFrame, fraction: float | dict, seed: int = 42, label: str = "label", key: list[str] = ROW_KEY
) -> DataFrame:
    """Keep each row with the probability of its class (one fraction for all by default).

    A Bernoulli draw per row, so the class mix is preserved rather than rebalanced. Rows
    with one key are copies of each other; they are numbered, so that each has a draw of
    its own.
    """
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return df.withColumn("_copy", copy).where(
        uniform01(SAMPLE_PURPOSE, seed, *key, "_copy") < _fraction_for(label, fraction)).drop("_copy")


def with_split(
    df: DataFrame, test_share: float = 0.2, seed: int = 42, key: list[str] = ROW_KEY, purpose: str = SPLIT_PURPOSE
) -> DataFrame:
    """Add ``split`` = 'test' with probability ``test_share`` per row key, else 'train'."""
    u = uniform01(purpose, seed, *key)
    return df.withColumn("split", F.when(u < F.lit(1.0 - test_share), F.lit("train")).otherwise(F.lit("test")))


def train_test_split(vectors: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Row-level 80/20 split, not stratified: one output row per input row with its side."""
    return with_split(vectors, test_share, seed).select("recording_id", "row_index", "label", "split")


def recording_sides(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """One row per recording with its row count and its side; all its rows share that side."""
    per = rows.groupBy("recording_id").agg(F.count(F.lit(1)).alias("rows"))
    return with_split(per, test_share, seed, key=["recording_id"], purpose=RECORDING_SPLIT_PURPOSE).select(
        "recording_id", "rows", "split"
    )


def with_recording_split(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows tagged with their recording's side (the draw is a function of the id alone)."""
    return with_split(rows, test_share, seed, key=["recording_id"], purpose=RECORDING_SPLIT_PURPOSE)


def with_folds(df: DataFrame, k: int = 3, seed: int = 42, key: list[str] = ROW_KEY, fold_col: str = "fold") -> DataFrame:
    """Add a fold number in [0, k) drawn per row key, independent of the label."""
    return df.withColumn(fold_col, bucket_of(FOLD_PURPOSE, seed, k, *key))


def assign_folds(train_rows: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    return with_folds(train_rows, k, seed).select("recording_id", "row_index", "label", "fold")


def sample_balance(sample: DataFrame, label: str = "label") -> DataFrame:
    """Rows and percentage per label of a sample, each with the total of all labels."""
    return class_balance(sample, label).withColumn("total", F.sum("count").over(Window.partitionBy())).orderBy(label)
