"""Probabilities from a detector's scores, learned on rows that the detector never saw."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iotrace.operators import models as mdl

CALIBRATED = "calibrated"


def calibrate(fm: mdl.FittedModel, held_out: DataFrame) -> mdl.FittedModel:
    """The model with a last stage that turns its score into a probability of label 1.

    That is the non-decreasing function of the score closest to the labels of ``held_out``
    by least squares. In between its scores the function runs straight, and beyond them it
    stays level. Saving the model saves the calibration.
    """
    # Rows with one score count as one point, so the fit handles distinct scores only.
    points = mdl.score(fm, held_out, keep=["label"]).groupBy("score").agg(
        F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    curve = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows", predictionCol=CALIBRATED).fit(points)
    curve.setFeaturesCol(mdl.score_source(fm.family)).setFeatureIndex(1)
    return mdl.FittedModel(fm.family, PipelineModel([*fm.model.stages, curve]), fm.settings, fm.feature_cols)


def calibrated_scores(model: PipelineModel, family: str, rows: DataFrame,
                      keep: list[str] = ("recording_id", "row_index", "label")) -> DataFrame:
    """Per row the kept columns, the model's ``score`` and its ``probability`` of label 1."""
    return model.transform(rows).select(*keep, mdl.score_column(family).alias("score"), F.col(CALIBRATED).alias("probability"))
