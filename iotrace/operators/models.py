"""Classifier families, their settings and grids, fitting, scoring and model selection.

Each model is a ``PipelineModel``: a ``VectorAssembler`` over the named feature
columns, on request a ``StandardScaler``, and the classifier, so a saved model carries
its own feature list and takes feature-table rows directly.

Scores follow one rule for every family: the predicted probability of class 1,
or for the linear SVM (which has no probability) its signed margin. The
predicted class is derived from that score (probability at least 0.5, margin
above 0), so confusion counts and curve areas always describe the same scores.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iotrace.schema import FEATURES

FAMILIES = ["logistic_regression", "linear_svm", "decision_tree", "random_forest", "gradient_boosted_trees"]

# Settings each family is trained with by default (the tuned choice).
CHOSEN_SETTINGS = {
    "logistic_regression": {"maxIter": 100, "regParam": 0.1, "elasticNetParam": 0.5},
    "linear_svm": {"maxIter": 100, "regParam": 0.1},
    "decision_tree": {"maxDepth": 10, "seed": 42},
    "random_forest": {"numTrees": 75, "maxDepth": 12, "seed": 42},
    "gradient_boosted_trees": {"maxIter": 50, "maxDepth": 8, "stepSize": 0.5, "seed": 42},
}

# Starting settings of each family before grid search.
BASE_SETTINGS = {
    "logistic_regression": {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.0},
    "linear_svm": {"maxIter": 100, "regParam": 0.01},
    "decision_tree": {"maxDepth": 8, "seed": 42},
    "random_forest": {"numTrees": 100, "maxDepth": 10, "seed": 42},
    "gradient_boosted_trees": {"maxIter": 50, "maxDepth": 8, "stepSize": 0.1, "seed": 42},
}

# Grid of candidate values per family; candidates enumerate the product with
# the first listed parameter varying slowest.
GRIDS = {
    "logistic_regression": {"regParam": [0.05, 0.1, 0.15], "elasticNetParam": [0.25, 0.5, 0.75]},
    "linear_svm": {"regParam": [0.05, 0.1, 0.15], "maxIter": [100]},
    "decision_tree": {"maxDepth": [9, 10, 11, 12]},
    "random_forest": {"numTrees": [50, 75], "maxDepth": [10, 12]},
    "gradient_boosted_trees": {"maxIter": [30, 50], "stepSize": [0.05, 0.1, 0.5]},
}

_ESTIMATORS = {
    "logistic_regression": lambda: LogisticRegression(family="binomial"),
    "linear_svm": LinearSVC,
    "decision_tree": DecisionTreeClassifier,
    "random_forest": RandomForestClassifier,
    "gradient_boosted_trees": GBTClassifier,
}

MARGIN_FAMILIES = {"linear_svm"}


def classifier(family: str, settings: dict | None = None, label: str = "label", weight_col: str | None = None):
    """An unfitted classifier of ``family`` with ``settings`` (chosen ones by default)."""
    est = _ESTIMATORS[family]()
    params = dict(CHOSEN_SETTINGS[family] if settings is None else settings)
    if weight_col:
        params["weightCol"] = weight_col
    return est.setParams(featuresCol="features", labelCol=label, **params)


def pipeline(family: str, settings: dict | None = None, feature_cols: list[str] = FEATURES,
             weight_col: str | None = None, scaled: bool = False) -> Pipeline:
    """Feature assembly, on request standardisation, and classifier; a null feature raises rather than passes silently."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="unscaled" if scaled else "features", handleInvalid="error")
    scaler = [StandardScaler(inputCol="unscaled", outputCol="features", withMean=True, withStd=True)] if scaled else []
    return Pipeline(stages=[assembler, *scaler, classifier(family, settings, weight_col=weight_col)])


def candidates(family: str) -> list[dict]:
    """Full settings of each grid candidate, in candidate order."""
    grid = GRIDS[family]
    names = list(grid)
    return [{**BASE_SETTINGS[family], **dict(zip(names, values))} for values in itertools.product(*grid.values())]


@dataclass
class FittedModel:
    """A fitted pipeline with what must be captured at fit time."""

    family: str
    model: PipelineModel
    settings: dict
    feature_cols: list[str]
    objective_history: list[float] = field(default_factory=list)
    total_iterations: int | None = None

    @property
    def estimator(self):
        return self.model.stages[-1]


def _capture_history(fm: FittedModel) -> FittedModel:
    est = fm.estimator
    if fm.family in ("logistic_regression", "linear_svm") and est.hasSummary:
        summary = est.summary() if callable(est.summary) else est.summary
        fm.objective_history = [float(v) for v in summary.objectiveHistory]
        fm.total_iterations = int(summary.totalIterations)
    return fm


def fit(family: str, train: DataFrame, settings: dict | None = None, feature_cols: list[str] = FEATURES,
        weight_col: str | None = None, scaled: bool = False) -> FittedModel:
    """Fit one family on feature-table rows; the linear models' objective history is kept."""
    used = dict(CHOSEN_SETTINGS[family] if settings is None else settings)
    model = pipeline(family, used, feature_cols, weight_col, scaled).fit(train)
    return _capture_history(FittedModel(family, model, used, list(feature_cols)))


def score_source(family: str) -> str:
    """The column of a fitted model's output whose second element is the score."""
    return "rawPrediction" if family in MARGIN_FAMILIES else "probability"


def score_column(family: str):
    return vector_to_array(F.col(score_source(family)))[1]


def prediction_from_score(family: str, score) -> object:
    return (score > 0.0 if family in MARGIN_FAMILIES else score >= 0.5).cast("long")


def score(fm: FittedModel | PipelineModel, rows: DataFrame, family: str | None = None,
          keep: list[str] = ("recording_id", "row_index", "label")) -> DataFrame:
    """Per row: the kept columns, the class-1 score and the predicted class."""
    model = fm.model if isinstance(fm, FittedModel) else fm
    fam = family or (fm.family if isinstance(fm, FittedModel) else family_of(model))
    s = score_column(fam)
    return model.transform(rows).select(*keep, s.alias("score"), prediction_from_score(fam, s).alias("prediction"))


def family_of(model: PipelineModel) -> str:
    name = type(model.stages[-1]).__name__
    return {
        "LogisticRegressionModel": "logistic_regression",
        "LinearSVCModel": "linear_svm",
        "DecisionTreeClassificationModel": "decision_tree",
        "RandomForestClassificationModel": "random_forest",
        "GBTClassificationModel": "gradient_boosted_trees",
    }[name]


def save(fm: FittedModel, path: str) -> str:
    """Save the whole pipeline (assembler included), replacing any model at ``path``."""
    fm.model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name.replace(' ', '_')}"


def _fold_auc(family: str, model: PipelineModel, held_out: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_source(family), labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(model.transform(held_out)))


def with_first_trees(model: PipelineModel, n: int) -> PipelineModel:
    """Boosted trees as they were after ``n`` iterations: a tree depends on those before it only."""
    java, gateway = model.stages[-1]._java_obj, SparkContext.getOrCreate()._gateway
    found, weights = java.trees(), java.treeWeights()
    n = min(n, len(found))
    first = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    first_weights = gateway.new_array(gateway.jvm.double, n)
    for i in range(n):
        first[i], first_weights[i] = found[i], weights[i]
    shorter = gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel(f"{java.uid()}_{n}", first, first_weights)
    return PipelineModel([*model.stages[:-1], GBTClassificationModel(shorter)])


def _served_together(family: str, cands: list[dict]) -> list[list[int]]:
    """Candidates that one fit serves, that to be fitted last: boosted trees that differ in their number only."""
    if family != "gradient_boosted_trees":
        return [[i] for i in range(len(cands))]
    groups: dict[tuple, list[int]] = {}
    for i in sorted(range(len(cands)), key=lambda i: cands[i]["maxIter"]):
        groups.setdefault(tuple(sorted((name, value) for name, value in cands[i].items() if name != "maxIter")), []).append(i)
    return list(groups.values())


def cross_validate(family: str, train: DataFrame, feature_cols: list[str] = FEATURES, fold_col: str = "fold",
                   k: int = 3, parallelism: int = 2) -> tuple[list[dict], FittedModel]:
    """Exact held-out ROC area of every grid candidate on fixed folds, then refit the best.

    The folds are a column of ``train`` (a hash draw per row), so every
    candidate sees the same folds. ``parallelism`` fits run at a time, and each
    is itself distributed; candidates that one fit can serve share it.
    ``train`` is read once per fit, so persist it before.
    Returns one result per candidate and the winner refitted on all rows.
    """
    cands = candidates(family)
    aucs = [[0.0] * k for _ in cands]

    def run(fold: int, group: list[int]) -> None:
        model = pipeline(family, cands[group[-1]], feature_cols).fit(train.where(F.col(fold_col) != fold))
        for i in group:
            served = model if i == group[-1] else with_first_trees(model, cands[i]["maxIter"])
            aucs[i][fold] = _fold_auc(family, served, train.where(F.col(fold_col) == fold))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(run, *zip(*itertools.product(range(k), _served_together(family, cands)))))
    means = [sum(a) / k for a in aucs]
    best = max(range(len(cands)), key=lambda i: (means[i], -i))
    results = [
        {"family": family, "candidate": i, "settings": cands[i], "fold_aucs": aucs[i], "mean_auc": means[i],
         "is_best": i == best}
        for i in range(len(cands))
    ]
    return results, fit(family, train, cands[best], feature_cols)
