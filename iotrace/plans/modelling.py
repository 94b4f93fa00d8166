"""Training, tuning, evaluation and inspection jobs over a recording store.

Model input is the usable feature rows (no null feature) with the repeatable
80/20 split, built from the store tables or taken from a stored feature table.
A split is persisted once for all the families that are fitted and evaluated on
it and released afterwards. Nothing is remembered between jobs: who needs a
fitted model for several reports keeps it. Saved models replace earlier ones and
live under a fresh folder of the session's checkpoint root unless an output
folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iotrace.operators import models as mdl
from iotrace.operators import recordings as rec
from iotrace.operators import reports as rpt
from iotrace.operators import sampling as smp
from iotrace.operators import scaling as scl
from iotrace.operators.canonical import canonical_trace
from iotrace.operators.features import clean_trace_rows, feature_table, usable_rows
from iotrace.operators.metrics import evaluate
from iotrace.plans import datasets, tracework
from iotrace.schema import FEATURE_SETS, FEATURES, METRIC_COLUMNS
from iotrace.session import fresh_dir
from iotrace.sources import tables

NO_LEAK_NAME = "gradient_boosted_trees_no_leak"
WEIGHTED_NAME = "random_forest_weighted"


def split_rows(spark: SparkSession, root: str, by_recording: bool = False, seed: int = 42) -> DataFrame:
    """Usable feature rows tagged 'train'/'test' by row, or by whole recording."""
    rows = usable_rows(tracework.feature_rows(spark, root))
    return smp.with_recording_split(rows, seed=seed) if by_recording else smp.with_split(rows, seed=seed)


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.where(F.col("split") == side)


def fit_train_side(rows: DataFrame, family: str, settings: dict | None = None, feature_set: str = "all",
                   weighted: bool = False, scaled: bool = False) -> mdl.FittedModel:
    """The family fitted on the 'train' side of split rows."""
    train, weight_col = _side(rows, "train"), None
    if weighted:
        weights = scl.class_weights(train).select("label", F.col("weight").alias("class_weight"))
        train, weight_col = train.join(F.broadcast(weights), "label"), "class_weight"
    return mdl.fit(family, train, settings, FEATURE_SETS[feature_set], weight_col, scaled)


def fitted_model(spark: SparkSession, root: str, family: str, settings: dict | None = None, feature_set: str = "all",
                 by_recording: bool = False) -> mdl.FittedModel:
    """The family fitted on the training side of the store's rows."""
    rows = split_rows(spark, root, by_recording).persist()
    try:
        return fit_train_side(rows, family, settings, feature_set)
    finally:
        rows.unpersist()


def saved_model(spark: SparkSession, root: str, family: str, output: str | None = None, **kw) -> str:
    """Path of the fitted family saved with its feature assembly."""
    return mdl.save(fitted_model(spark, root, family, **kw), mdl.model_dir(output or fresh_dir(spark, "models"), family))


def evaluate_model(spark: SparkSession, fm, test: DataFrame, name: str, family: str | None = None) -> DataFrame:
    scored = mdl.score(fm, test, family).persist()
    try:
        return evaluate(spark, scored, name)
    finally:
        scored.unpersist()


def family_metrics(spark: SparkSession, root: str, family: str, name: str | None = None, by_recording: bool = False,
                   **kw) -> DataFrame:
    """Fit on 'train', evaluate on 'test': one metric row."""
    rows = split_rows(spark, root, by_recording).persist()
    try:
        return evaluate_model(spark, fit_train_side(rows, family, **kw), _side(rows, "test"), name or family)
    finally:
        rows.unpersist()


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    return family_metrics(spark, root, "logistic_regression")


def linear_svm(spark: SparkSession, root: str) -> DataFrame:
    return family_metrics(spark, root, "linear_svm")


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return family_metrics(spark, root, "decision_tree")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    return family_metrics(spark, root, "random_forest")


def gradient_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return family_metrics(spark, root, "gradient_boosted_trees")


def train_without_leaky_features(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on the 17 features without clock and process id, split by whole recordings."""
    return family_metrics(spark, root, "gradient_boosted_trees", NO_LEAK_NAME, feature_set="no_leak",
                          by_recording=True)


def class_weighted_training(spark: SparkSession, root: str) -> DataFrame:
    """A random forest fitted with inverse-frequency class weights from the training rows."""
    return family_metrics(spark, root, "random_forest", WEIGHTED_NAME, weighted=True)


def scaled_linear_models(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Both linear models on features standardised with training-side statistics.

    The scaling is a stage of each saved model, which so takes ordinary feature rows.
    """
    rows = split_rows(spark, root).persist()
    base, out = output or fresh_dir(spark, "scaled_models"), []
    try:
        for family in ("logistic_regression", "linear_svm"):
            fm, name = fit_train_side(rows, family, scaled=True), f"{family}_scaled"
            mdl.save(fm, mdl.model_dir(base, name))
            out.append(evaluate_model(spark, fm, _side(rows, "test"), name))
    finally:
        rows.unpersist()
    return _union(out)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def train_families(spark: SparkSession, rows: DataFrame, output: str, families: list[str] | None = None,
                   tune: bool = False, show_leaderboard: bool = True) -> DataFrame:
    """Fit, evaluate, save and rank families on one split of feature rows (``split`` is 'train' or 'test').

    With ``tune`` each family's settings are first chosen by cross-validation on the training side.
    """
    rows, metrics = rows.persist(), []
    try:
        for family in families or mdl.FAMILIES:
            fm = cross_validated(rows, family)[1] if tune else fit_train_side(rows, family)
            mdl.save(fm, mdl.model_dir(output, family))
            metrics.append(evaluate_model(spark, fm, _side(rows, "test"), family))
    finally:
        rows.unpersist()
    ranked = _union(metrics)
    if show_leaderboard:
        rpt.leaderboard(ranked).show(truncate=False)
    return ranked


def train_tuned_models(spark: SparkSession, root: str, output: str | None = None, families: list[str] | None = None,
                       show_leaderboard: bool = True) -> DataFrame:
    """Every family fitted once with its chosen settings on one split, evaluated, saved and ranked."""
    return train_families(spark, split_rows(spark, root), output or fresh_dir(spark, "tuned_models"), families,
                          show_leaderboard=show_leaderboard)


def train_from_features(spark: SparkSession, features: DataFrame, output: str | None = None,
                        families: list[str] | None = None, tune: bool = False, seed: int = 42) -> DataFrame:
    """The same from a stored feature table or a sample of one, with its rows and those unfit for training counted."""
    usable = usable_rows(features)
    metrics = train_families(spark, smp.with_split(usable, seed=seed), output or fresh_dir(spark, "models"), families, tune)
    total, kept = features.count(), usable.count()
    return metrics.select("model", F.lit(total).cast("long").alias("feature_rows"),
                          F.lit(total - kept).cast("long").alias("rejected_rows"), *METRIC_COLUMNS[1:])


def evaluate_on_unseen_sets(spark: SparkSession, root: str, sets: tuple[str, ...] = ("Set 3", "Set 4"),
                            family: str = "gradient_boosted_trees", settings: dict | None = None) -> DataFrame:
    """How well a model trained on the admitted sets does on recordings of others, per set that has rows."""
    model = fitted_model(spark, root, family, settings)
    status = rec.recording_status(tables.recordings(spark, root), tracework.parsed_sidecars(spark, root), list(sets))
    others = rec.admit_recordings(status)
    rows = usable_rows(feature_table(clean_trace_rows(canonical_trace(tables.trace_tables(spark, root), others))))
    rows = rows.join(others.select("recording_id", "victim_data"), "recording_id")
    scored, out = mdl.score(model, rows, keep=["victim_data", "recording_id", "label"]).persist(), []
    try:
        counts = scored.groupBy("victim_data").agg(F.countDistinct("recording_id").alias("recordings"), F.count(F.lit(1)).alias("rows"))
        for found in counts.orderBy("victim_data").collect():  # one row per requested set
            of_set = scored.where(F.col("victim_data") == found["victim_data"])
            out.append(evaluate(spark, of_set, found["victim_data"]).select(
                F.col("model").alias("victim_data"), F.lit(found["recordings"]).cast("long").alias("recordings"),
                F.lit(found["rows"]).cast("long").alias("rows"), *METRIC_COLUMNS[1:]))
    finally:
        scored.unpersist()
    if out:
        return _union(out)
    return spark.createDataFrame([], "victim_data string, recordings long, rows long, " + ", ".join(
        f"{c} {'double' if i < 7 else 'long'}" for i, c in enumerate(METRIC_COLUMNS[1:])))


def feature_index_map(spark: SparkSession, root: str, settings: dict | None = None) -> DataFrame:
    """Vector positions and names as saved boosted-tree models hold them, with and without the leaky features."""
    out = []
    for feature_set in ("all", "no_leak"):
        path = saved_model(spark, root, "gradient_boosted_trees", settings=settings, feature_set=feature_set,
                           by_recording=feature_set == "no_leak")
        out.append(rpt.feature_index_map(spark, mdl.load(path)).select(F.lit(feature_set).alias("feature_set"), "*"))
    return _union(out)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return rpt.leaderboard(train_tuned_models(spark, root, show_leaderboard=False))


def score_rows(spark: SparkSession, root: str, family: str = "gradient_boosted_trees") -> DataFrame:
    """Class-1 score and predicted class of every test row under the fitted family."""
    fm = fitted_model(spark, root, family)
    return mdl.score(fm, _side(split_rows(spark, root), "test"))


def save_and_reload_model(spark: SparkSession, root: str, family: str = "gradient_boosted_trees") -> DataFrame:
    """Scores of the test rows before saving and after loading the saved pipeline in a fresh session.

    The reloaded model scores in a new session over rows it builds itself;
    its scores are written under the work folder and paired back by row key.
    """
    fm = fitted_model(spark, root, family)
    work = fresh_dir(spark, "reload")
    path = mdl.save(fm, mdl.model_dir(work, family))
    key = ["recording_id", "row_index"]
    fresh = spark.newSession()
    reloaded = mdl.load(path)
    after = mdl.score(reloaded, _side(split_rows(fresh, root), "test"), family)
    after.select(*key, F.col("score").alias("score_after"), F.col("prediction").alias("prediction_after")).write.parquet(
        f"{work}/scores_after")
    before = mdl.score(fm, _side(split_rows(spark, root), "test")).select(
        *key, F.col("score").alias("score_before"), F.col("prediction").alias("prediction_before"))
    # Repeated rows share a key; number them within it so each pairs once.
    w = Window.partitionBy(*key).orderBy("score_before")
    b = before.withColumn("_k", F.row_number().over(w))
    a = spark.read.parquet(f"{work}/scores_after")
    a = a.withColumn("_k", F.row_number().over(Window.partitionBy(*key).orderBy("score_after")))
    return b.join(a, key + ["_k"]).select(*key, "score_before", "score_after", "prediction_before", "prediction_after")


def evaluate_saved(spark: SparkSession, model_path: str, rows: DataFrame, name: str | None = None) -> DataFrame:
    """Evaluate a saved pipeline on feature-table rows; its own feature list picks the columns."""
    model = mdl.load(model_path)
    return evaluate_model(spark, model, rows, name or model_path.rstrip("/").rsplit("/", 1)[-1], mdl.family_of(model))


def evaluate_saved_model(spark: SparkSession, root: str, family: str = "gradient_boosted_trees") -> DataFrame:
    path = saved_model(spark, root, family)
    return evaluate_saved(spark, path, _side(split_rows(spark, root), "test"))


def inspect_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Feature map, importances and size of the saved boosted-tree model, read back from storage."""
    return rpt.inspect_model(spark, saved_model(spark, root, "gradient_boosted_trees"))


TREE_FAMILIES = ["decision_tree", "random_forest", "gradient_boosted_trees"]


def fitted_trees(spark: SparkSession, root: str, settings: dict[str, dict] | None = None) -> dict[str, mdl.FittedModel]:
    """Every tree family fitted on one split, for which the store is read once."""
    rows = split_rows(spark, root).persist()
    try:
        return {family: fit_train_side(rows, family, (settings or {}).get(family)) for family in TREE_FAMILIES}
    finally:
        rows.unpersist()


def feature_importances(spark: SparkSession, root: str, settings: dict[str, dict] | None = None) -> DataFrame:
    return rpt.feature_importances(spark, {f: fm.model for f, fm in fitted_trees(spark, root, settings).items()})


def tree_statistics(spark: SparkSession, root: str, settings: dict[str, dict] | None = None) -> DataFrame:
    work = fresh_dir(spark, "models")
    return rpt.tree_statistics(spark, {
        f: mdl.save(fm, mdl.model_dir(work, f)) for f, fm in fitted_trees(spark, root, settings).items()})


def tree_nodes(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return rpt.tree_nodes(spark, saved_model(spark, root, "gradient_boosted_trees"), n)


def convergence_report(spark: SparkSession, root: str, max_iter: int = 100) -> DataFrame:
    fits = {}
    for family in ("logistic_regression", "linear_svm"):
        settings = {**mdl.CHOSEN_SETTINGS[family], "maxIter": max_iter}
        fits[family] = fitted_model(spark, root, family, settings)
    return rpt.convergence_report(spark, fits)


# ------------------------------------------------------------------ tuning


def folds_of(train: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    return smp.with_folds(train, k, seed)


def cross_validated(rows: DataFrame, family: str, parallelism: int = 4) -> tuple[list[dict], mdl.FittedModel]:
    """Grid search of ``family`` on the 'train' side of ``rows``."""
    train = folds_of(_side(rows, "train")).persist()
    try:
        return mdl.cross_validate(family, train, FEATURES, parallelism=parallelism)
    finally:
        train.unpersist()


def cross_validate(spark: SparkSession, root: str, family: str = "gradient_boosted_trees") -> DataFrame:
    """Three-fold cross-validated ROC area of every grid candidate of one family."""
    return rpt.cv_table(spark, cross_validated(split_rows(spark, root), family)[0])


def _tuned_on_sample(spark: SparkSession, root: str, families: list[str], fraction: float):
    work = fresh_dir(spark, "tuning")
    sample = datasets.stratified_downsample(spark, root, fraction, work=work)
    rows = smp.with_split(usable_rows(sample)).persist()
    return {f: cross_validated(rows, f) for f in families}, rows, work


def best_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Winning candidate and settings of every family, tuned on all training rows."""
    rows = split_rows(spark, root).persist()
    try:
        return rpt.best_parameters(spark, [r for f in mdl.FAMILIES for r in cross_validated(rows, f)[0]])
    finally:
        rows.unpersist()


def tune_models_cv(spark: SparkSession, root: str, output: str | None = None, families: list[str] | None = None,
                   show_leaderboard: bool = True, fraction: float = 0.05) -> DataFrame:
    """Tune each family on a stratified sample of ``fraction``, refit the winner, evaluate on the sample's test side, save."""
    families = families or mdl.FAMILIES
    tuned, rows, work = _tuned_on_sample(spark, root, families, fraction)
    output = output or f"{work}/models"
    test = _side(rows, "test")
    out = []
    for family in families:
        results, best = tuned[family]
        win = next(r for r in results if r["is_best"])
        mdl.save(best, mdl.model_dir(output, family))
        m = evaluate_model(spark, best, test, family)
        out.append(m.select("model", F.lit(win["candidate"]).alias("best_candidate"),
                            F.lit(win["mean_auc"]).alias("cv_auc"), *METRIC_COLUMNS[1:]))
    rows.unpersist()
    metrics = _union(out)
    if show_leaderboard:
        rpt.leaderboard(metrics).show(truncate=False)
    return metrics


def tune_on_sample_train_full(spark: SparkSession, root: str, output: str | None = None,
                              fraction: float = 0.05) -> DataFrame:
    """Boosted trees tuned on a stratified sample of ``fraction``, then fitted with the winner on the full training split."""
    family = "gradient_boosted_trees"
    tuned, rows, work = _tuned_on_sample(spark, root, [family], fraction)
    rows.unpersist()
    results, _ = tuned[family]
    win = next(r for r in results if r["is_best"])
    fm = fitted_model(spark, root, family, win["settings"])
    mdl.save(fm, mdl.model_dir(output or f"{work}/final", family))
    test = _side(split_rows(spark, root), "test")
    m = evaluate_model(spark, fm, test, family)
    return m.select("model", F.lit(win["candidate"]).alias("best_candidate"), F.lit(win["mean_auc"]).alias("cv_auc"),
                    *METRIC_COLUMNS[1:])
