"""Model reports as tables: convergence, feature maps and importances, tree structure, rankings.

Tree structure is read back from a saved model's own node table (one Parquet
row per node), so inspection is an ordinary Spark scan and join. Per-tree
depth is computed per tree group; a tree's node count is bounded by its
configured depth (at most 2^(depth+1) - 1 nodes), so no group is unbounded.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from iotrace.operators.models import FittedModel


def feature_list(model: PipelineModel) -> list[str]:
    """The feature names of a pipeline, in vector order, from its own assembler."""
    return list(model.stages[0].getInputCols())


def feature_index_map(spark: SparkSession, model: PipelineModel) -> DataFrame:
    names = feature_list(model)
    return spark.createDataFrame(list(enumerate(names)), "feature_index int, feature string")


def convergence_report(spark: SparkSession, fitted: dict[str, FittedModel]) -> DataFrame:
    """Per linear model: iterations run, the limit, convergence, final loss and last improvement.

    The objective history is taken at fit time, since it does not survive a save.
    """
    rows = []
    for name, fm in fitted.items():
        hist = fm.objective_history
        limit = int(fm.estimator.getMaxIter())
        iterations = fm.total_iterations if fm.total_iterations is not None else max(len(hist) - 1, 0)
        iterations = max(1, min(int(iterations), limit))
        rows.append((
            name, iterations, limit, iterations < limit,
            float(hist[-1]) if hist else None,
            float(hist[-2] - hist[-1]) if len(hist) > 1 else None,
        ))
    return spark.createDataFrame(
        rows, "model string, iterations int, max_iter int, converged boolean, final_loss double, last_improvement double"
    )


def feature_importances(spark: SparkSession, models: dict[str, PipelineModel]) -> DataFrame:
    """Normalised importances per model and feature, ranked within each model.

    Importance is each feature's share of split gain weighted by the rows
    reaching the split (per tree normalised and averaged for a forest).
    """
    rows = []
    for name, model in models.items():
        imp = model.stages[-1].featureImportances.toArray()
        total = float(imp.sum())
        for i, f in enumerate(feature_list(model)):
            rows.append((name, i, f, float(imp[i]) / total if total > 0 else 0.0))
    df = spark.createDataFrame(rows, "model string, feature_index int, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature_index"))
    return df.select("model", "feature", "importance", rank.cast("int").alias("rank"))


def _stage_dir(model_path: str, model: PipelineModel | None = None) -> str:
    """Folder of the classifier stage inside a saved pipeline (named index_uid)."""
    model = model or PipelineModel.load(model_path)
    return f"{model_path.rstrip('/')}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}"


def tree_node_table(spark: SparkSession, model_path: str, model: PipelineModel | None = None) -> DataFrame:
    """The saved model's nodes: tree_id, node_id (pre-order) and split details."""
    raw = spark.read.parquet(f"{_stage_dir(model_path, model)}/data")
    if "treeID" in raw.columns:
        raw = raw.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        raw = raw.select(F.lit(0).alias("tree_id"), "*")
    inner = F.col("leftChild") >= 0
    return raw.select(
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("id").cast("int").alias("node_id"),
        F.when(inner, F.col("split.featureIndex")).alias("feature_index"),
        F.when(inner, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(inner, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(inner, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(inner, F.col("gain")).alias("gain"),
        F.col("prediction"),
    )


def tree_weights(spark: SparkSession, model_path: str, model: PipelineModel | None = None) -> DataFrame:
    """Ensemble weight per tree; a single tree has weight 1."""
    model = model or PipelineModel.load(model_path)
    if not hasattr(model.stages[-1], "treeWeights"):
        return spark.createDataFrame([(0, 1.0)], "tree_id int, weight double")
    meta = spark.read.parquet(f"{_stage_dir(model_path, model)}/treesMetadata")
    return meta.select(F.col("_1").cast("int").alias("tree_id"), F.col("_3").alias("weight"))


def tree_nodes(spark: SparkSession, model_path: str, n: int = 3) -> DataFrame:
    """Nodes of the first ``n`` trees, with split features named through the model's feature list."""
    model = PipelineModel.load(model_path)
    names = feature_index_map(spark, model)
    nodes = tree_node_table(spark, model_path, model).where(F.col("tree_id") < n)
    return nodes.join(F.broadcast(names), "feature_index", "left").select(
        "tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "gain", "prediction"
    )


_DEPTH_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("tree_id", T.IntegerType()),
    T.StructField("nodes", T.IntegerType()), T.StructField("depth", T.IntegerType()),
])


def tree_statistics(spark: SparkSession, model_paths: dict[str, str]) -> DataFrame:
    """Per model and tree: node count, depth (edges root to deepest leaf) and ensemble weight."""

    def tree_depth(pdf: pd.DataFrame) -> pd.DataFrame:
        # Walk one tree level by level from the root (node 0).
        children = {int(r.node_id): (r.left_child, r.right_child) for r in pdf.itertuples()}
        depth, frontier = -1, [0]
        while frontier:
            depth += 1
            nxt = []
            for node in frontier:
                left, right = children.get(node, (None, None))
                if left is not None and not pd.isna(left):
                    nxt += [int(left), int(right)]
            frontier = nxt
        return pd.DataFrame([{"model": pdf["model"].iloc[0], "tree_id": int(pdf["tree_id"].iloc[0]),
                              "nodes": len(pdf), "depth": depth}])

    parts = []
    for name, path in model_paths.items():
        model = PipelineModel.load(path)
        nodes = tree_node_table(spark, path, model).select(F.lit(name).alias("model"), "tree_id", "node_id", "left_child",
                                                    "right_child")
        stats = nodes.groupBy("model", "tree_id").applyInPandas(tree_depth, _DEPTH_SCHEMA)
        parts.append(stats.join(tree_weights(spark, path, model), "tree_id", "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "tree_id", "nodes", "depth", F.coalesce("weight", F.lit(1.0)).alias("weight"))


def inspect_model(spark: SparkSession, model_path: str) -> DataFrame:
    """Feature map and importance of a saved tree ensemble, with its tree and node totals."""
    model = PipelineModel.load(model_path)
    est = model.stages[-1]
    imp = est.featureImportances.toArray()
    total = float(imp.sum())
    num_trees = int(est.getNumTrees) if hasattr(est, "getNumTrees") else 1
    total_nodes = int(est.totalNumNodes) if hasattr(est, "totalNumNodes") else int(est.numNodes)
    rows = [(i, f, float(imp[i]) / total if total > 0 else 0.0) for i, f in enumerate(feature_list(model))]
    df = spark.createDataFrame(rows, "feature_index int, feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature_index"))
    return df.select("feature_index", "feature", "importance", rank.cast("int").alias("rank"),
                     F.lit(num_trees).alias("num_trees"), F.lit(total_nodes).alias("total_nodes"))


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Models by test ROC area descending (ties by name) with PR area, class-0 F1 and accuracy."""
    rank = F.row_number().over(Window.orderBy(F.desc("auc_roc"), F.asc("model")))
    return metrics.select(rank.cast("int").alias("rank"), "model", "auc_roc", "auc_pr", "f1", "accuracy").orderBy("rank")


PARAMETER_COLUMNS = {
    "regParam": ("reg_param", "double"), "elasticNetParam": ("elastic_net", "double"), "maxIter": ("max_iter", "int"),
    "maxDepth": ("max_depth", "int"), "numTrees": ("num_trees", "int"), "stepSize": ("step_size", "double"),
}


def cv_table(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [(r["family"], r["candidate"], [float(a) for a in r["fold_aucs"]], float(r["mean_auc"]), r["is_best"])
            for r in results]
    return spark.createDataFrame(
        rows, "family string, candidate int, fold_aucs array<double>, mean_auc double, is_best boolean"
    )


def best_parameters(spark: SparkSession, results: list[dict]) -> DataFrame:
    """The winning candidate of each family with its full settings (null where unused)."""
    rows = []
    for r in results:
        if not r["is_best"]:
            continue
        s = r["settings"]
        vals = []
        for key, (_, typ) in PARAMETER_COLUMNS.items():
            v = s.get(key)
            vals.append(None if v is None else (int(v) if typ == "int" else float(v)))
        rows.append((r["family"], r["candidate"], *vals, float(r["mean_auc"])))
    cols = ", ".join(f"{c} {t}" for c, t in PARAMETER_COLUMNS.values())
    return spark.createDataFrame(rows, f"family string, candidate int, {cols}, mean_auc double")
