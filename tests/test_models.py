"""Model invariants on the sf0.001 tables, with small settings so each fit takes seconds."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from iotrace.operators import models as mdl
from iotrace.operators import reports as rpt
from iotrace.operators.features import usable_rows
from iotrace.operators.metrics import evaluate
from iotrace.operators.sampling import with_split
from iotrace.plans import  modelling, tracework
from tests.conftest import data_dir

SMALL_GBT = {"maxIter": 5, "maxDepth": 4, "stepSize": 0.5, "seed": 42}


def _rows(spark):
    return with_split(usable_rows(tracework.feature_rows(spark, data_dir("sf0.001")))).persist()


def test_saved_model_scores_identically_and_reports_hold(spark):
    rows = _rows(spark)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    fm = mdl.fit("gradient_boosted_trees", train, SMALL_GBT)
    path = mdl.save(fm, mdl.model_dir(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "gradient boosted"))
    assert path.endswith("gradient_boosted")
    before = {(r["recording_id"], r["row_index"]): (r["score"], r["prediction"]) for r in mdl.score(fm, test).collect()}
    after = {(r["recording_id"], r["row_index"]): (r["score"], r["prediction"])
             for r in mdl.score(mdl.load(path), test, "gradient_boosted_trees").collect()}
    assert before == after and all(0.0 <= s <= 1.0 for s, _ in before.values())

    inspected = rpt.inspect_model(spark, path).collect()
    assert [r["feature"] for r in sorted(inspected, key=lambda r: r["feature_index"])] == fm.feature_cols
    assert abs(sum(r["importance"] for r in inspected) - 1.0) < 1e-9
    assert {r["num_trees"] for r in inspected} == {5}

    stats = rpt.tree_statistics(spark, {"gbt": path}).collect()
    assert len(stats) == 5
    for s in stats:
        assert s["nodes"] % 2 == 1 and s["nodes"] <= 2 ** (s["depth"] + 1) - 1 and s["depth"] <= 4
    assert sorted(s["weight"] for s in stats) == [0.5, 0.5, 0.5, 0.5, 1.0]

    nodes = rpt.tree_nodes(spark, path, 2).collect()
    ids = {(n["tree_id"], n["node_id"]) for n in nodes}
    for n in nodes:
        if n["feature"] is not None:
            assert (n["tree_id"], n["left_child"]) in ids and (n["tree_id"], n["right_child"]) in ids

    m = evaluate(spark, mdl.score(fm, test), "gbt").first()
    assert m["tn"] + m["fp"] + m["fn"] + m["tp"] == test.count()
    rows.unpersist()


def test_linear_models_report_convergence(spark):
    rows = _rows(spark)
    train = rows.where(F.col("split") == "train")
    fits = {
        "logistic_regression": mdl.fit("logistic_regression", train, {**mdl.CHOSEN_SETTINGS["logistic_regression"],
                                                                       "maxIter": 1}),
        "linear_svm": mdl.fit("linear_svm", train, {**mdl.CHOSEN_SETTINGS["linear_svm"], "maxIter": 5}),
    }
    report = {r["model"]: r for r in rpt.convergence_report(spark, fits).collect()}
    assert report["logistic_regression"]["iterations"] == 1 and not report["logistic_regression"]["converged"]
    assert 1 <= report["linear_svm"]["iterations"] <= 5
    rows.unpersist()


def test_grid_candidates_follow_listed_order():
    cands = mdl.candidates("gradient_boosted_trees")
    assert [(c["maxIter"], c["stepSize"]) for c in cands] == [
        (30, 0.05), (30, 0.1), (30, 0.5), (50, 0.05), (50, 0.1), (50, 0.5)]
    assert all(c["maxDepth"] == 8 for c in cands)
    assert len(mdl.candidates("logistic_regression")) == 9


def test_candidates_that_differ_in_their_number_of_trees_share_a_fit(spark, monkeypatch):
    family, fitted = "gradient_boosted_trees", []
    monkeypatch.setitem(mdl.GRIDS, family, {"maxIter": [4, 2], "stepSize": [0.1, 0.5]})
    monkeypatch.setitem(mdl.BASE_SETTINGS, family, {"maxDepth": 2, "seed": 42})
    train = modelling.folds_of(_rows(spark), k=2).coalesce(1).persist()
    alone = [[mdl._fold_auc(family, mdl.pipeline(family, settings).fit(train.where(F.col("fold") != fold)),
                            train.where(F.col("fold") == fold)) for fold in range(2)] for settings in mdl.candidates(family)]
    unwatched = mdl.pipeline
    monkeypatch.setattr(mdl, "pipeline", lambda *a, **kw: fitted.append(a) or unwatched(*a, **kw))
    results, _ = mdl.cross_validate(family, train, k=2)
    train.unpersist()
    assert [r["fold_aucs"] for r in results] == alone
    assert len(fitted) == 2 * 2 + 1  # per fold one for each step size, and the winner


def test_training_from_a_stored_table_replaces_models_and_scales_inside_them(spark, tmp_path):
    features = tracework.feature_rows(spark, data_dir("sf0.001")).persist()
    families = ["logistic_regression", "decision_tree"]
    for _ in range(2):
        found = {r["model"]: r for r in modelling.train_from_features(spark, features, str(tmp_path), families).collect()}
    assert list(found) == families and all(r["auc_roc"] > 0.6 for r in found.values())
    assert {r["feature_rows"] for r in found.values()} == {features.count()}
    assert len({r["tn"] + r["fp"] + r["fn"] + r["tp"] for r in found.values()}) == 1

    rows = with_split(usable_rows(features))
    scaled = modelling.fit_train_side(rows, "linear_svm", scaled=True)
    path = mdl.save(scaled, str(tmp_path / "scaled"))
    assert evaluate(spark, mdl.score(mdl.load(path), rows), "svm").first()["auc_roc"] > 0.6
    features.unpersist()


def test_unseen_sets_and_feature_maps(spark):
    root = data_dir("sf0.001")
    for row in modelling.evaluate_on_unseen_sets(spark, root, settings=SMALL_GBT).collect():
        assert row["victim_data"] in ("Set 3", "Set 4") and row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["rows"] > 0
    assert modelling.evaluate_on_unseen_sets(spark, root, ("no such set",), settings=SMALL_GBT).count() == 0
    places = modelling.feature_index_map(spark, root, SMALL_GBT).collect()
    assert len(places) == 19 + 17 and ("no_leak", 0, "is_write") in [tuple(p) for p in places]


def test_tree_reports_read_the_store_once(spark, monkeypatch):
    reads, split_rows = [], modelling.split_rows
    monkeypatch.setattr(modelling, "split_rows", lambda *a, **kw: reads.append(a) or split_rows(*a, **kw))
    settings = {"decision_tree": {"maxDepth": 3, "seed": 42}, "random_forest": {"numTrees": 2, "maxDepth": 3, "seed": 42},
                "gradient_boosted_trees": {**SMALL_GBT, "maxIter": 2}}
    stats = modelling.tree_statistics(spark, data_dir("sf0.001"), settings).collect()
    assert len(reads) == 1 and sorted(r["model"] for r in stats) == [
        "decision_tree", "gradient_boosted_trees", "gradient_boosted_trees", "random_forest", "random_forest"]
    found = modelling.feature_importances(spark, data_dir("sf0.001"), settings).collect()
    assert len(reads) == 2 and len(found) == 3 * 19
