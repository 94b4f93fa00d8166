"""Operator semantics on small rows built here, odd cases included."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from iotrace.operators import canonical, features, metrics, ordering, recordings, sampling
from tests.helpers import close

# Sidecar bodies below are made up for the test.
BODIES = [
    '{"Victim Data": "Set 1"}',
    "{'Victim Data': 'Set 1'}",
    '{"Victim Data": "Set 2",}',
    '{"Victim Data": "Set 1"',
    '  {"Victim Data": 12}  ',
    '{"Victim Data": null}',
    '{"Other": 1}',
    '[1, 2]',
    '{"Victim Data": "Set\\u00a01"}',
    '{\n  "Victim Data": "Set 2",\n  "Victim": {"Victim Data": "Set 9"}\n}',
    '{"a": 1} trailing',
    '{"Victim Data": "set 1"}',
]


def _python_verdict(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    v = obj.get("Victim Data")
    return True, v if isinstance(v, str) else None


def test_sidecar_parsing_is_strict_json(spark):
    rows = [(f"s/{i}/recording_{i}_metadata.json", b, None) for i, b in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "sidecar_path string, body string, modified_at timestamp")
    got = {r["sidecar_path"]: (r["is_json"], r["victim_data"]) for r in recordings.parse_sidecars(df).collect()}
    for i, b in enumerate(BODIES):
        assert got[f"s/{i}/recording_{i}_metadata.json"] == _python_verdict(b), b


def test_duplicate_sidecar_rows_collapse(spark):
    rows = [("x/recording_7_metadata.json", '{"Victim Data": "Set 1"}', None)] * 3
    df = spark.createDataFrame(rows, "sidecar_path string, body string, modified_at timestamp")
    out = recordings.parse_sidecars(df).collect()
    assert len(out) == 1 and out[0]["recording_id"] == 7


def test_rejection_reasons_in_order(spark):
    recs = spark.createDataFrame(
        [
            (1, "Benign", "st://r/Benign/1/", ["recording_1.parquet"]),
            (2, "Benign", "st://r/Benign/2/", ["recording_2.parquet", "recording_2_metadata.json"]),
            (3, "Benign", "st://r/Benign/3/", ["recording_3.parquet", "recording_3_metadata.json"]),
            (4, "Benign", "st://r/Benign/4/", ["recording_4.parquet.partial", "recording_4_metadata.json"]),
            (5, "Ransomware", "st://r/Ransomware/5/", ["recording_5.parquet", "recording_5_metadata.json"]),
            (6, "Benign", "st://r/Benign/6/", ["recording_6.parquet"]),
        ],
        "recording_id long, class_folder string, folder_path string, objects array<string>",
    )
    side = spark.createDataFrame(
        [
            ("st://r/Benign/2/recording_2_metadata.json", "{'bad': 1}"),
            ("st://r/Benign/3/recording_3_metadata.json", '{"Victim Data": "Set 3"}'),
            ("st://r/Benign/4/recording_4_metadata.json", '{"Victim Data": "Set 2"}'),
            ("st://r/Ransomware/5/recording_5_metadata.json", '{"Victim Data": "Set 1"}'),
            ("st://r/Benign/6/recording_6_metadata.json", '{"Host": "x"}'),
        ],
        "sidecar_path string, body string",
    )
    status = recordings.recording_status(recs, recordings.parse_sidecars(side))
    reasons = {r["recording_id"]: r["reason"] for r in status.collect()}
    assert reasons == {1: "no_sidecar", 2: "invalid_json", 3: "set_not_allowed", 4: "no_trace", 5: None,
                       6: "no_victim_data"}


def test_canonical_coercion_of_second_spelling(spark):
    v2 = spark.createDataFrame(
        [(1, 0, 0, "p", "n", 4, 0, 0, 0, 0, 0, 0, 0, 0, 4096.7, 10, 1, 5, 9),
         (1, 1, 1, None, "n", 4, 0, 0, 0, 0, 0, 0, 0, 0, float("nan"), 10, 2, 6, 9),
         (1, 2, None, "p", None, 4, 0, 0, 0, 0, 0, 0, 0, 0, 1e30, -1, 3, 7, 9)],
        "recording_id long, row_index long, label long, path string, process_name string, process_id long, "
        "waw_lapse long, raw_lapse long, rar_lapse long, war_lapse long, waw long, raw long, rar long, war long, "
        "io_size double, dev_offset long, opcode int, timestamp_us long, thread_id long",
    )
    out = canonical.normalise_trace(v2)
    assert out.columns == [f.name for f in canonical.CANONICAL_TRACE_SCHEMA.fields]
    assert dict(out.dtypes)["opcode"] == "bigint"
    sizes = [r["size_bytes"] for r in out.orderBy("row_index").collect()]
    assert sizes == [4096, None, None]


def test_clean_keeps_null_names_and_drops_null_numbers(spark):
    rows = [
        (1, 0, 10, 1, 0, 4, 0, 0, 0, 0, 0, 0, 0, 0, 7, None, None, 0),
        (1, 1, 11, 1, 0, 4, 0, 0, 0, 0, None, 0, 0, 0, 7, "a", "b", 1),
        (1, 2, 12, 1, 0, 4, 0, 0, 0, 0, 0, 0, 0, 0, 7, "a", "b", None),
    ]
    df = spark.createDataFrame(rows, canonical.CANONICAL_TRACE_SCHEMA)
    kept = features.clean_trace_rows(df)
    assert "process_name" not in kept.columns
    assert [r["row_index"] for r in kept.collect()] == [0]


def test_feature_edge_cases(spark):
    rows = [
        (1, 0, 10, 1, 5, 0, 8, 0, 0, 0, 1, 2, 3, 4, 7, None, None, 1),
        (1, 1, 11, 1, 5, 4, 8, 1, 1, 1, 0, 0, 0, 0, 7, None, None, 0),
        (1, 2, 12, 3, -1, 4, 0, 0, 0, 0, 0, 0, 0, 0, 7, None, None, 0),
    ]
    df = spark.createDataFrame(rows, canonical.CANONICAL_TRACE_SCHEMA)
    out = {r["row_index"]: r for r in features.feature_table(features.clean_trace_rows(df)).collect()}
    assert out[0]["write_read_ratio"] == 0.0 and out[0]["total_lapse"] == 10
    assert out[1]["write_read_ratio"] == 2.0 and out[1]["total_overlap"] == 11
    assert out[2]["is_write"] == 0 and out[2]["is_read"] == 0 and out[2]["log_offset"] is None
    assert close(out[1]["log_size"], math.log1p(4))
    rejected = features.rejected_feature_rows(features.feature_table(features.clean_trace_rows(df))).collect()
    assert [(r["row_index"], r["feature"]) for r in rejected] == [(2, "log_offset")]


def test_confusion_fixture(spark):
    pairs = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)]
    df = spark.createDataFrame(pairs, "label long, prediction long")
    counts = metrics.confusion_counts(df).first()
    assert (counts["tn"], counts["fp"], counts["fn"], counts["tp"]) == (3, 1, 2, 1)
    per = {r["class"]: r for r in metrics.per_class_metrics(metrics.confusion_counts(df)).collect()}
    assert close(per["0"]["precision"], 0.6) and close(per["0"]["recall"], 0.75)
    assert close(per["1"]["f1"], 0.4) and close(per["weighted"]["f1"], 0.5523809523809524)


def test_single_class_gives_four_counts_and_null_areas(spark):
    df = spark.createDataFrame([(0, 0.2, 0), (0, 0.7, 1)], "label long, score double, prediction long")
    c = metrics.confusion_counts(df).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 1, 0, 0)
    a = metrics.exact_areas(df).first()
    assert a["auc_roc"] is None and a["auc_pr"] is None


def test_tied_scores_example(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.8), (1, 0.6), (0, 0.4), (0, 0.2)], "label long, score double")
    a = metrics.exact_areas(df, num_ranges=3).first()
    assert close(a["auc_roc"], 0.7222222222222222) and close(a["auc_pr"], 0.5972222222222222)


def _brute_roc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_roc_equals_pairwise_count(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 1), float(rnd.randint(0, 40)) / 8) for _ in range(400)]
    df = spark.createDataFrame(pairs, "label long, score double").repartition(5)
    got = metrics.exact_areas(df, num_ranges=4).first()["auc_roc"]
    assert close(got, _brute_roc(pairs))
    binned = metrics.binned_areas(df, bins=1000).first()
    assert abs(binned["auc_roc"] - got) <= 0.02 * got


def test_global_positions_are_consecutive_in_byte_order(spark):
    names = [f"p/{w}" for w in ["b", "a", "é", "Z", "aa", "a0", "~", "ab"]]
    df = spark.createDataFrame([(n,) for n in names], "trace_path string").repartition(3)
    out = ordering.with_global_position(df, [F.col("trace_path")], num_ranges=3).collect()
    got = sorted((r["position"], r["trace_path"]) for r in out)
    want = list(enumerate(sorted(names, key=lambda s: s.encode("utf-8"))))
    assert got == want


def test_split_and_folds_ignore_partitioning(spark):
    rows = [(r, i, i % 2) for r in range(3) for i in range(300)]
    df = spark.createDataFrame(rows, "recording_id long, row_index long, label long")
    one = {(r["recording_id"], r["row_index"]): r["split"] for r in sampling.train_test_split(df.coalesce(1)).collect()}
    many = {(r["recording_id"], r["row_index"]): r["split"] for r in sampling.train_test_split(df.repartition(8)).collect()}
    assert one == many and set(one.values()) == {"train", "test"}
    n = len(rows)
    test = sum(1 for v in one.values() if v == "test")
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    folds = [r["fold"] for r in sampling.assign_folds(df).collect()]
    assert set(folds) == {0, 1, 2}
    sample = sampling.stratified_sample(df, 0.1).collect()
    in_test = sum(1 for r in sample if one[(r["recording_id"], r["row_index"])] == "test")
    assert in_test < len(sample)


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    df = spark.range(500).selectExpr("id AS recording_id", "id AS row_index", "id % 2 AS label")
    kept = sampling.stratified_sample(df.unionAll(df), 0.5).groupBy("recording_id").count().collect()
    copies = [sum(row["count"] == n for row in kept) for n in (1, 2)]
    assert 200 < copies[0] < 300 and 85 < copies[1] < 165
