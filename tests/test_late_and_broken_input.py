"""Input that arrives late, in part or damaged must neither vanish nor count twice."""

from __future__ import annotations

import json
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from iotrace.functions.casting import to_long
from iotrace.functions.jsontext import parsed_object
from iotrace.operators.metrics import _areas_from_walk
from iotrace.plans import ingest
from tests.conftest import data_dir


def put_recording(root, recording_id: int, trace: pd.DataFrame | None, sidecar: bool = True, age_days: int = 0,
                  victim: str = "Set 1") -> None:
    folder = root / "Benign" / str(recording_id)
    folder.mkdir(parents=True, exist_ok=True)
    if trace is not None:
        trace.to_parquet(folder / f"recording_{recording_id}.parquet")
    if sidecar:
        path = folder / f"recording_{recording_id}_metadata.json"
        path.write_text(json.dumps({"Victim Data": victim}))
        then = time.time() - 86400 * age_days
        os.utime(path, (then, then))


@pytest.fixture(scope="module")
def trace() -> pd.DataFrame:
    rows = pd.read_parquet(os.path.join(data_dir("sf0.001"), "trace_v1.parquet"))
    return rows.head(20).drop(columns=["recording_id", "row_index"])


def test_interrupted_manifest_is_built_again(spark, trace, tmp_path):
    root, out = tmp_path / "store", tmp_path / "out"
    put_recording(root, 1, trace)
    (out / "manifest" / "version=0" / "_temporary").mkdir(parents=True)
    assert ingest.ingest(spark, str(root), str(out)).count() == 20


def test_only_one_object_is_a_sidecar(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} junk }', '{"a":1} {"b":2}', '{"a":1},{"b":2}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = df.select("i", parsed_object("body").isNotNull().alias("ok")).orderBy("i").collect()
    assert [row["ok"] for row in found] == [True, True, False, False, False]


def test_double_beyond_bigint_is_null(spark):
    df = spark.createDataFrame([(2.0**63,), (-(2.0**63),), (4096.7,), (float("nan"),)], "x double")
    assert [row[0] for row in df.select(to_long(F.col("x"), T.DoubleType())).collect()] == [None, -(2**63), 4096, None]


def test_roc_area_of_billions_of_rows(spark):
    half = 4_000_000_000
    walk = spark.createDataFrame([(half, 0, 0, 0), (0, half, half, 0)], "p long, n long, before_p long, before_n long")
    assert _areas_from_walk(walk).first()["auc_roc"] == 1.0
