"""Scanning recordings as they arrive, and telling what changed in their store."""

from __future__ import annotations

import os
import shutil

import pandas as pd
from iotrace.operators.canonical import normalise_trace
from iotrace.operators.features import clean_trace_rows, feature_table
from iotrace.plans import listing
from tests.test_late_and_broken_input import put_recording


def test_refresh_tells_new_changed_and_removed_folders(spark, tmp_path):
    root, kept = tmp_path / "store", str(tmp_path / "listing")
    trace = pd.DataFrame({"x": [1]})
    refresh = lambda: {(row["recording_id"], row["change"]) for row in listing.refresh_store(spark, str(root), kept).collect()}
    for recording in range(1, 5):
        put_recording(root, recording, trace)
    assert refresh() == {(i, "new") for i in range(1, 5)} and refresh() == set()
    put_recording(root, 1, None, age_days=3)
    (root / "Benign" / "2" / "capture_console.log").write_text("made up")
    shutil.rmtree(root / "Benign" / "3")
    put_recording(root, 9, trace)
    assert refresh() == {(1, "changed"), (2, "changed"), (3, "removed"), (9, "new")} and refresh() == set()


def test_swapped_listings_swap_new_and_removed(spark):
    schema = "recording_id long, folder_path string, objects array<struct<name:string,length:long,modified_at:timestamp>>"
    before = spark.createDataFrame([(1, "a/", []), (2, "b/", [("t", 5, None)]), (4, "d/", [("t", None, None)])], schema)
    after = spark.createDataFrame([(2, "b/", [("t", 6, None)]), (3, "c/", []), (4, "d/", [("t", None, None)])], schema)
    changes = lambda *both: {(row["recording_id"], row["change"]) for row in listing.listing_changes(*both).collect()}
    assert changes(before, after) == {(1, "removed"), (2, "changed"), (3, "new")}
    assert changes(after, before) == {(1, "new"), (2, "changed"), (3, "removed")}
