"""Ingest and streams that are stopped, replayed or corrected end up with each row once."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from iotrace.plans import ingest
from iotrace.session import SMALL_FILES, small_files
from tests.test_late_and_broken_input import put_recording, trace


def batches_of(df) -> dict:
    """Batch and number of rows of each recording."""
    return dict(Counter((row["recording_id"], row["batch_id"]) for row in df.select("recording_id", "batch_id").collect()))


def complete(trace):
    """The trace without nulls, so that cleaning keeps every row."""
    return trace.fillna({column: 0 for column in trace.select_dtypes("number")})


def forget_last_micro_batch(out: str) -> None:
    """What a stop between a micro-batch's output and its checkpoint leaves behind."""
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_repaired_file_is_no_longer_rejected(spark, trace, tmp_path):
    root, out = tmp_path / "store", str(tmp_path / "out")
    put_recording(root, 1, trace.drop(columns="war"))
    manifest = ingest.load_or_build_manifest(spark, str(root), out)
    ingest.write_wave(spark, manifest, [0], out)  # stopped before the ledger entry
    assert ingest.rejects(spark, out).count() == 0
    put_recording(root, 1, trace, sidecar=False)
    assert ingest.ingest(spark, str(root), out).count() == 20 and ingest.rejects(spark, out).count() == 0


def test_large_files_of_a_store_are_shared_out(spark, trace, tmp_path):
    root, out = tmp_path / "store", str(tmp_path / "out")
    large = trace.sample(40_000, replace=True, random_state=1, ignore_index=True)
    # Made-up offsets, so that the large files do not compress to small ones.
    offsets = np.random.default_rng(1).integers(0, 2**50, len(large))
    large = large.assign(offset_bytes=offsets.astype(trace["offset_bytes"].dtype))
    for number in range(60):
        put_recording(root, number, large if number < 8 else trace)
    rows = ingest.ingest(spark, str(root), out, batch_size=100)
    written = rows.groupBy(F.input_file_name()).count().agg(F.max("count"), F.sum("count")).first()
    assert written[1] == 8 * len(large) + 52 * len(trace)
    assert written[0] < written[1] / 2


def test_reading_small_files_leaves_the_session_as_it_was(spark):
    chosen, other = SMALL_FILES
    spark.conf.set(chosen, "1m")
    try:
        with small_files(spark):
            assert (spark.conf.get(chosen), spark.conf.get(other)) == ("1m", SMALL_FILES[other])
        assert (spark.conf.get(chosen), spark.conf.get(other, None)) == ("1m", None)
    finally:
        spark.conf.unset(chosen)
