"""Manifest jobs over the tabular store: batches of admitted trace paths and their audit.

The manifest is the admitted trace paths in byte order, numbered and cut into
batches of a fixed size; it never looks inside the trace files. It is
persisted under an output root and reused when it already exists there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from iotrace.operators import recordings as rec
from iotrace.plans import ingest as ing
from iotrace.plans import tracework as tw
from iotrace.session import fresh_dir


def recording_manifest(spark: SparkSession, root: str, output: str | None = None,
                       batch_size: int = ing.BATCH_SIZE) -> DataFrame:
    """The stored manifest under ``output`` (built from the store tables on first use)."""
    output = output or fresh_dir(spark, "manifest")
    path = f"{output.rstrip('/')}/manifest"
    stored = ing._read_or_none(spark, path, ing.MANIFEST_SCHEMA)
    if stored is None:
        ing.manifest_from_admitted(tw.admitted_recordings(spark, root), batch_size).write.parquet(path)
        stored = spark.read.schema(ing.MANIFEST_SCHEMA).parquet(path)
    return stored


def pending_batches(spark: SparkSession, root: str, done: list[int] | tuple = (), batch_size: int = ing.BATCH_SIZE,
                    output: str | None = None) -> DataFrame:
    """Manifest batches not in ``done`` (ids outside the manifest are ignored)."""
    manifest = recording_manifest(spark, root, output, batch_size)
    done_df = spark.createDataFrame([(int(b),) for b in done], "batch_id bigint")
    return ing.pending_batches(manifest, done_df)


def batch_summary(spark: SparkSession, root: str, batch_size: int = ing.BATCH_SIZE) -> DataFrame:
    """Per manifest batch: files, files with rows in either trace table, canonical rows."""
    manifest = ing.manifest_from_admitted(tw.admitted_recordings(spark, root), batch_size)
    return ing.batch_summary(manifest, tw.canonical_trace(spark, root).select("recording_id"))


def _manifest_sql(batch_size: int = ing.BATCH_SIZE) -> str:
    return tw._with(
        rec.STATUS_CTE,
        f"SELECT trace_path, recording_id, CAST(ROW_NUMBER() OVER (ORDER BY trace_path) - 1 AS BIGINT) AS position, "
        f"CAST((ROW_NUMBER() OVER (ORDER BY trace_path) - 1) // {batch_size} AS BIGINT) AS batch_id FROM admitted",
    )


RECORDING_MANIFEST_SQL = _manifest_sql()

PENDING_BATCHES_SQL = tw._with(
    rec.STATUS_CTE,
    f"""SELECT batch_id, COUNT(*) AS files, MIN(trace_path) AS first_path, MAX(trace_path) AS last_path
FROM ({_manifest_sql()}) GROUP BY batch_id""",
)

BATCH_SUMMARY_SQL = tw._with(
    tw._TRACE_CTES,
    f"""SELECT m.batch_id, COUNT(*) AS files,
       CAST(SUM(CASE WHEN c.n IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS readable_files,
       CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS rows
FROM ({_manifest_sql()}) m
LEFT JOIN (SELECT recording_id, COUNT(*) AS n FROM canonical GROUP BY recording_id) c USING (recording_id)
GROUP BY m.batch_id""",
)
