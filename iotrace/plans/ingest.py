"""Restartable ingest of a recording store into the canonical trace table.

State lives under the output root::

    <output>/folders/   every listed folder with its admission status and reason
    <output>/manifest/  trace paths in byte order, with position, batch id and why one no longer counts
    <output>/data/      ingested rows, <output>/files/ the trace files they came from or why one has none,
    <output>/ledger/    and the batches that are complete (see ``iotrace.sources.batches``)

A run reuses the stored manifest (a first run builds it), skips batches the
ledger records, and writes the rest a wave of batches at a time: footer check,
one scan per schema group, write, then ledger entry. What a run wrote before it
was stopped is not seen without that entry, so no batch is lost or doubled. New
folders extend the manifest after its highest position and batch id.

``apply_corrections`` also takes out recordings whose sidecar no longer admits
them. What is left to do always follows from the manifest and the ledger, so it
may be stopped anywhere and run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from iotrace.operators import recordings as rec
from iotrace.operators.ordering import with_global_position
from iotrace.schema import INGESTED_SCHEMA
from iotrace.session import small_files
from iotrace.sources import footers as ft
from iotrace.sources import store
from iotrace.sources.batches import BatchTable, new_attempt

BATCH_SIZE = 50
MAX_ROWS_PER_FILE = 500_000

MANIFEST_SCHEMA = T.StructType([
    T.StructField("trace_path", T.StringType()), T.StructField("recording_id", T.LongType()),
    T.StructField("position", T.LongType()), T.StructField("batch_id", T.LongType()),
])
STORED_MANIFEST_SCHEMA = T.StructType([*MANIFEST_SCHEMA, T.StructField("reason", T.StringType())])
FILES_SCHEMA = T.StructType([
    T.StructField("recording_id", T.LongType()), T.StructField("trace_path", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def _path(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).collect()
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def folder_status(spark: SparkSession, root: str) -> DataFrame:
    """Every folder under the class folders with its admission verdict."""
    folders = store.folders(store.list_objects(spark, root))
    return rec.recording_status(folders, rec.parse_sidecars(store.read_sidecars(spark, root)))


def assign_positions(new_paths: DataFrame, start_position: int, start_batch: int, batch_size: int) -> DataFrame:
    """Number new admitted paths in byte order after the stored ones and cut them into batches.

    Positions continue after the highest stored one; batch ids continue after
    the highest stored batch, so a partly filled last batch is never reopened.
    """
    ranked = with_global_position(new_paths, [F.col("trace_path")], "_rank")
    return ranked.select(
        "trace_path", "recording_id",
        (F.col("_rank") + F.lit(start_position)).alias("position"),
        (F.floor(F.col("_rank") / F.lit(batch_size)) + F.lit(start_batch)).cast("long").alias("batch_id"),
    )


def read_manifest(spark: SparkSession, output: str) -> tuple[DataFrame | None, int]:
    """The manifest, or none if it has no rows, and the number of its next version.

    A version counts once it is recorded, which happens after all of it is written.
    """
    recorded = _read_or_none(spark, _path(output, "manifest_versions"), T.StructType([T.StructField("version", T.LongType())]))
    latest = recorded.agg(F.max("version")).first()[0] if recorded is not None else None
    if latest is None:
        return None, 0
    manifest = spark.read.schema(STORED_MANIFEST_SCHEMA).parquet(_path(output, f"manifest/version={latest}"))
    return (None if manifest.isEmpty() else manifest), latest + 1


def _store_manifest(spark: SparkSession, output: str, version: int, manifest: DataFrame) -> DataFrame:
    # Replaces what an interrupted run left under this number.
    manifest.select(*STORED_MANIFEST_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
        _path(output, f"manifest/version={version}"))
    spark.range(version, version + 1).toDF("version").coalesce(1).write.mode("append").parquet(
        _path(output, "manifest_versions"))
    return spark.read.schema(STORED_MANIFEST_SCHEMA).parquet(_path(output, f"manifest/version={version}"))


def _stored_status(spark: SparkSession, root: str, output: str) -> DataFrame:
    with small_files(spark):
        folder_status(spark, root).write.mode("overwrite").parquet(_path(output, "folders"))
    return spark.read.parquet(_path(output, "folders"))


def _added(stored: DataFrame | None, status: DataFrame, batch_size: int) -> DataFrame:
    """Entries for admitted paths that have none, numbered on from the stored ones."""
    new, position, batch = rec.admit_recordings(status).select("trace_path", "recording_id"), 0, 0
    if stored is not None:
        tops = stored.agg(F.max("position").alias("p"), F.max("batch_id").alias("b")).first()
        position, batch = tops["p"] + 1, tops["b"] + 1
        new = new.join(stored.filter("reason IS NULL").select("trace_path"), "trace_path", "left_anti")
    return assign_positions(new, position, batch, batch_size).withColumn("reason", F.lit(None).cast("string"))


def load_or_build_manifest(spark: SparkSession, root: str, output: str, batch_size: int = BATCH_SIZE,
                           refresh: bool = False) -> DataFrame:
    """The stored manifest; built on the first run, extended with new folders when ``refresh``."""
    stored, version = read_manifest(spark, output)
    if stored is not None and not refresh:
        return stored
    added = _added(stored, _stored_status(spark, root, output), batch_size)
    return _store_manifest(spark, output, version, added if stored is None else stored.unionByName(added))


def correct_manifest(spark: SparkSession, root: str, output: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The manifest in line with the sidecars as they are now.

    An entry that no longer counts keeps its place and gets the reason, ``no_folder``
    if the folder is gone. It stays that way: a path that is admitted again gets a new
    entry, like paths admitted for the first time. Nothing is stored if nothing changed.
    """
    stored, version = read_manifest(spark, output)
    if stored is None:
        return load_or_build_manifest(spark, root, output, batch_size, refresh=True)
    status = _stored_status(spark, root, output)
    verdict = status.select("trace_path", F.coalesce("reason", F.lit("")).alias("verdict"))
    now = F.when(F.col("reason").isNotNull(), F.col("reason")).otherwise(
        F.nullif(F.coalesce("verdict", F.lit("no_folder")), F.lit("")))
    judged = stored.join(verdict, "trace_path", "left").withColumn("now", now)
    changed = not judged.filter("reason IS NULL AND now IS NOT NULL").isEmpty()
    kept = judged.select(*MANIFEST_SCHEMA.fieldNames(), F.col("now").alias("reason"))
    added = _added(kept, status, batch_size)
    if not changed and added.isEmpty():
        return stored
    return _store_manifest(spark, output, version, kept.unionByName(added))


def committed_batches(spark: SparkSession, output: str) -> DataFrame:
    return BatchTable(spark, output).ledger()


def pending_batches(manifest: DataFrame, done: DataFrame) -> DataFrame:
    """Batches of the manifest the ledger does not record: files, first and last path."""
    per = manifest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.min("trace_path").alias("first_path"), F.max("trace_path").alias("last_path")
    )
    return per.join(done.select("batch_id"), "batch_id", "left_anti")


def write_files(table: BatchTable, files: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> tuple[str, dict[int, Row]]:
    """Read trace files (``trace_path``, ``recording_id``, ``batch_id``) and write their rows and what became of each file.

    Returns the attempt, not yet committed, and the counts of each batch, which come
    from the footers.
    """
    facts = ft.with_reason(ft.footers(files)).join(files, "trace_path").persist()
    attempt = new_attempt()
    try:
        groups: dict[str, list[str]] = {}
        for row in facts.where(F.col("reason").isNull()).select("trace_path", "schema_json").collect():
            groups.setdefault(row["schema_json"], []).append(row["trace_path"])
        # Only a wave of files, so their ids are few.
        rows = ft.read_groups(table.spark, groups).join(F.broadcast(files.select("recording_id", "batch_id")), "recording_id")
        table.write(rows.select(*INGESTED_SCHEMA.fieldNames()), attempt, max_rows_per_file=max_rows_per_file)
        table.write(facts.select(*FILES_SCHEMA.fieldNames()), attempt, kind="files")
        return attempt, _file_counts(facts)
    finally:
        facts.unpersist()


def _file_counts(files: DataFrame) -> dict[int, Row]:
    healthy = F.col("reason").isNull()
    return {row["batch_id"]: row for row in files.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(healthy).alias("readable_files"),
        F.coalesce(F.sum(F.when(healthy, F.col("rows"))), F.lit(0)).alias("rows")).collect()}


def write_wave(spark: SparkSession, manifest: DataFrame, batch_ids: list[int], output: str) -> tuple[str, dict[int, Row]]:
    """Write the given batches; they count once ``record_wave`` has entered them in the ledger."""
    wave = manifest.where(F.col("batch_id").isin(batch_ids) & F.col("reason").isNull())
    return write_files(BatchTable(spark, output), wave.select("trace_path", "recording_id", "batch_id"))


def record_wave(spark: SparkSession, output: str, batch_ids: list[int], written: tuple[str, dict[int, Row]]) -> None:
    """Enter a wave's batches in the ledger, after their data is written."""
    BatchTable(spark, output).commit(batch_ids, *written)


def read_ingested(spark: SparkSession, output: str, batches: list[int] | None = None) -> DataFrame:
    """All complete batches, or those named, as one table."""
    return BatchTable(spark, output).read(INGESTED_SCHEMA, batches)


def ingest(spark: SparkSession, root: str, output: str, batch_size: int = BATCH_SIZE, batches_per_wave: int = 20,
           max_batches: int | None = None, refresh: bool = False) -> DataFrame:
    """Ingest the admitted recordings of the store at ``root`` into ``output``.

    ``max_batches`` bounds the batches written in this run (the rest wait for
    the next run); ``refresh`` extends the stored manifest with new folders.
    Returns every row written so far, with its batch id.
    """
    manifest = load_or_build_manifest(spark, root, output, batch_size, refresh)
    return _write_pending(spark, manifest, output, batches_per_wave, max_batches)


def _write_pending(spark: SparkSession, manifest: DataFrame, output: str, batches_per_wave: int,
                   max_batches: int | None = None) -> DataFrame:
    pending = pending_batches(manifest.filter("reason IS NULL"), committed_batches(spark, output))
    todo = [row["batch_id"] for row in pending.select("batch_id").orderBy("batch_id").collect()][:max_batches]
    for i in range(0, len(todo), batches_per_wave):
        wave = todo[i:i + batches_per_wave]
        record_wave(spark, output, wave, write_wave(spark, manifest, wave, output))
    return read_ingested(spark, output)


def remove_recordings(spark: SparkSession, manifest: DataFrame, output: str, batches_per_wave: int = 20) -> None:
    """Write batches anew, without the recordings that the manifest no longer counts; other batches stay as they are."""
    table = BatchTable(spark, output)
    gone = manifest.filter("reason IS NOT NULL").select("trace_path", "recording_id", "batch_id")
    stale = table.read(FILES_SCHEMA, kind="files").join(gone, ["trace_path", "batch_id"], "left_semi").select("batch_id").distinct()
    todo = sorted(row["batch_id"] for row in stale.collect())
    for i in range(0, len(todo), batches_per_wave):
        wave, attempt = todo[i:i + batches_per_wave], new_attempt()
        files = table.read(FILES_SCHEMA, wave, "files").join(gone, ["trace_path", "batch_id"], "left_anti")
        rows = table.read(INGESTED_SCHEMA, wave).join(gone, ["recording_id", "batch_id"], "left_anti")
        table.write(rows.select(*INGESTED_SCHEMA.fieldNames()), attempt, max_rows_per_file=MAX_ROWS_PER_FILE)
        table.write(files.select(*FILES_SCHEMA.fieldNames()), attempt, kind="files")
        table.commit(wave, attempt, _file_counts(files))


def apply_corrections(spark: SparkSession, root: str, output: str, batch_size: int = BATCH_SIZE,
                      batches_per_wave: int = 20) -> DataFrame:
    """Bring a finished ingest in line with sidecars edited since, and return all its rows.

    Recordings that no longer qualify lose their rows, those that now do come in new
    batches, all others keep their batch. A second run changes nothing.
    """
    manifest = correct_manifest(spark, root, output, batch_size)
    remove_recordings(spark, manifest, output, batches_per_wave)
    return _write_pending(spark, manifest, output, batches_per_wave)


def rejects(spark: SparkSession, output: str) -> DataFrame:
    """Trace files that were set aside, each with the reason."""
    return BatchTable(spark, output).read(FILES_SCHEMA, kind="files").filter("reason IS NOT NULL").drop("rows")


def batch_summary(manifest: DataFrame, ingested: DataFrame) -> DataFrame:
    """Per manifest batch: files, files whose recording yielded rows, and rows written."""
    files = manifest.groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"))
    rows_per_rec = ingested.groupBy("recording_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_rec = manifest.select("batch_id", "recording_id").join(rows_per_rec, "recording_id", "left")
    got = per_rec.groupBy("batch_id").agg(
        F.sum(F.col("_rows").isNotNull().cast("long")).alias("readable_files"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
    )
    return files.join(got, "batch_id", "left").select(
        "batch_id", "files", F.coalesce("readable_files", F.lit(0)).alias("readable_files"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def manifest_from_admitted(admitted: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The manifest of a fresh ingest: admitted trace paths numbered in byte order."""
    return assign_positions(admitted.select("trace_path", "recording_id"), 0, 0, batch_size)
