"""Jobs over the tabular recording store: selection, canonical trace, features, audits.

Each job takes the session and the folder holding the four store tables and
returns a DataFrame; nothing is collected. The reference SQL constants beside
them state the same results for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.operators import canonical as canon
from iotrace.operators import features as feat
from iotrace.operators import recordings as rec
from iotrace.operators import summaries as summ
from iotrace.sources import tables

# ---------------------------------------------------------------- selection


def recording_folders(spark: SparkSession, root: str) -> DataFrame:
    """Every listed recording folder with its id and the paths of its two objects."""
    return rec.list_recording_folders(tables.recordings(spark, root))


def parsed_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Strict-JSON verdict and Victim Data of each distinct sidecar object."""
    return rec.parse_sidecars(tables.sidecars(spark, root))


def sidecar_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sidecars per Victim Data value, to audit what the selection admits."""
    return rec.sidecar_set_counts(parsed_sidecars(spark, root))


def recording_status(spark: SparkSession, root: str) -> DataFrame:
    return rec.recording_status(tables.recordings(spark, root), parsed_sidecars(spark, root))


def admitted_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings whose sidecar names an admitted set and whose folder holds the trace."""
    return rec.admit_recordings(recording_status(spark, root))


def rejected_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Every other folder with the first reason that rejects it."""
    return rec.rejected_recordings(recording_status(spark, root))


# ----------------------------------------------------------- trace to features


def canonical_trace(spark: SparkSession, root: str) -> DataFrame:
    """Both trace spellings of admitted recordings in canonical names and types."""
    return canon.canonical_trace(tables.trace_tables(spark, root), admitted_recordings(spark, root))


def clean_trace(spark: SparkSession, root: str) -> DataFrame:
    """Canonical rows without the name columns and without rows holding a null."""
    return feat.clean_trace_rows(canonical_trace(spark, root))


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The model-ready feature table (not yet written)."""
    return feat.feature_table(clean_trace(spark, root))


def rejected_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return feat.rejected_feature_rows(feature_rows(spark, root))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_vectors(feature_rows(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return summ.class_balance(feature_rows(spark, root))


def label_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return summ.label_feature_summary(feature_rows(spark, root))


def class_balance_by_recording(spark: SparkSession, root: str) -> DataFrame:
    return summ.class_balance_by_recording(feature_rows(spark, root), tables.recordings(spark, root))


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return summ.distinct_labels(feature_rows(spark, root))


def process_label_summary(spark: SparkSession, root: str) -> DataFrame:
    return summ.process_label_summary(feature_rows(spark, root))


def ingest_counts(spark: SparkSession, root: str, batch_size: int = 50) -> DataFrame:
    """Totals of an ingest of the store: folders, sidecars, admitted, batches, quarantined, rows.

    ``quarantined`` counts admitted recordings with no trace rows in either
    spelling: their trace object is unreadable.
    """
    folders = tables.recordings(spark, root).agg(F.count(F.lit(1)).alias("folders"))
    side = tables.sidecars(spark, root).agg(F.countDistinct("sidecar_path").alias("sidecars"))
    admitted = admitted_recordings(spark, root)
    trace_ids = None
    for t in tables.trace_tables(spark, root):
        ids = t.select("recording_id")
        trace_ids = ids if trace_ids is None else trace_ids.union(ids)
    per_rec = trace_ids.groupBy("recording_id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = admitted.select("recording_id").join(per_rec, "recording_id", "left")
    adm = joined.agg(
        F.count(F.lit(1)).alias("admitted"),
        F.sum(F.col("_rows").isNull().cast("long")).alias("quarantined"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("trace_rows"),
    )
    values = {**folders.first().asDict(), **side.first().asDict(), **adm.first().asDict()}
    n = int(values["admitted"])
    row = (int(values["folders"]), int(values["sidecars"]), n, -(-n // batch_size), int(values["quarantined"] or 0),
           int(values["trace_rows"]))
    return spark.createDataFrame(
        [row], "folders bigint, sidecars bigint, admitted bigint, batches bigint, quarantined bigint, trace_rows bigint"
    )


# ------------------------------------------------------------ reference SQL

_TRACE_CTES = rec.STATUS_CTE + ",\n" + canon.CANONICAL_CTE
_FEATURE_CTES = _TRACE_CTES + ",\n" + feat.USABLE_CTE


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes + "\nSELECT * FROM (" + body + ")"


LIST_RECORDING_FOLDERS_SQL = rec.LIST_RECORDING_FOLDERS_SQL
PARSE_SIDECARS_SQL = rec.PARSE_SIDECARS_SQL
SIDECAR_SET_COUNTS_SQL = rec.SIDECAR_SET_COUNTS_SQL
ADMIT_RECORDINGS_SQL = rec.ADMIT_RECORDINGS_SQL
REJECTED_RECORDINGS_SQL = rec.REJECTED_RECORDINGS_SQL
CANONICAL_TRACE_SQL = _with(_TRACE_CTES, "SELECT * FROM canonical")
CLEAN_TRACE_ROWS_SQL = _with(_TRACE_CTES + ",\n" + feat.CLEAN_CTE, "SELECT * FROM clean")
FEATURE_TABLE_SQL = _with(_FEATURE_CTES, "SELECT * FROM features")
REJECTED_FEATURE_ROWS_SQL = _with(
    _FEATURE_CTES,
    "SELECT recording_id, row_index, CASE WHEN log_offset IS NULL THEN 'log_offset' ELSE 'log_size' END AS feature, label "
    "FROM features WHERE log_offset IS NULL OR log_size IS NULL",
)
FEATURE_VECTORS_SQL = _with(
    _FEATURE_CTES,
    "SELECT recording_id, row_index, [CAST(ts AS DOUBLE), is_write, is_read, offset_bytes, log_offset, size_bytes, "
    "log_size, war, rar, raw, waw, war_lapse, rar_lapse, raw_lapse, waw_lapse, write_read_ratio, total_overlap, "
    "total_lapse, process_id]::DOUBLE[] AS features, label FROM usable",
)
CLASS_BALANCE_SQL = _with(_FEATURE_CTES, summ.CLASS_BALANCE_BODY)
LABEL_FEATURE_SUMMARY_SQL = _with(_FEATURE_CTES, summ.LABEL_FEATURE_SUMMARY_BODY)
CLASS_BALANCE_BY_RECORDING_SQL = _with(_FEATURE_CTES, summ.CLASS_BALANCE_BY_RECORDING_BODY)
DISTINCT_LABELS_SQL = _with(_FEATURE_CTES, summ.DISTINCT_LABELS_BODY)
PROCESS_LABEL_SUMMARY_SQL = _with(_FEATURE_CTES, summ.PROCESS_LABEL_SUMMARY_BODY)
INGEST_COUNTS_SQL = _with(
    rec.STATUS_CTE,
    """
SELECT (SELECT COUNT(*) FROM recordings) AS folders,
       (SELECT COUNT(DISTINCT sidecar_path) FROM sidecars) AS sidecars,
       COUNT(*) AS admitted,
       CAST(ceil(COUNT(*) / 50.0) AS BIGINT) AS batches,
       CAST(COALESCE(SUM(CASE WHEN t.n IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS quarantined,
       CAST(COALESCE(SUM(t.n), 0) AS BIGINT) AS trace_rows
FROM admitted a LEFT JOIN (
  SELECT recording_id, COUNT(*) AS n FROM (SELECT recording_id FROM trace_v1 UNION ALL SELECT recording_id FROM trace_v2)
  GROUP BY recording_id) t USING (recording_id)
""",
)
