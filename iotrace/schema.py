"""Column contract of the trace data.

Every stage speaks the canonical snake_case names below. Raw recordings arrive
in more than one spelling; ``TRACE_ALIASES`` lists, for each canonical column,
the physical names that may carry it, best first. When a file carries two
spellings of one column, the first present one wins (they are coalesced in
that order).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage columns: which recording a row came from and its position there.
LINEAGE = ["recording_id", "row_index"]

# Canonical trace columns after normalisation, in output order.
TRACE_COLUMNS = [
    "ts", "opcode", "offset_bytes", "size_bytes",
    "war", "rar", "raw", "waw",
    "war_lapse", "rar_lapse", "raw_lapse", "waw_lapse",
    "process_id", "process_name", "path_name", "label",
]

STRING_COLUMNS = ["process_name", "path_name"]

# Physical spellings accepted for each canonical column, best first: the two
# table spellings of the store (v1, v2) and the original spaced file headers
# of the first and second capture format.
TRACE_ALIASES = {
    "ts": ["timestamp_us", "Timestamp"],
    "opcode": ["opcode", "OpCode"],
    "offset_bytes": ["offset_bytes", "dev_offset", "Offset (Bytes)", "Offset"],
    "size_bytes": ["size_bytes", "io_size", "Size (Bytes)", "Size"],
    "war": ["war", "WaR", "WAR"],
    "rar": ["rar", "RaR", "RAR"],
    "raw": ["raw", "RaW", "RAW"],
    "waw": ["waw", "WaW", "WAW"],
    "war_lapse": ["war_lapse", "WaR Lapse", "WAR Lapse"],
    "rar_lapse": ["rar_lapse", "RaR Lapse", "RAR Lapse"],
    "raw_lapse": ["raw_lapse", "RaW Lapse", "RAW Lapse"],
    "waw_lapse": ["waw_lapse", "WaW Lapse", "WAW Lapse"],
    "process_id": ["process_id", "Process ID"],
    "process_name": ["process_name", "Process Name"],
    "path_name": ["path_name", "path", "Path Name", "Path"],
    "label": ["label", "Label"],
}

# Columns a trace file must carry (in some spelling) to be ingested.
REQUIRED_TRACE_COLUMNS = list(TRACE_COLUMNS)

CANONICAL_TRACE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in LINEAGE]
    + [
        T.StructField(c, T.StringType() if c in STRING_COLUMNS else T.LongType())
        for c in TRACE_COLUMNS
    ]
)

INGESTED_SCHEMA = T.StructType(
    CANONICAL_TRACE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())]
)

# Columns kept by cleaning: the names are dropped before null rows are removed.
CLEAN_COLUMNS = LINEAGE + [c for c in TRACE_COLUMNS if c not in STRING_COLUMNS]

# The 19 model features, in vector order.
FEATURES = [
    "ts",
    "is_write", "is_read",
    "offset_bytes", "log_offset",
    "size_bytes", "log_size",
    "war", "rar", "raw", "waw",
    "war_lapse", "rar_lapse", "raw_lapse", "waw_lapse",
    "write_read_ratio", "total_overlap", "total_lapse",
    "process_id",
]

# The same list without the two identity-leaking columns (capture clock and
# issuing process), for models that must generalise across recordings.
NO_LEAK_FEATURES = [f for f in FEATURES if f not in ("ts", "process_id")]

FEATURE_SETS = {"all": FEATURES, "no_leak": NO_LEAK_FEATURES}

DOUBLE_FEATURES = {"log_offset", "log_size", "write_read_ratio"}

FEATURE_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in LINEAGE]
    + [
        T.StructField(c, T.DoubleType() if c in DOUBLE_FEATURES else T.LongType())
        for c in FEATURES
    ]
    + [T.StructField("label", T.LongType())]
)

FEATURE_TABLE_COLUMNS = [f.name for f in FEATURE_TABLE_SCHEMA.fields]

LABEL = "label"

# Victim Data values whose recordings are selected for ingest.
ADMITTED_SETS = ["Set 1", "Set 2"]

# Top-level folders of the recording store, one per capture class.
CLASS_FOLDERS = ["Benign", "Ransomware"]

METRIC_COLUMNS = [
    "model", "auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1",
    "f1_weighted", "tn", "fp", "fn", "tp",
]

METRIC_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS[1:8]]
    + [T.StructField(c, T.LongType()) for c in METRIC_COLUMNS[8:]]
)
