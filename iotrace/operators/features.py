"""Cleaning and per-operation features.

Order matters and is kept: the two name columns go first, then any row with
a null in a remaining column is dropped, then features are derived. So a
missing process name never costs a row, while a missing lapse or label does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iotrace.functions.features import READ_OPCODE, WRITE_OPCODE, feature_columns
from iotrace.schema import CLEAN_COLUMNS, FEATURES, LINEAGE, STRING_COLUMNS


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def clean_trace_rows(canonical: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop the name columns, then every row still holding a null.

    ``subset`` narrows the null test to some columns; by default every
    remaining column counts. The test is a conjunction of ``IS NOT NULL``
    predicates, which the Parquet scan can evaluate itself.
    """
    kept = [c for c in canonical.columns if c not in STRING_COLUMNS]
    return canonical.select(*kept).where(_all_not_null(subset or [c for c in kept if c in CLEAN_COLUMNS]))


def feature_table(clean: DataFrame, write_opcode: int = WRITE_OPCODE, read_opcode: int = READ_OPCODE,
                  keep: list[str] = ()) -> DataFrame:
    """Lineage, the 19 features in vector order, then the label and columns to ``keep``.

    Rows whose log feature is undefined (offset or size of -1 or less) are
    kept with a null there; ``rejected_feature_rows`` lists them.
    """
    derived = feature_columns(write_opcode, read_opcode)
    return clean.select(
        *LINEAGE,
        *[derived[f].alias(f) if f in derived else F.col(f) for f in FEATURES],
        "label", *keep,
    )


def rejected_feature_rows(features: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """Rows with a null feature, naming the first null one in vector order."""
    first_null = F.coalesce(*[F.when(F.col(f).isNull(), F.lit(f)) for f in feature_cols])
    return features.select("recording_id", "row_index", first_null.alias("feature"), "label").where(
        F.col("feature").isNotNull()
    )


def usable_rows(features: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """Rows with every feature present: the model input."""
    return features.where(_all_not_null(feature_cols))


def feature_array(feature_cols: list[str] = FEATURES) -> Column:
    return F.array(*[F.col(f).cast("double") for f in feature_cols])


def feature_vectors(features: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """Usable rows with their features packed into one array of doubles in fixed order."""
    return usable_rows(features, feature_cols).select(
        "recording_id", "row_index", feature_array(feature_cols).alias("features"), "label"
    )


# Reference SQL (DuckDB) for cleaning and features, given a ``canonical`` CTE.
CLEAN_CTE = r"""
clean AS (
  SELECT recording_id, row_index, ts, opcode, offset_bytes, size_bytes, war, rar, raw, waw,
         war_lapse, rar_lapse, raw_lapse, waw_lapse, process_id, label
  FROM canonical
  WHERE recording_id IS NOT NULL AND row_index IS NOT NULL AND ts IS NOT NULL AND opcode IS NOT NULL
    AND offset_bytes IS NOT NULL AND size_bytes IS NOT NULL AND war IS NOT NULL AND rar IS NOT NULL
    AND raw IS NOT NULL AND waw IS NOT NULL AND war_lapse IS NOT NULL AND rar_lapse IS NOT NULL
    AND raw_lapse IS NOT NULL AND waw_lapse IS NOT NULL AND process_id IS NOT NULL AND label IS NOT NULL
)"""

FEATURES_CTE = CLEAN_CTE + r""",
features AS (
  SELECT recording_id, row_index, ts,
         CAST(opcode = 1 AS BIGINT) AS is_write, CAST(opcode = 2 AS BIGINT) AS is_read,
         offset_bytes, CASE WHEN offset_bytes > -1 THEN ln(1 + CAST(offset_bytes AS DOUBLE)) END AS log_offset,
         size_bytes, CASE WHEN size_bytes > -1 THEN ln(1 + CAST(size_bytes AS DOUBLE)) END AS log_size,
         war, rar, raw, waw, war_lapse, rar_lapse, raw_lapse, waw_lapse,
         CASE WHEN size_bytes > 0 THEN CAST(war AS DOUBLE) / CAST(size_bytes AS DOUBLE) ELSE 0.0 END AS write_read_ratio,
         CAST(war + rar + raw + waw AS BIGINT) AS total_overlap,
         CAST(war_lapse + rar_lapse + raw_lapse + waw_lapse AS BIGINT) AS total_lapse,
         process_id, label
  FROM clean
)"""

USABLE_CTE = FEATURES_CTE + r""",
usable AS (
  SELECT * FROM features WHERE log_offset IS NOT NULL AND log_size IS NOT NULL
)"""
