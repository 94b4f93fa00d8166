"""Normalise trace rows of any known spelling into the canonical table.

Aliases are resolved before types are coerced, in a single projection per
input, so Catalyst sees one ``Project`` over each scan and still prunes
columns and pushes null filters into the Parquet reader. Unknown columns
(``thread_id`` and the like) are not carried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from iotrace.functions.casting import to_long, to_string
from iotrace.schema import CANONICAL_TRACE_SCHEMA, LINEAGE, STRING_COLUMNS, TRACE_ALIASES, TRACE_COLUMNS


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_aliases(columns: list[str], canonical: str) -> list[str]:
    """Physical columns that carry ``canonical``, best spelling first (exact names)."""
    return [a for a in TRACE_ALIASES[canonical] if a in columns]


def canonical_columns(schema: T.StructType, lineage: dict[str, Column] | None = None) -> list[Column]:
    """Projection list that maps a trace schema onto the canonical columns.

    ``lineage`` may supply ``recording_id``/``row_index`` expressions (for
    instance parsed from the file path); otherwise the columns of the same
    name are used.
    """
    types = {f.name: f.dataType for f in schema.fields}
    names = list(types)
    out: list[Column] = []
    for c in LINEAGE:
        if lineage and c in lineage:
            out.append(lineage[c].cast("long").alias(c))
        elif c in types:
            out.append(to_long(_quoted(c), types[c]).alias(c))
        else:
            out.append(F.lit(None).cast("long").alias(c))
    for c in TRACE_COLUMNS:
        spellings = resolve_aliases(names, c)
        conv = to_string if c in STRING_COLUMNS else to_long
        target = "string" if c in STRING_COLUMNS else "long"
        if not spellings:
            out.append(F.lit(None).cast(target).alias(c))
            continue
        values = [conv(_quoted(a), types[a]) for a in spellings]
        out.append((values[0] if len(values) == 1 else F.coalesce(*values)).alias(c))
    return out


def normalise_trace(df: DataFrame, lineage: dict[str, Column] | None = None) -> DataFrame:
    """Trace rows of one spelling as canonical rows (names, order and 64-bit types)."""
    return df.select(*canonical_columns(df.schema, lineage))


def canonical_trace(traces: list[DataFrame], admitted: DataFrame) -> DataFrame:
    """Union of all trace spellings restricted to admitted recordings.

    The restriction is a left-semi join on ``recording_id`` against the
    admitted set, placed on each raw scan. Adaptive execution broadcasts the
    admitted ids when they are small and otherwise falls back to a shuffle
    join whose skewed partitions (one recording may hold a large share of all
    rows) it splits.
    """
    ids = admitted.select("recording_id")
    parts = [normalise_trace(t.join(ids, "recording_id", "left_semi")) for t in traces]
    if not parts:
        return admitted.sparkSession.createDataFrame([], CANONICAL_TRACE_SCHEMA)
    return reduce(DataFrame.union, parts)


# Reference SQL body (DuckDB) of the canonical trace over the two tables.
CANONICAL_CTE = r"""
canonical AS (
  SELECT recording_id, row_index, timestamp_us AS ts, opcode, offset_bytes, size_bytes,
         war, rar, raw, waw, war_lapse, rar_lapse, raw_lapse, waw_lapse,
         process_id, process_name, path_name, label
  FROM trace_v1 WHERE recording_id IN (SELECT recording_id FROM admitted)
  UNION ALL
  SELECT recording_id, row_index, timestamp_us AS ts, CAST(opcode AS BIGINT), dev_offset AS offset_bytes,
         CASE WHEN isnan(io_size) OR isinf(io_size) OR io_size >= 9223372036854775808.0
                   OR io_size < -9223372036854775808.0 THEN NULL
              ELSE CAST(trunc(io_size) AS BIGINT) END AS size_bytes,
         war, rar, raw, waw, war_lapse, rar_lapse, raw_lapse, waw_lapse,
         process_id, process_name, path AS path_name, label
  FROM trace_v2 WHERE recording_id IN (SELECT recording_id FROM admitted)
)"""
