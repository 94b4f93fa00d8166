"""Recording selection: folder listing, sidecar parsing, admission and rejection.

A recording is ingested only when its JSON sidecar names one of the admitted
victim-data sets and its folder holds the trace object. The class folder a
recording was filed under plays no part in that decision, and never decides
row labels either: those come from the trace rows themselves.

All operators are joins and projections over the listing and the sidecar
text, so they run as ordinary distributed Spark jobs whatever the number of
recordings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iotrace.functions.jsontext import parsed_object, string_member
from iotrace.schema import ADMITTED_SETS

VICTIM_KEY = "Victim Data"

# Reasons for not admitting a folder, in the order they are tested.
REJECT_REASONS = ["no_sidecar", "invalid_json", "no_victim_data", "set_not_allowed", "no_trace"]


def _with_slash(path: Column) -> Column:
    return F.when(path.endswith("/"), path).otherwise(F.concat(path, F.lit("/")))


def trace_object_name(rec_id: Column) -> Column:
    return F.concat(F.lit("recording_"), rec_id.cast("string"), F.lit(".parquet"))


def sidecar_object_name(rec_id: Column) -> Column:
    return F.concat(F.lit("recording_"), rec_id.cast("string"), F.lit("_metadata.json"))


def list_recording_folders(recordings: DataFrame) -> DataFrame:
    """Every listed folder with its parsed id and the paths of its two objects.

    The id is the last non-empty path segment, kept as text. Both paths are
    built even when the object is absent; ``has_trace``/``has_sidecar`` say
    whether the listing holds exactly that object name (a ``.partial`` upload
    does not count).
    """
    folder = _with_slash(F.col("folder_path"))
    folder_id = F.regexp_extract(F.col("folder_path"), r"([^/]+)/*$", 1)
    trace_name = trace_object_name(folder_id)
    sidecar_name = sidecar_object_name(folder_id)
    return recordings.select(
        "recording_id",
        "class_folder",
        folder_id.alias("folder_id"),
        F.concat(folder, trace_name).alias("trace_path"),
        F.concat(folder, sidecar_name).alias("sidecar_path"),
        F.array_contains("objects", trace_name).alias("has_trace"),
        F.array_contains("objects", sidecar_name).alias("has_sidecar"),
    )


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """One row per distinct sidecar path with its strict-JSON verdict and Victim Data.

    ``victim_data`` is the top-level member's value only when it is a JSON
    string (unescaped, otherwise unchanged); null for invalid JSON, a missing
    member, or a null or non-string value. Listed duplicates are identical, so
    they collapse after parsing; only the small parsed columns are shuffled.
    """
    obj = parsed_object("body")
    parsed = sidecars.select(
        "sidecar_path",
        F.regexp_extract("sidecar_path", r"recording_([^/]*)_metadata\.json$", 1).try_cast("long").alias("recording_id"),
        obj.isNotNull().alias("is_json"),
        string_member(obj, VICTIM_KEY).alias("victim_data"),
    )
    return parsed.dropDuplicates(["sidecar_path"])


def sidecar_set_counts(parsed: DataFrame, allowed: list[str] = ADMITTED_SETS) -> DataFrame:
    """Sidecars per Victim Data value (null is its own group) and whether it is admitted."""
    return parsed.groupBy("victim_data").agg(F.count(F.lit(1)).alias("sidecars")).select(
        "victim_data",
        "sidecars",
        F.coalesce(F.col("victim_data").isin(allowed), F.lit(False)).alias("admissible"),
    )


def recording_status(recordings: DataFrame, parsed: DataFrame, allowed: list[str] = ADMITTED_SETS) -> DataFrame:
    """Every folder with its admission verdict.

    ``reason`` is null for an admitted folder, else the first of
    ``REJECT_REASONS`` that applies. Matching of the set name is exact.
    """
    rid = F.col("recording_id")
    folder = _with_slash(F.col("folder_path"))
    listing = recordings.select(
        rid,
        "class_folder",
        F.concat(folder, trace_object_name(rid)).alias("trace_path"),
        F.concat(folder, sidecar_object_name(rid)).alias("sidecar_path"),
        F.array_contains("objects", trace_object_name(rid)).alias("has_trace"),
    )
    side = parsed.select("sidecar_path", F.lit(True).alias("_listed"), "is_json", "victim_data")
    joined = listing.join(side, "sidecar_path", "left")
    reason = (
        F.when(F.col("_listed").isNull(), F.lit("no_sidecar"))
        .when(~F.col("is_json"), F.lit("invalid_json"))
        .when(F.col("victim_data").isNull(), F.lit("no_victim_data"))
        .when(~F.col("victim_data").isin(allowed), F.lit("set_not_allowed"))
        .when(~F.col("has_trace"), F.lit("no_trace"))
    )
    return joined.select(
        "recording_id", "class_folder", "trace_path", "sidecar_path", "victim_data", reason.alias("reason")
    )


def admit_recordings(status: DataFrame) -> DataFrame:
    """Admitted folders: recording id, class folder, trace path and the set they name."""
    return status.where(F.col("reason").isNull()).select("recording_id", "class_folder", "trace_path", "victim_data")


def rejected_recordings(status: DataFrame) -> DataFrame:
    """Folders not admitted, each with the first reason that rejects it."""
    return status.where(F.col("reason").isNotNull()).select("recording_id", "reason", "victim_data")


# Reference SQL (DuckDB, views named after the store tables) for the selection
# queries above. Trailing commas are tested separately because DuckDB's JSON
# reader tolerates them while the JSON standard does not.
PARSED_SIDECARS_CTE = r"""
parsed AS (
  SELECT sidecar_path,
         TRY_CAST(regexp_extract(sidecar_path, 'recording_([^/]*)_metadata\.json$', 1) AS BIGINT) AS recording_id,
         is_json,
         CASE WHEN is_json AND json_type(body, '$."Victim Data"') = 'VARCHAR'
              THEN json_extract_string(body, '$."Victim Data"') END AS victim_data
  FROM (
    SELECT sidecar_path, body,
           CASE WHEN json_valid(body) AND NOT regexp_matches(body, ',\s*[}\]]')
                THEN json_type(body) = 'OBJECT' ELSE false END AS is_json
    FROM (SELECT DISTINCT sidecar_path, body FROM sidecars)
  )
)"""

STATUS_CTE = PARSED_SIDECARS_CTE + r""",
status AS (
  SELECT r.recording_id, r.class_folder, r.trace_path, p.victim_data,
         CASE WHEN p.sidecar_path IS NULL THEN 'no_sidecar'
              WHEN NOT p.is_json THEN 'invalid_json'
              WHEN p.victim_data IS NULL THEN 'no_victim_data'
              WHEN p.victim_data NOT IN ('Set 1', 'Set 2') THEN 'set_not_allowed'
              WHEN NOT r.has_trace THEN 'no_trace' END AS reason
  FROM (
    SELECT recording_id, class_folder,
           fp || 'recording_' || CAST(recording_id AS VARCHAR) || '.parquet' AS trace_path,
           fp || 'recording_' || CAST(recording_id AS VARCHAR) || '_metadata.json' AS sidecar_path,
           list_contains(objects, 'recording_' || CAST(recording_id AS VARCHAR) || '.parquet') AS has_trace
    FROM (SELECT *, CASE WHEN folder_path LIKE '%/' THEN folder_path ELSE folder_path || '/' END AS fp
          FROM recordings)
  ) r LEFT JOIN parsed p ON p.sidecar_path = r.sidecar_path
),
admitted AS (
  SELECT recording_id, class_folder, trace_path, victim_data FROM status WHERE reason IS NULL
)"""

LIST_RECORDING_FOLDERS_SQL = r"""
SELECT recording_id, class_folder, folder_id,
       fp || 'recording_' || folder_id || '.parquet' AS trace_path,
       fp || 'recording_' || folder_id || '_metadata.json' AS sidecar_path,
       list_contains(objects, 'recording_' || folder_id || '.parquet') AS has_trace,
       list_contains(objects, 'recording_' || folder_id || '_metadata.json') AS has_sidecar
FROM (SELECT *, regexp_extract(folder_path, '([^/]+)/*$', 1) AS folder_id,
             CASE WHEN folder_path LIKE '%/' THEN folder_path ELSE folder_path || '/' END AS fp
      FROM recordings)
"""

PARSE_SIDECARS_SQL = "WITH " + PARSED_SIDECARS_CTE + "\nSELECT sidecar_path, recording_id, is_json, victim_data FROM parsed"

SIDECAR_SET_COUNTS_SQL = "WITH " + PARSED_SIDECARS_CTE + r"""
SELECT victim_data, COUNT(*) AS sidecars, COALESCE(victim_data IN ('Set 1', 'Set 2'), false) AS admissible
FROM parsed GROUP BY victim_data
"""

ADMIT_RECORDINGS_SQL = "WITH " + STATUS_CTE + "\nSELECT * FROM admitted"

REJECTED_RECORDINGS_SQL = "WITH " + STATUS_CTE + "\nSELECT recording_id, reason, victim_data FROM status WHERE reason IS NOT NULL"
