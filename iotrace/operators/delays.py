"""How long malicious processes work before they are noticed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROCESS = ["recording_id", "process_id"]


def detection_delays(rows: DataFrame) -> DataFrame:
    """One row per recording and process with a malicious operation, from operations with a boolean ``alert``.

    ``onset`` is the time of the first malicious operation and ``first_alert`` that of the
    first alert from then on, whatever its label; ``delay_us`` lies between them. Both are
    null for a process that is never noticed. ``writes_before`` and ``bytes_before`` tell
    what the process wrote meanwhile. A process may hold most rows of a table, so its
    operations are never gathered: they meet its few dates in joins and are summed in place.
    """
    bad = F.col("label") == 1
    onsets = rows.where(bad).groupBy(*PROCESS).agg(F.count(F.lit(1)).alias("malicious"), F.min("ts").alias("onset"))
    alerts = rows.where("alert").join(onsets, PROCESS).where("ts >= onset").groupBy(*PROCESS).agg(F.min("ts").alias("first_alert"))
    dates = onsets.join(alerts, PROCESS, "left")
    written = rows.where("is_write = 1").join(dates, PROCESS).where("ts >= onset AND (first_alert IS NULL OR ts < first_alert)").groupBy(
        *PROCESS).agg(F.count(F.lit(1)).alias("writes"), F.sum("size_bytes").alias("bytes"))
    return dates.join(written, PROCESS, "left").select(
        *PROCESS, "malicious", "onset", "first_alert", (F.col("first_alert") - F.col("onset")).alias("delay_us"),
        F.coalesce("writes", F.lit(0)).alias("writes_before"), F.coalesce("bytes", F.lit(0)).alias("bytes_before"))
