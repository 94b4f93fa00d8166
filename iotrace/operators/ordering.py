"""Global running totals without funnelling rows through one task.

A window ``ORDER BY`` with no ``PARTITION BY`` moves every row into a single
task. Instead the rows are range-partitioned on the order key, each range's
totals are computed (one row per range, so the offsets table is bounded by
the number of ranges and is safe to broadcast), and each row adds its range's
offset to a running sum inside its own range.

The range of each row is pinned by a reliable checkpoint (written under the
session's checkpoint folder) so that both the totals and the running sums
see the same assignment even when tasks are retried or adaptive execution
regroups partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_range"


def _ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_pinned(df: DataFrame, order: list[Column], num_ranges: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``order`` with their range number fixed in a column."""
    ranged = df.repartitionByRange(_ranges(df, num_ranges), *order).withColumn(_RANGE, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def exclusive_prefix_sums(
    df: DataFrame, order: list[Column], values: list[str], prefix: str = "before_", num_ranges: int | None = None
) -> DataFrame:
    """Each row plus, per value column, the sum over all rows strictly before it in ``order``.

    Rows must be unique in the order key (group ties first); ties would
    otherwise be ordered arbitrarily.
    """
    ranged = range_pinned(df, order, num_ranges)
    totals = ranged.groupBy(_RANGE).agg(*[F.sum(v).alias("_t_" + v) for v in values])
    earlier_ranges = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _RANGE, *[F.coalesce(F.sum("_t_" + v).over(earlier_ranges), F.lit(0)).alias("_o_" + v) for v in values]
    )
    earlier_rows = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(offsets), _RANGE).select(
        *df.columns,
        *[(F.col("_o_" + v) + F.coalesce(F.sum(v).over(earlier_rows), F.lit(0))).alias(prefix + v) for v in values],
    )


def with_global_position(
    df: DataFrame, order: list[Column], position: str = "position", start: int | Column = 0, num_ranges: int | None = None
) -> DataFrame:
    """Consecutive positions from ``start`` in the global order of ``order`` (keys unique)."""
    counted = df.withColumn("_one", F.lit(1))
    out = exclusive_prefix_sums(counted, order, ["_one"], prefix="_pos", num_ranges=num_ranges)
    base = start if isinstance(start, Column) else F.lit(int(start))
    return out.withColumn(position, (F.col("_pos_one") + base).cast("long")).drop("_one", "_pos_one")


def with_previous(df: DataFrame, group: list[str], order: list[str], values: list[str], prefix: str = "previous_",
                  num_ranges: int | None = None) -> DataFrame:
    """Each row plus the ``values`` of the row before it in its group, null for the first.

    A group may hold most of the rows: it is spread over ranges, and the last row of each
    range (one per range, so safe to broadcast) is handed on to the next. Rows must be
    unique in ``group`` and ``order`` together.
    """
    ranged = range_pinned(df, [F.col(c) for c in group + order], num_ranges)
    row = F.struct(*group, *values)
    lasts = ranged.groupBy(_RANGE).agg(F.max_by(row, F.struct(*group, *order)).alias("_last"))
    handed = lasts.select(_RANGE, F.lag("_last").over(Window.orderBy(_RANGE)).alias("_handed"))
    before = F.coalesce(F.lag(row).over(Window.partitionBy(_RANGE).orderBy(*group, *order)), F.col("_handed"))
    same = F.struct(*[F.col("_before")[c] for c in group]).eqNullSafe(F.struct(*group))
    return ranged.join(F.broadcast(handed), _RANGE).withColumn("_before", before).select(
        *df.columns, *[F.when(same, F.col("_before")[v]).alias(prefix + v) for v in values])
