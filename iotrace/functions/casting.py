"""Type coercion into the canonical 64-bit integer and string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_long(c: Column, source: T.DataType) -> Column:
    """Widen to bigint without guessing.

    Integers widen exactly. Fractional values keep their whole part toward zero
    (4096.7 gives 4096); NaN, infinities and values outside the bigint range
    become null. Text that is not an integer literal becomes null. Nulls stay null.
    """
    if isinstance(source, T.LongType):
        return c
    if isinstance(source, (T.ByteType, T.ShortType, T.IntegerType)):
        return c.cast("long")
    if isinstance(source, (T.FloatType, T.DoubleType)):
        # The double nearest to the largest bigint is 2^63, one more than it.
        return F.when((c >= -(2.0**63)) & (c < 2.0**63), c.try_cast("long"))
    return c.try_cast("long")


def to_string(c: Column, source: T.DataType) -> Column:
    """Text columns pass through unchanged (no trimming or case folding)."""
    if isinstance(source, T.StringType):
        return c
    return c.cast("string")
