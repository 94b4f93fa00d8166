"""Per-operation feature expressions.

All are built-in Spark expressions, so they compile into the scan's
whole-stage code. The opcode values for write and read are parameters; the
defaults are those of the capture driver (1 write, 2 read).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WRITE_OPCODE = 1
READ_OPCODE = 2


def is_opcode(code: int, opcode: str = "opcode") -> Column:
    """1 when the opcode equals ``code``, else 0 (never null on non-null input)."""
    return (F.col(opcode) == F.lit(code)).cast("long")


def log1p_or_null(c: str) -> Column:
    """ln(1 + x); null for x <= -1, where the logarithm is undefined."""
    return F.when(F.col(c) > F.lit(-1), F.log1p(F.col(c)))


def write_read_ratio(war: str = "war", size: str = "size_bytes") -> Column:
    """Write-after-read overlap over transfer size; 0.0 when size is not positive.

    Deliberately not clamped: an overlap larger than the transfer gives a ratio above 1.
    """
    return F.when(F.col(size) > 0, F.col(war).cast("double") / F.col(size).cast("double")).otherwise(F.lit(0.0))


def total(*cols: str) -> Column:
    """Sum of the given columns (64-bit; overflow raises under ANSI mode)."""
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out + F.col(c)
    return out


def feature_columns(write_opcode: int = WRITE_OPCODE, read_opcode: int = READ_OPCODE) -> dict[str, Column]:
    """Derived feature name -> expression over a cleaned trace row."""
    return {
        "is_write": is_opcode(write_opcode),
        "is_read": is_opcode(read_opcode),
        "log_offset": log1p_or_null("offset_bytes"),
        "log_size": log1p_or_null("size_bytes"),
        "write_read_ratio": write_read_ratio(),
        "total_overlap": total("war", "rar", "raw", "waw"),
        "total_lapse": total("war_lapse", "rar_lapse", "raw_lapse", "waw_lapse"),
    }
