"""Repeatable pseudo-random draws keyed on row identity.

Seeded ``sample``/``randomSplit`` pick different rows when the input is
partitioned differently. Hashing ``(purpose, seed, key...)`` instead gives
each row a fixed uniform number in [0, 1) that depends only on the row's own
key, so samples, splits and folds are stable across partitionings, retries
and reruns. The purpose string keeps draws for different uses independent:
a 5% sample must not fall wholly on one side of the 80/20 split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform01(purpose: str, seed: int, *keys: str | Column) -> Column:
    """Uniform double in [0, 1) from the 64-bit xxhash of purpose, seed and keys."""
    h = F.xxhash64(F.lit(purpose), F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bucket_of(purpose: str, seed: int, k: int, *keys: str | Column) -> Column:
    """Integer bucket in [0, k) drawn uniformly per key."""
    return F.floor(uniform01(purpose, seed, *keys) * F.lit(k)).cast("int")
