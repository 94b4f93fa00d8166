"""Column expressions shared by the native text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array built in one ``select`` and read inside a lambda of the next may be
    inlined by the optimiser and then rebuilt for every element; a lambda
    variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """Text with A-Z lower-cased and every other character kept."""
    return F.translate(text, _UPPER, _UPPER.lower())


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators``; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda word: word != "")


def window_starts(words: Column, length: int) -> Column:
    """Zero-based start of every run of ``length`` consecutive words; none in shorter texts."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    return F.when(F.size(words) >= length, starts).otherwise(F.array().cast("array<int>"))


def window_hash(words: Column, start: Column, length: int) -> Column:
    """64-bit hash of the ``length`` words from the zero-based ``start``."""
    return F.xxhash64(F.slice(words, start + 1, length))


def covered(starts: Column, length: Callable[[Column], Column], start: Callable[[Column], Column]) -> Column:
    """How many positions lie in at least one of the spans, given in ascending order of their starts."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(seen: Column, span: Column) -> Column:
        end = start(span) + length(span)
        fresh = F.greatest(F.lit(0), end - F.greatest(seen["end"], start(span)))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["total"] + fresh).alias("total"))

    return F.aggregate(starts, zero, add, lambda seen: seen["total"])
