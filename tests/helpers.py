"""Comparison helpers: rows as sorted tuples with floats compared to a relative tolerance."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(left, right, rel: float = 1e-9) -> bool:
    left, right = rows_of(left), rows_of(right)
    if len(left) != len(right):
        return False
    def key(r):
        return repr(tuple(round(x, 6) if isinstance(x, float) else x for x in r))

    left, right = sorted(left, key=key), sorted(right, key=key)
    return all(close(a, b, rel) for a, b in zip(left, right))
