"""The search for the highest inner products, against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np

from iotrace.llm import top_search

SCHEMA = "id long, vector array<double>, score string, rank int"


def brute_force(queries, rows, k):
    found = []
    for query in dict.fromkeys(queries):
        scores = sorted((-sum(a * b for a, b in zip(query[1], vector)), key) for key, vector in rows if key != query[0])
        found += [(query[0], place + 1, key, -int(score)) for place, (score, key) in enumerate(scores[:k])]
    return sorted(found)


def to_float(x):
    return None if x is None else float(x)


def search(spark, queries, rows, k):
    tables = [spark.createDataFrame([(key, vector and [*map(to_float, vector)], "own", 0) for key, vector in some], SCHEMA) for some in (queries, rows)]
    found = top_search.search_top(*tables, k)
    assert found.columns == ["query_id", "rank", "id", "score"]
    return sorted(tuple(row) for row in found.collect())


def test_search_equals_scoring_every_pair(spark):
    draw = random.Random(5)
    # Few distinct values make many ties; lengths differ, one vector is empty, one row is repeated.
    rows = [(i, tuple(draw.randint(-3, 3) for _ in range(draw.choice([4, 5])))) for i in range(300)] + [(300, ()), (7, (3, 3, 3, 3))]
    rows.append(rows[20])
    queries = rows[:9] + [rows[0], (1000, (0, 0, 0, 0)), (-5, (-10**6, 3, 0, 2, 9))]
    assert search(spark, queries, rows, 5) == brute_force(queries, rows, 5)
    assert search(spark, queries, rows[:3], 5) == brute_force(queries, rows[:3], 5)


def test_incomplete_vectors_take_no_part(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (None, [9.0, 9.0])]
    rows = [(5, [1.0, 2.0]), (6, [2.0, 1.0])]
    assert search(spark, odd + rows, odd + rows, 5) == [(5, 1, 6, 4), (6, 1, 5, 4)]
    assert search(spark, rows, odd, 5) == [] and search(spark, [], rows, 5) == []


def test_bounds_leave_out_only_rows_that_cannot_qualify():
    draw = np.random.default_rng(1)
    queries, rows = draw.integers(-9, 9, (20, 6)).astype(float), draw.integers(-9, 9, (500, 6)).astype(float)
    scores, own = queries @ rows.T, np.zeros((20, 500), bool)
    own[:, 3] = True
    tenth = np.sort(np.where(own, -np.inf, scores), axis=1)[:, -10]
    for least in (np.full(20, -np.inf), tenth):
        able = top_search.able_rows(queries, rows, own, least, 10)
        assert not able[:, 3].any() and able[(scores >= tenth[:, None]) & ~own].all()
    assert able.mean() < 0.5


def test_components_are_rounded_down(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([math.nan],), (None,), ([],)], "v array<float>")
    assert [row[0] for row in rows.select(top_search.quantised(rows.v)).collect()] == [[128, -1], None, None, []]
