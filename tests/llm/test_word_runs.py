"""Repeating stretches of texts, against trying every period at every word."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from iotrace.llm import word_runs

SCHEMA = "doc_id long, text string, runs string, period string"


def brute_force(words):
    """Start, period and length of every stretch that repeats itself four times."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def without_repeats(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def circling_text(draw):
    """A made-up text of few words, of which stretches go round in circles."""
    words = [draw.choice("abc") for _ in range(draw.randint(0, 120))]
    for _ in range(draw.randint(0, 3)):
        start, period = draw.randint(0, 60), draw.randint(1, 20)
        for i in range(start + period, min(len(words), start + draw.randint(4, 9) * period)):
            words[i] = words[i - period]
    return draw.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_trying_every_period(spark):
    draw = random.Random(2)
    # Made-up oddities: nothing, white space outside ASCII, one word for long, a repeated row and a null key.
    texts = [None, "", " \n ", "a a a a", "no " * 3000, "x y " * 40 + "end"] + [circling_text(draw) for _ in range(200)]
    rows = [(i, text, "own", "own") for i, text in enumerate(texts)] + [(5, texts[5], "own", "own"), (None, texts[5], None, None)]
    found = word_runs.find_repeats(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "period", "runs", "collapsed"]
    found = found.collect()
    assert len(found) == len(rows) and sum(len(row["runs"]) > 0 for row in found) > 50
    for row in found:
        words = (row["text"] or "").encode().split()
        runs = brute_force(words)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"] == without_repeats([word.decode() for word in words], runs)


def test_runs_longer_than_a_tile_are_stitched(spark):
    unit = [f"w{i}" for i in range(9000)]
    words = ["first"] + unit * 9 + [f"v{i}" for i in range(20_000)] + ["a", "b", "a"] * 40_000
    spans = list(word_runs.tile_spans(len(words)))
    assert len(spans) > 5 and max(end for *_, end in spans) == len(words)
    row = word_runs.find_repeats(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(run) for run in row["runs"]] == [(1, 9000, 81_000), (101_001, 3, 120_000)]


def test_strongest_run_has_most_periods(spark):
    runs = [(0, 4, 18), (9, 2, 9), (30, 4, 18), (2, 3, 12)]
    rows = spark.createDataFrame([(runs,), ([],), (None,)], f"runs {word_runs.RUNS}")
    assert [row[0] and tuple(row[0]) for row in rows.select(word_runs.strongest_run(F.col("runs"))).collect()] == [(0, 4, 18), None, None]


def test_empty_table_has_no_runs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_runs.repeat_report(empty).count() == 0
