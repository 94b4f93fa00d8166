"""Benchmark passages against a search through every text, and URL rules for pages that share their words."""

from __future__ import annotations

import random
import re

import pytest

from iotrace.llm import decontamination, url_rules


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_hits(text, benchmark, window):
    words, covered, items = words_of(text), set(), set()
    for item, passage in benchmark:
        own = words_of(passage)
        length = min(window, len(own))
        windows = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                covered |= set(range(i, i + length))
                items |= {item} - {None}
    return len(words), len(covered), sorted(items)


@pytest.mark.parametrize("limit", [decontamination.MAX_BROADCAST_BYTES, 0])
def test_contamination_equals_search_through_every_text(spark, limit):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choice("aB1ü") + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    benchmark = [(f"i{i}", text(draw.choice([1, 2, 4, 5, 9]))) for i in range(1, 12)] + [(None, "z y z y z"), ("empty", "--"), ("none", None)]
    texts = [None, "", "!?", "Z y Z y Z y", *[text(draw.randint(1, 60)) for _ in range(60)]]
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate([*texts, texts[9]])], "doc_id long, text string, contamination string")
    found = decontamination.find_contamination(
        docs, spark.createDataFrame(benchmark, "item_id string, text string"), window=4, max_broadcast_bytes=limit)
    assert found.columns == ["doc_id", "text", "contamination"]
    rows = found.collect()
    assert len(rows) == len(texts) + 1 and any(row["contamination"]["n_hit"] for row in rows)
    for row in rows:
        hit = row["contamination"]
        assert (hit["n_words"], hit["n_hit"], hit["items"]) == expected_hits(row["text"], benchmark, 4)


def test_urls_that_share_many_words_are_mined_in_time(spark):
    # Made-up addresses of one article in several languages, half of them under a path that the list allows.
    slug = "-".join(f"word{i}" for i in range(40))
    rows = [(i, f"https://www.example.net/{path}/{slug}") for i, path in enumerate(["en", "en/x", "de", "es"])]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).orderBy("page_id").collect()
    assert [row["verdict"] for row in found] == ["allow", "allow", "block", "block"]
