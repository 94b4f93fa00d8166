"""Corpus operators on small tables with odd rows, against plain Python or the tokenizer libraries."""

from __future__ import annotations

import base64
import gzip
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from iotrace.llm import (byte_bpe, byte_gru, decontamination, language, near_duplicates, quality, sharding, token_counts,
                         token_store, url_rules, warc)
from iotrace.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, shard string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("den", "fal", "gor", "hin", "jus", "kel")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


# Made-up texts with the oddities that the operators must stand.
TEXTS = [None, "", "   ", "One.", "Zwei  Wörter\u2003hier <|endoftext|> é\x1cx", prose(1, 60), prose(1, 60), prose(2, 3000),
         "x" * 5000, "1234 !!! ### $$$", prose(3, 80) + "\n" + prose(4, 12)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, None, None, "own", "own") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(1, 60), None, None, None, None, None)], SCHEMA)


def test_shards_keep_rows_when_one_is_added(spark):
    ids = spark.createDataFrame([(i,) for i in [*range(500), 7, None, -3, 2**63 - 1]], "doc_id long")
    rows = sharding.assign_shards(ids, "doc_id", 8).withColumn("grown", sharding.jump_shard(ids.doc_id, 9)).collect()
    assert all(row["grown"] in (row["shard"], 8) for row in rows)
    for shard in range(8):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 30


def published_jump_hash(key: int, buckets: int) -> int:
    b, j = -1, 0
    while j < buckets:
        b, key = j, (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_jump_shard_is_the_published_one(spark):
    keys = [0, 1, 10, 2**40 + 5, 2**63 - 1, -1]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    found = [row[0] for row in rows.select(sharding.jump_shard(rows.k, 100)).collect()]
    assert found == [published_jump_hash(k % 2**64, 100) for k in keys]


def test_token_counts_are_those_of_whole_texts(docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = token_counts.load_tokenizer(path)
    expected = sorted(len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids) for row in docs.collect())
    for common in (1, 1000):
        found = token_counts.count_tokens(docs, path, common_words=common)
        assert sorted(row["n_tokens"] for row in found.collect()) == expected
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_token_files_give_back_every_id(spark, docs, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_store.write_tokens(docs, "doc_id", str(tmp_path / "ids"), path, end_id=2, block_ids=500)
    rows = token_store.describe_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer = token_counts.load_tokenizer(path)
    assert len(rows) == docs.count() and rows[0]["key"] is None
    start = 0
    for row in rows:
        assert row["start"] == start
        start += row["n_tokens"]
        text = TEXTS[row["key"]] if row["key"] is not None else prose(1, 60)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_new_words_are_encoded_a_few_at_a_time():
    encoder = token_store.WordEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    tokenizer, held = encoder._tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            held.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder._tokenizer = Watched()
    # Made-up words, some with a token's special string, accents or a space at the end.
    texts = [" ".join(f"w{i * 7919 % 100_003}{end}" for i in range(n, n + 500))
             for n, end in zip(range(0, 15_000, 500), ["", "é", "<|endoftext|>", "'s", "\u6f22 "] * 6, strict=True)]
    found = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert max(held) <= token_store.WORDS_AT_ONCE


def test_token_block_reads_any_range():
    values = np.random.default_rng(1).integers(0, 70_000, 3000).astype(np.uint32)
    block = token_store.Block(token_store.pack_block([5, None], [values[:1000], values[1000:]]))
    assert block.keys == [5, None]
    for start, stop in [(0, 3000), (511, 513), (2999, 3000), (1000, 1000), (700, 2100)]:
        assert (block.ids(start, stop) == values[start:stop]).all()


def test_byte_bpe_equals_the_library(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs.select("doc_id", "text"), path), path).collect():
        text = (prose(1, 60) if row["doc_id"] is None else TEXTS[row["doc_id"]]) or ""
        assert row["token_ids"] == library.encode_ordinary(text) and bytes(row["decoded"]).decode() == text
    own, letters = byte_bpe.vocabulary(path), random.Random(5)
    for size in (5, 200, 257, 3000):
        text = "".join(letters.choices("aeinrstth-", k=size))
        assert own.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(0)
    weights = {k: w.astype(np.float64) for k, w in byte_gru.new_weights(3, 4, rng).items()}
    strings, classes = rng.integers(97, 103, (5, 6)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    _, found = byte_gru.gradients(weights, strings, classes)
    for name, weight in weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        change = []
        for step in (1e-3, -2e-3):
            weight[at] += step
            change.append(byte_gru.gradients(weights, strings, classes)[0])
        weight[at] += 1e-3
        assert found[name][at] == pytest.approx((change[0] - change[1]) / 2e-3, rel=0.02, abs=1e-5)


def test_language_is_learnt_and_odd_texts_are_undetermined(spark, docs):
    texts = [(i, " ".join(random.Random(i).choices(words, k=20)), lang) for i in range(60)
             for lang, words in (("aa", WORDS[:24]), ("bb", ["wyx", "zyw", "quix", "vyzz"]))]
    model = language.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"), steps=60)
    found = language.identify_language(spark.createDataFrame(
        [("KADEN lofal",), ("zyw vyzz",), ("12 !",), (None,)], "text string"), model).collect()
    assert [row["lang_pred"] for row in found] == ["aa", "bb", "und", "und"]
    assert all(0 <= row["lang_score"] <= 1 for row in found)
    unlabelled = language.fit_languages(docs.filter("false"))
    assert {row["lang_pred"] for row in language.identify_language(docs, unlabelled).collect()} == {"und"}


def test_language_sample_draws_copies_once(spark, monkeypatch):
    monkeypatch.setattr(language.LanguageModel, "fit", lambda texts, languages: dict(zip(texts, languages, strict=True)))
    rows = [(prose(i, 9), "aa" if copy else "bb") for i in range(10) for copy in range(30)]
    sample = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_documents=10)
    assert sample == {prose(i, 9): "aa" for i in range(10)}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, texts = random.Random(3), []
    for family in range(6):
        base = prose(family, 70).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "Short one", "short ONE"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    shingler = near_duplicates.Shingler(3)
    sets = [set(shingler(text).tolist()) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = near_duplicates.group_near_duplicates(df, words=3, percent=85).orderBy("doc_id").collect()
    assert [row["component_id"] for row in found] == group
    assert [row["is_first"] for row in found] == [i == g for i, g in enumerate(group)]
    assert near_duplicates.group_near_duplicates(df.limit(0)).count() == 0


def test_blocks_of_one_band_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    texts = [prose(9, 100) + f" end{i}" for i in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(df).filter("component_id = 0").count() == 30


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (4, None, "same"), (2, "http://b/x\ny", None), (3, "u", "é" * 9000), (None, "n", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    rows = {row["page_id"]: row for row in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert all(row["problem"] is None for row in rows.values()) and len(rows) == 5
    assert (rows[1]["record_type"], rows[1]["refers_to"], rows[4]["record_type"]) == ("revisit", 4, "response")
    assert rows[3]["payload_bytes"] == 18000 and rows[2]["payload_bytes"] == 0

    members = [warc.pack_record(i, "u", prose(i, 50).encode(), None, "2020-01-01T00:00:00Z") for i in range(5)]
    damaged = bytearray(members[1])
    damaged[40] ^= 255  # deliberately corrupted for the test
    data = members[0] + bytes(damaged) + b"noise" + members[2] + gzip.decompress(members[3]) + members[4][:-30]
    found = list(warc.read_records(data))
    assert [r.headers.get("warc-record-id") for r in found if not r.problem] == [f"<urn:page:{i}>" for i in (0, 2, 3)]
    gaps = [(r.offset, r.length) for r in found if r.problem]
    assert gaps[0] == (len(members[0]), len(members[1]) + 5) and sum(gaps[-1]) == len(data)


def test_damaged_member_keeps_its_whole_records():
    rng = random.Random(4)
    plain = [gzip.decompress(warc.pack_record(i, "u", rng.randbytes(3000), None, "2020-01-01T00:00:00Z")) for i in range(5)]
    after = warc.pack_record(9, "u", b"after", None, "2020-01-01T00:00:00Z")

    def read(data):
        found = list(warc.read_records(data))
        return [int(r.headers["warc-record-id"][10:-1]) for r in found if not r.problem], sum(bool(r.problem) for r in found)

    # Deliberately corrupted for the test: a payload, the end, the compressed bytes, the checksum.
    wrong = bytearray(plain[2])
    wrong[1500] ^= 255
    assert read(gzip.compress(b"".join([*plain[:2], wrong, *plain[3:]])) + after) == ([0, 1, 3, 4, 9], 1)
    for level in (0, 9):
        member = gzip.compress(b"".join(plain), level)
        assert read(member + after) == ([0, 1, 2, 3, 4, 9], 0)
        assert read(member[:len(member) // 2]) == ([0, 1], 1)
        assert read(member[:len(member) // 2] + after) == ([0, 1, 9], 1)
        assert read(member[:-8] + b"checksum" + after) == ([0, 1, 2, 3, 4, 9], 1)
    single = bytearray(gzip.compress(plain[0]))
    single[-6] ^= 255
    assert read(bytes(single) + after) == ([9], 1)


def test_archives_of_any_name_are_read(spark, tmp_path):
    for i, name in enumerate(("CC-MAIN-2020-00000.warc.gz", "part-0.warc.gz")):
        (tmp_path / name).write_bytes(warc.pack_record(i, "u", b"page", None, "2020-01-01T00:00:00Z"))
    (tmp_path / "_SUCCESS").touch()
    assert sorted(row["page_id"] for row in warc.read_archives(spark, str(tmp_path)).collect()) == [0, 1]


@pytest.mark.parametrize("limit", [decontamination.MAX_BROADCAST_BYTES, 0])
def test_decontamination_finds_planted_passages(spark, limit):
    item, short = prose(21, 14), "Unique pair"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "!!")], "item_id long, text string")
    texts = [None, "", prose(22, 40), prose(22, 40) + " " + item.upper().replace(" ", ", ") + " x", "a unique-pair b unique"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [row["contamination"] for row in decontamination.find_contamination(
        df, benchmark, max_broadcast_bytes=limit).orderBy("doc_id").collect()]
    assert [(c["n_words"], c["n_hit"], c["items"]) for c in found] == [
        (0, 0, []), (0, 0, []), (40, 0, []), (55, 14, ["1"]), (5, 2, ["2"])]
    assert decontamination.find_contamination(df, benchmark.limit(0)).filter("contamination.n_hit > 0").count() == 0


@pytest.mark.parametrize("limit", [decontamination.MAX_BROADCAST_BYTES, 0])
def test_passages_of_items_without_id_are_found(spark, limit):
    benchmark = spark.createDataFrame([(None, prose(21, 14)), (2, "unique pair")], "item_id long, text string")
    df = spark.createDataFrame([(prose(22, 40) + " " + prose(21, 14),)], "text string")
    found = decontamination.find_contamination(df, benchmark, max_broadcast_bytes=limit).first()["contamination"]
    assert (found["n_hit"], found["items"], len(found["spans"])) == (14, [], 5)


def test_quality_measures_and_verdicts(spark):
    good = [prose(i, 60) for i in range(60)]
    marks = [" ".join(w + "$$$" for w in prose(i, 60).split()) for i in range(6)]
    repeated = "\n".join([prose(1, 10)] * 5)
    df = spark.createDataFrame(list(enumerate([*good, *marks, repeated, None, "", "short"])), "doc_id long, text string")
    rows = [row["quality"] for row in quality.judge_quality(df).orderBy("doc_id").collect()]
    assert all(q["kept"] for q in rows[:60]) and not any(q["kept"] for q in rows[60:])
    assert (rows[60]["n_symbols"], rows[60]["n_words"]) == (180, 60)
    assert (rows[66]["n_dup_lines"], rows[66]["n_repeat_words"], rows[66]["base_failed"]) == (4, 50, True)
    assert quality.judge_quality(df.limit(0)).count() == 0


def test_few_words_in_changing_order_are_bad_at_every_length(spark):
    rule = [name for name, _, _ in quality.RULES].index("duplicate_word_share")
    texts = [" ".join(random.Random(n).choices(words, k=n)) for n in (1999, 2000, 9000)
             for words in (WORDS, [f"word{i}" for i in range(3000)])]
    rows = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row["quality_votes"][rule] for row in rows] == [-1, 1] * 3


def test_url_rules(spark):
    urls = ["https://A.Example.NET/de/1?x", "http://m.example.net/en/2", "x://b.example.com/de/#t", "http://c.org/fr/", None, "bad",
            "http://net/", "http://planet/"] + [f"http://www.casino-{i}.example.com/en/{i}" for i in range(40)]
    df = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.judge_urls(df).orderBy("page_id").collect()
    assert [row["rule"] for row in rows[:8]] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, "net/", None]
    assert [row["verdict"] for row in rows[:8]] == ["block", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[4]["host"]) == ("a.example.net", "/de/1", "")
    assert {row["verdict"] for row in rows[8:]} == {"block"}
    assert url_rules.judge_urls(df.limit(0)).count() == 0


def test_rare_blocked_hosts_are_blocked(spark):
    # Made-up hosts. The list allows one with the word "casino", so only word pairs tell the others from it.
    rare = [f"http://{host}/en/{host}{i}" for host in ("spam-farm.com", "cheap-pills.com", "casino-win.com") for i in range(2)]
    allowed = [f"http://casino.example.net/en/{i}" for i in range(9)] + [f"http://plain.com/en/x{i}" for i in range(3000)]
    df = spark.createDataFrame(list(enumerate(rare + allowed)), "page_id long, url string")
    blocked = url_rules.judge_urls(df).filter("verdict = 'block'").collect()
    assert sorted(row["url"] for row in blocked) == sorted(rare)


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    rows = [(i, prose(i // 2, 60), "en", "s", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(0, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row["text"] for row in found) == sorted(prose(i, 60) for i in range(1, 20))
