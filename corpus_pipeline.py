"""Turns raw documents into deduplicated, decontaminated token ids for training.

Each stage takes the documents that the one before it kept, decides on all of them
and returns the rest with their columns unchanged; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm import byte_bpe, decontamination, language, near_duplicates, quality
from iotrace.llm.storage import stored

#: Below this the network finds no language in a text that it would tell from the others.
MIN_LANGUAGE_SCORE = 0.4


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge_quality(docs).filter("quality.kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels name."""
    model = language.fit_languages(docs.filter(~language.is_held_out(F.col("doc_id"))))
    found = language.identify_language(docs, model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return found.filter(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.group_near_duplicates(docs, words=5, percent=80).filter("is_first").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_contamination(docs, benchmark).filter("contamination.n_hit = 0").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text as decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = docs.select("doc_id", "lang", "source", "text")
    return byte_bpe.decode_ids(byte_bpe.encode_texts(rows, ranks), ranks).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
