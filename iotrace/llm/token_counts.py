"""Token counts of documents without encoding each of them.

The vocabulary's tokenizer drops white space and never joins characters across
it, so a text has as many tokens as its words have. Every distinct word is encoded
once; documents only contribute how often they use each word.

Most uses fall to few words. The ``COMMON_WORDS`` found in most documents are
encoded first and looked up where the texts are read, which also keeps hot words out
of the shuffle. The uses of all other words meet by word, where each is encoded.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm.storage import stored

COMMON_WORDS = 100_000
MAX_TOKENS = 2048
#: White space of Unicode; Python's own ``split`` also takes the separators 1C to 1F.
_WORD = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, loaded once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that several documents of a batch use; any that is common in the corpus is among them somewhere."""
    for batch in batches:
        documents: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            documents.update(set(_WORD.findall(text or "")))
        shared = {word: n for word, n in documents.items() if n > 1}
        yield pa.record_batch({"word": pa.array(shared, pa.string()), "documents": pa.array(shared.values(), pa.int64())})


def _pieces(tokenizer: str, words: list[str]) -> list[int]:
    return [len(encoded.ids) for encoded in load_tokenizer(tokenizer).encode_batch(words, add_special_tokens=False)]


def _tokens_of_uses(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens of each use, from uses sorted by word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            pieces = np.array(_pieces(tokenizer, words.dictionary.to_pylist()), np.int64)
            tokens = pieces[words.indices.to_numpy()] * batch.column("n").to_numpy()
            yield pa.record_batch({"_row": batch.column("_row"), "tokens": pa.array(tokens, pa.int64())})

    return count


def _usage(common: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens in common words, and the other words with their frequencies, of each text in the last column."""

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, rare = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                words = Counter(_WORD.findall(text or ""))
                known.append(sum(n * common[word] for word, n in words.items() if word in common))
                rare.append([{"word": word, "n": n} for word, n in words.items() if word not in common])
            kept = batch.select(range(batch.num_columns - 1))
            yield kept.append_column("_known", pa.array(known, pa.int64())).append_column(
                "_rare", pa.array(rare, pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))))

    return use


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", common_words: int = COMMON_WORDS) -> DataFrame:
    """``df`` without its text column, with ``n_tokens``: what the tokenizer at this path makes of the whole text.

    No tokens are added; special strings inside texts count as the tokenizer reads
    them by default. Null, empty and blank texts have 0. Repeated rows stay
    repeated. An existing column ``n_tokens`` is replaced.
    """
    top = (df.select(text).mapInArrow(_shared_words, "word string, documents long")
           .groupBy("word").agg(F.sum("documents").alias("documents"))
           .orderBy(F.desc("documents"), "word").limit(common_words).select("word").collect())
    words = [row["word"] for row in top]
    common = dict(zip(words, _pieces(tokenizer, words), strict=True))

    others = [c for c in df.columns if c not in (text, "n_tokens")]
    rows = df.select(*others, F.col(text).alias("_text"))
    usage = rows.mapInArrow(_usage(common), rows.drop("_text").withColumns({
        "_known": F.lit(0).cast("long"), "_rare": F.array().cast("array<struct<word:string,n:long>>")}).schema)
    usage = stored(usage.withColumn("_row", F.monotonically_increasing_id()), "usage")
    uses = usage.select("_row", F.explode("_rare").alias("use")).select("_row", "use.*")
    rare = (uses.repartition("word").sortWithinPartitions("word")
            .mapInArrow(_tokens_of_uses(tokenizer), "_row long, tokens long")
            .groupBy("_row").agg(F.sum("tokens").alias("_joined")))
    total = F.col("_known") + F.coalesce("_joined", F.lit(0))
    return usage.drop("_rare").join(rare, "_row", "left").select(*others, total.cast("long").alias("n_tokens"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
