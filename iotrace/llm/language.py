"""Language of documents by a recurrent network over bytes.

The network reads the words of a text one by one and labels every byte; a document's
probabilities are the means over all of its positions. As a word is read on its own,
each task reads a word once however often its documents use it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm import byte_gru

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 1000
#: Longer words, as in scripts without spaces, are read in stretches of so many bytes.
MAX_BYTES = 32
MAX_WORDS = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[bytes]:
    """Runs of letters, in lower case and ended by a space."""
    words = [word.encode() + b" " for word in _LETTERS.findall(text.lower())]
    if all(len(word) <= MAX_BYTES for word in words):
        return words
    return [word[i:i + MAX_BYTES] for word in words for i in range(0, len(word), MAX_BYTES)]


class LanguageModel:
    """Trained weights with the languages that their classes stand for."""

    def __init__(self, languages: list[str], weights: byte_gru.Weights):
        self.languages, self.weights = languages, weights
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._sums = np.empty((0, len(self.languages)), np.float32)

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], **settings: int) -> LanguageModel:
        names = sorted(set(languages))
        words, labels = [], []
        for text, language in zip(texts, languages, strict=True):
            own = _words(text)
            words += own
            labels += [names.index(language)] * len(own)
        present = np.unique(labels).astype(int)
        if not len(present):
            return cls([], {})
        return cls([names[i] for i in present], byte_gru.train(
            words, np.searchsorted(present, labels), len(present), **settings))

    def _learn(self, words: list[bytes]) -> None:
        sums = np.empty((len(words), len(self.languages)), np.float32)
        sizes = np.array([len(word) for word in words])
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for first in range(0, len(same), 8192):
                part = same[first:first + 8192]
                strings = np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), size)
                sums[part] = byte_gru.position_probabilities(self.weights, strings).sum(axis=1)
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words)), strict=True))
        self._sums = np.concatenate([self._sums, sums])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most probable language of each text and its probability."""
        if len(self._known) > MAX_WORDS:
            self._forget()
        words = [_words(text or "") if self.languages else [] for text in texts]
        if new := list(dict.fromkeys(w for of_text in words for w in of_text if w not in self._known)):
            self._learn(new)
        found = []
        for of_text in words:
            if not of_text:
                found.append((UNDETERMINED, 0.0))
                continue
            pooled = self._sums[[self._known[w] for w in of_text]].sum(axis=0, dtype=np.float64) / sum(map(len, of_text))
            best = int(pooled.argmax())
            found.append((self.languages[best], min(1.0, float(pooled[best]))))
        return found


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample_documents: int = SAMPLE_DOCUMENTS, **settings: int) -> LanguageModel:
    """Train on a bounded sample: ``SAMPLE_CHARS`` characters from anywhere in at most ``sample_documents`` texts.

    Rows without text or language are left out. Which texts are drawn follows from
    their hashes, not from their order. Copies of a text count once, with the language
    that most of them have.
    """
    drawn = F.xxhash64(F.col(text), F.lit("language sample"))
    last = F.greatest(F.char_length(text) - SAMPLE_CHARS, F.lit(0)) + 1
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        drawn.alias("drawn"), F.substring(F.col(text), F.pmod(drawn, last).cast("int") + 1, F.lit(SAMPLE_CHARS)).alias("text"),
        F.col(lang).alias("lang"))
    # Only hashes are moved to find the last one drawn.
    highest = rows.select("drawn").distinct().orderBy("drawn").limit(sample_documents).agg(F.max("drawn")).first()[0]
    sample = (rows.filter(F.col("drawn") <= F.lit(highest)).groupBy("drawn")
              .agg(F.min("text").alias("text"), F.mode("lang", True).alias("lang")).orderBy("drawn").collect())
    return LanguageModel.fit([row["text"] for row in sample], [row["lang"] for row in sample], **settings)


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``lang_score`` (0 to 1) from each whole text.

    A null text, one without letters, and any text under a model that saw no labels
    get ``und`` and 0. Existing columns of these names are replaced.
    """
    rows = df.drop("lang_pred", "lang_score")
    at, languages, weights = rows.columns.index(text), model.languages, model.weights

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(languages, weights)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                names, scores = zip(*own.predict(part.column(at).to_pylist()), strict=True)
                yield part.append_column("lang_pred", pa.array(names)).append_column("lang_score", pa.array(scores))

    return rows.mapInArrow(predict, rows.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    model = fit_languages(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
