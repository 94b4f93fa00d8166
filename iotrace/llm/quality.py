"""Quality filter by weak supervision.

Several rules look at a document and vote "good" or "bad" or abstain. No rule is
trusted outright: expectation-maximisation estimates, from how the votes agree
over the whole corpus, how often each rule recognises good and bad documents,
and a document is kept if its posterior probability of being good is high enough.

Votes are counted by pattern before the model is fitted, so its input has at most
``3 ** len(RULES)`` rows however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm.expressions import SPACE, covered, let, split_words, window_hash, window_starts
from iotrace.llm.storage import stored

REPEAT_WINDOW = 8
WORD_BLOCK = 2000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_ABOVE = 0.5

#: Measure, at most this is a good sign, at least this is a bad one; in between a rule abstains.
RULES = [
    ("symbols_per_word", 0.02, 0.10),
    ("other_char_share", 0.08, 0.18),
    ("bare_mark_share", 0.02, 0.15),
    ("upper_share", 0.15, 0.40),
    ("shouts_per_word", 0.02, 0.20),
    ("repeated_share", 0.02, 0.30),
    ("duplicate_word_share", 0.75, 0.90),
    ("duplicate_line_share", 0.05, 0.30),
]

#: A word without letters or digits, such as the rule between two table cells.
_BARE_MARK = r"(?<![^\x20\x09-\x0D])[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+(?![^\x20\x09-\x0D])"


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text."""

    def covered_by_repeats(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["hash"] == F.get(windows, j)["hash"]
        repeats = F.filter(F.sequence(F.lit(0), F.size(windows) - 1), lambda i: F.coalesce(
            same(i, i + 1), F.lit(False)) | F.when(i > 0, same(i, i - 1)).otherwise(False))
        starts = F.array_sort(F.transform(repeats, lambda i: F.get(windows, i)["start"]))
        return covered(starts, lambda _: F.lit(REPEAT_WINDOW), lambda start: start)

    def count(hashes: Column) -> Column:
        sorted_windows = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(sorted_windows, covered_by_repeats))

    hashes = F.transform(window_starts(words, REPEAT_WINDOW), lambda i: window_hash(words, i, REPEAT_WINDOW))
    return let(hashes, count).cast("long")


def _distinct_words(words: Column) -> Column:
    """Distinct words of each block, added up: long texts repeat common words anyway, so they are judged in blocks."""
    last = F.floor((F.size(words) - 1) / WORD_BLOCK).cast("int")
    return F.aggregate(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), F.lit(0).cast("long"), lambda n, i: n + F.size(
        F.array_distinct(F.slice(words, i * WORD_BLOCK + 1, F.lit(WORD_BLOCK)))))


def _measures(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _distinct_words(words).alias("n_distinct_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        let(split_words(text, SPACE), of_words).alias("words"),
        let(lines, lambda kept: F.struct(
            F.size(kept).cast("long").alias("n_lines"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(_BARE_MARK)).cast("long").alias("n_bare_marks"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]")).cast("long").alias("n_other"))


def _votes(m: Column) -> Column:
    words, lines = m["words"], m["lines"]
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    measures = {
        "symbols_per_word": share(m["n_symbols"], words["n_words"]),
        "other_char_share": share(m["n_other"], words["word_chars"]),
        "bare_mark_share": share(m["n_bare_marks"], words["n_words"]),
        "upper_share": share(m["n_upper"], words["word_chars"]),
        "shouts_per_word": share(m["n_shouts"], words["n_words"]),
        "repeated_share": share(words["n_repeat_words"], words["n_words"]),
        "duplicate_word_share": 1 - share(words["n_distinct_words"], words["n_words"]),
        "duplicate_line_share": share(lines["n_dup_lines"], lines["n_lines"]),
    }
    vote = lambda value, good, bad: F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)
    return F.array(*[vote(measures[name], good, bad) for name, good, bad in RULES])


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``quality_measures`` of the whole text and the rules' ``quality_votes`` (1, -1, 0 to abstain)."""
    measured = df.withColumn("quality_measures", let(F.coalesce(F.col(text), F.lit("")), _measures))
    return measured.withColumn("quality_votes", _votes(F.col("quality_measures")))


def _posterior(votes: Column, model: Column) -> Column:
    """Probability that a document with these votes is good."""

    def evidence(vote: Column, rule: Column) -> Column:
        for_good = F.log(rule["good"] / (1 - rule["bad"]))
        for_bad = F.log((1 - rule["good"]) / rule["bad"])
        return F.when(vote == 1, for_good).when(vote == -1, for_bad).otherwise(0.0)

    odds = F.aggregate(F.zip_with(votes, model["rules"], evidence), F.log(model["prior"] / (1 - model["prior"])),
                       lambda total, x: total + x)
    return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rounds: int = 30) -> Column:
    """The share of good documents and each rule's accuracy on ``good`` and ``bad`` ones, as a constant.

    The starting values stay in as prior counts. For good documents these weigh as
    much as the corpus: a rule is built to pass them, and without that anchor the
    model may take rare defects for a trait of good documents. For bad ones they
    weigh a hundredth, so that the corpus decides which defects a rule sees.
    """
    patterns = votes.groupBy("quality_votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    rule = lambda good, bad: F.struct(good.alias("good"), bad.alias("bad"))
    start = F.struct(F.lit(0.8).alias("prior"),
                     F.array(*[rule(F.lit(0.99), F.lit(0.5))] * len(RULES)).alias("rules"))
    total = lambda parts: F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)

    def improve(all_patterns: Column, model: Column) -> Column:
        def accuracies(judged: Column) -> Column:
            everything = total(F.transform(judged, lambda p: p["n"]))
            extra = everything / 100 + 1

            def accuracy(j: int, vote: int, weight: str, prior: float, extra: Column) -> Column:
                of = lambda keep: total(F.transform(judged, lambda p: F.when(keep(F.get(p["votes"], F.lit(j))), p[weight])
                                                    .otherwise(0.0)))
                return (of(lambda v: v == vote) + extra * prior) / (of(lambda v: v != 0) + extra)

            return F.struct(
                ((total(F.transform(judged, lambda p: p["good"])) + extra * 0.8) / (everything + extra)).alias("prior"),
                F.array(*[rule(accuracy(j, 1, "good", 0.99, everything + 1), accuracy(j, -1, "bad", 0.5, extra))
                          for j in range(len(RULES))]).alias("rules"))

        judged = F.transform(all_patterns, lambda p: let(_posterior(p["quality_votes"], model), lambda good: F.struct(
            p["quality_votes"].alias("votes"), p["n"].alias("n"), (p["n"] * good).alias("good"),
            (p["n"] * (1 - good)).alias("bad"))))
        return let(judged, accuracies)

    fitted = patterns.agg(F.array_sort(F.collect_list(F.struct("quality_votes", "n"))).alias("all")).select(
        F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, lambda model, _: improve(F.col("all"), model)).alias("m"))
    model = fitted.first()["m"]
    return F.struct(F.lit(model["prior"]).alias("prior"), F.array(*[
        rule(F.lit(r["good"]), F.lit(r["bad"])) for r in model["rules"]]).alias("rules"))


def judge_quality(df: DataFrame, text: str = "text", keep_above: float = KEEP_ABOVE) -> DataFrame:
    """``df`` with ``quality``: the measures, ``base_failed``, ``probability`` of being good, and ``kept``.

    Texts under 20 words, null ones included, and texts of which more than 30 % of
    the words lie in repeated 8-word windows fail outright. Equal texts are judged
    alike; an empty table gives an empty result. A column named ``quality`` is replaced.
    """
    return _judged(measure(df.drop("quality"), text), keep_above)


def _judged(measured: DataFrame, keep_above: float = KEEP_ABOVE) -> DataFrame:
    measured = stored(measured, "quality")
    model = fit_rules(measured)
    m, words = F.col("quality_measures"), F.col("quality_measures.words")
    failed = (words["n_words"] < MIN_WORDS) | (100 * words["n_repeat_words"] > MAX_REPEATED_PERCENT * words["n_words"])
    good = _posterior(F.col("quality_votes"), model)
    return measured.withColumn("quality", F.struct(
        words["n_words"].alias("n_words"), words["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"), words["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), good.alias("probability"), (~failed & (good >= keep_above)).alias("kept"),
    )).drop("quality_measures", "quality_votes")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality filter for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text_free = measure(docs).select("doc_id", "quality_measures", "quality_votes")
    return _judged(text_free).select("doc_id", "quality.*")
