"""URL filter: a list of host and path rules, completed by rules mined from labelled URLs.

A rule is a URL token, or a combination of tokens found by FP-growth, with which
labelled URLs are almost always blocked. A mined rule is filed under its rarest token; a URL
is compared only with the rules filed under its own tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iotrace.llm.expressions import lower_ascii
from iotrace.llm.storage import stored

#: Host and path, with the verdict for URLs under them.
LISTED_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Host words that mark a URL as blocked for training.
BLOCKED_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]
_BLOCKED = "label:blocked"


def url_host(url: Column) -> Column:
    """Host after the first ``://`` with A-Z lower-cased; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked by where they stand."""
    words = lambda text, mark: F.transform(
        F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def mine_rules(labelled: DataFrame, min_rows: int = 2, min_confidence: float = 0.95) -> DataFrame:
    """Tokens and token combinations that predict a block, from ``tokens`` and ``blocked``.

    A rule must fit ``min_rows`` blocked rows, however many rows there are. Combinations
    are sought among the tokens of blocked rows that no single token decides. Of tokens
    that occur in the same rows only one is used, since every rule with one of them holds
    with any other. Returns ``tokens``, ``confidence`` and ``rarest``, the token that the
    fewest rows have.
    """
    labelled = stored(labelled.select("tokens", "blocked", F.monotonically_increasing_id().alias("row")), "labelled-urls")
    words = labelled.select("row", "blocked", F.explode("tokens").alias("token"))
    known = stored(words.groupBy("token").agg(F.count(F.lit(1)).alias("freq"), F.count_if("blocked").alias("n_blocked"))
                   .filter(F.col("n_blocked") >= min_rows)
                   .select("token", "freq", (F.col("n_blocked") / F.col("freq")).alias("confidence")), "url-tokens")
    single = known.filter(F.col("confidence") >= min_confidence).select(
        F.array("token").alias("tokens"), "confidence", F.col("token").alias("rarest"))
    undecided = (words.filter("blocked").join(known, "token").groupBy("row")
                 .agg(F.max("confidence").alias("best"), F.collect_list("token").alias("tokens"))
                 .filter(F.col("best") < min_confidence).select(F.explode("tokens").alias("token")).distinct())
    used = stored(words.join(stored(undecided, "undecided-tokens"), "token"), "undecided-rows")
    row = F.xxhash64("row")
    same_rows = (used.groupBy("token").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("mix"),
                                           F.sum(F.pmod(row, F.lit(2**31))).alias("total"))
                 .groupBy("rows", "mix", "total").agg(F.min("token").alias("token")))
    items = stored(used.join(same_rows.select("token"), "token").groupBy("row", "blocked")
                   .agg(F.collect_list("token").alias("tokens"))
                   .select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(_BLOCKED)))
                           .otherwise(F.col("tokens")).alias("items")), "url-items")
    total = items.count()
    if not total:
        return stored(single, "url-rules")
    # Half a row less, so that rounding cannot ask for one more.
    model = FPGrowth(minSupport=min(1.0, (min_rows - 0.5) / total), minConfidence=min_confidence).fit(items)
    combined = model.associationRules.filter(F.col("consequent") == F.array(F.lit(_BLOCKED))).select(
        F.col("antecedent").alias("tokens"), "confidence")
    combined = (combined.withColumn("token", F.explode("tokens")).join(known.select("token", "freq"), "token")
                .groupBy("tokens", "confidence").agg(F.min(F.struct("freq", "token"))["token"].alias("rarest")))
    return stored(single.unionByName(combined), "url-rules")


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``_row`` and the highest ``confidence`` of the rules that fit its ``_tokens``."""
    filed = rules.select(F.col("rarest").alias("token"), F.col("tokens").alias("needed"), "confidence")
    return (urls.select("_row", "_tokens", F.explode("_tokens").alias("token")).join(filed, "token")
            .filter(F.size(F.array_except("needed", "_tokens")) == 0)
            .groupBy("_row").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, url: str = "url", rules: dict[str, str] | None = None,
               blocked_words: list[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the listed ``rule`` that fits, ``confidence`` and the ``verdict``.

    A listed rule decides. Other URLs are blocked if a mined rule fits them; training
    takes as blocked what the list blocks or whose host has a blocked word, and all
    else as allowed. Null and malformed URLs have an empty host and are allowed.
    """
    rules = LISTED_RULES if rules is None else rules
    words = [f"host:{word}" for word in (BLOCKED_WORDS if blocked_words is None else blocked_words)]
    kept = pages.drop("host", "path", "rule", "confidence", "verdict")
    split = kept.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_row": F.monotonically_increasing_id()})
    split = stored(split.withColumns({"rule": listed_rule(F.col("host"), F.col("path"), list(rules)),
                                      "_tokens": url_tokens(F.col("host"), F.col("path"))}), "urls")
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    blocked = F.coalesce(listed == "block", F.arrays_overlap("_tokens", F.array(*map(F.lit, words)).cast("array<string>")))
    mined = mine_rules(split.select(F.col("_tokens").alias("tokens"), blocked.alias("blocked")))
    return (split.join(matched_rules(split, mined), "_row", "left")
            .withColumn("verdict", F.coalesce(listed, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")))
            .select(*kept.columns, "host", "path", "rule", "confidence", "verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
