"""Allowing and blocking URLs by host and path rules.

Each URL is expanded into every expression a rule could match it by: each
suffix of its host with each prefix of its path. Expressions and rules meet in
a join on the first 32 bits of their digests, full digests confirm the match,
and of the confirmed rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.common import filled, table

# The rules for web pages: verdict, host, path.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(filled(url), _PARTS, 1), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(filled(url), _PARTS, 2)


def _keyed(rows: DataFrame, expression: str) -> DataFrame:
    """``rows`` with the full digest of an expression and its first 32 bits."""
    return rows.withColumn("digest", F.sha2(F.col(expression), 256)).withColumn("short", F.substring("digest", 1, 8))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct URL that any rule fits.

    ``urls`` has a column ``url``; ``rules`` has verdict, host and path. A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's path. The rule with the longest host and path together wins; among
    equally long ones the longer host, and of contradicting copies of one rule
    ``block``. Returns url, rule (host and path) and verdict.
    """
    known = _keyed(rules.select("verdict", F.length("host").alias("host_length"), F.concat("host", "path").alias("rule")), "rule")
    # Only suffixes and prefixes as long as some rule's host and path can match, so a URL makes no more expressions than
    # the longest rule has characters, however many labels its host has.
    host_lengths, path_lengths = (sorted(lengths) for lengths in rules.agg(
        F.collect_set(F.length("host")), F.collect_set(F.length("path"))).first())
    each = lambda lengths: F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))
    parted = urls.select("url").where("url is not null").distinct().withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    suffixes = parted.withColumn("end", each(host_lengths)).where(
        "length(host) = end or length(host) > end and substring(host, length(host) - end, 1) = '.'")
    expressions = suffixes.withColumn("length", each(path_lengths)).where(F.length("path") >= F.col("length")).select(
        "url", F.expr("concat(right(host, end), left(path, length))").alias("expression"))
    met = _keyed(expressions, "expression").alias("e").join(known.alias("r"), "short").where("e.digest = r.digest")
    return met.groupBy("url").agg(F.max(F.struct(
        F.length("rule"), "host_length", (F.col("verdict") == "block"), "rule", "verdict")).alias("best")).select(
        "url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule and verdict of its ``url``.

    A URL that no rule fits, a null URL and one without ``://`` are allowed,
    with a null rule. Columns of ``pages`` that have one of these names are
    replaced.
    """
    found = matched_rules(pages, rules).withColumnRenamed("url", "_url")
    kept = pages.drop("host", "path", "rule", "verdict")
    return kept.join(found, F.col("url") == F.col("_url"), "left").drop("_url").withColumns({
        "host": host(F.col("url")), "path": path(F.col("url")), "verdict": F.coalesce("verdict", F.lit("allow"))})


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every web page."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")
