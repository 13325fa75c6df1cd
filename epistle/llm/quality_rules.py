"""Quality rules for documents, as Spark expressions only.

Base rules reject very short and very repetitive texts. The others are judged
by a log-likelihood ratio: how much likelier the text's words, signs and pairs
of them are in trusted documents than in the raw corpus, on average. Both
sides are multinomials over hashed n-grams, with more buckets for more text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.common import WORD, cut, filled, table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# One bucket for so many grams. The ratios of the largest number are 1 MB, which every task gets.
GRAMS_PER_BUCKET, FEWEST_BUCKETS, MOST_BUCKETS = 64, 1 << 13, 1 << 18
LEAST_RATIO = -0.3
# Ratios are whole numbers of sixteenths that fit a byte, so sums are exact and lookups stay in the processor's cache.
UNIT, MOST_UNITS = 16, 127
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"

# Trusted ids that go to every task (about 20 MB); with more, texts and ids are dealt by id.
MOST_SENT = 500_000


def _doubled(runs: Column, length: int) -> Column:
    """Hashes of all runs of twice ``length`` words, from those of ``length`` (from the words for 1); none if there are too few words."""
    later = F.slice(runs, F.lit(length + 1), F.size(runs))
    return F.zip_with(F.slice(runs, 1, F.size(later)), later, lambda a, b: F.xxhash64(a, b))


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text`` (null: empty).

    A repeated line is one with a word that equals an earlier line. Words are
    repeated when they stand in a run of eight words that the text has twice
    or more, the first time included.
    """
    text = filled(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    rows = docs.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": lines,
    }).withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_fours": _doubled(_doubled(F.col("_words"), 1), 2),
    })
    # A run of eight that comes twice has five runs of four that do; few texts have that many.
    rows = rows.withColumn("_runs", F.when(
        F.size("_fours") - F.size(F.array_distinct("_fours")) > WINDOW // 2, _doubled(F.col("_fours"), 4)))
    # Runs in the order of their hashes stand beside their copies.
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.array_sort(
        F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    beside = lambda i: F.get(F.col("_sorted"), i)["run"]
    rows = rows.withColumn("_copies", F.array_sort(F.transform(F.filter(
        "_sorted", lambda x, i: x["run"].eqNullSafe(beside(i - 1)) | x["run"].eqNullSafe(beside(i + 1))), lambda x: x["at"])))
    covered = F.aggregate("_copies", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda so_far, at: F.struct(
        (so_far["words"] + at + WINDOW - F.greatest(at, so_far["end"])).alias("words"), (at + WINDOW).alias("end")))
    return rows.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0)).cast("bigint")).drop(
        "_words", "_lines", "_fours", "_runs", "_sorted", "_copies")


def with_grams(docs: DataFrame) -> DataFrame:
    """``docs`` with hashes of the text's words and sign runs (``_tokens``) and of each with the one after it (``_pairs``)."""
    tokens = F.regexp_extract_all(filled(F.col("text")), F.lit(TOKEN), F.lit(0))
    rows = docs.withColumn("_tokens", F.transform(tokens, lambda t: F.xxhash64(t)))
    later = F.slice("_tokens", F.lit(2), F.size("_tokens"))
    return rows.withColumn("_pairs", F.zip_with("_tokens", later, lambda a, b: F.xxhash64(a, b)))


def bucket(n_buckets: int, gram: Column) -> Column:
    """The bucket of a hashed gram; for half as many buckets it is this one modulo their number."""
    return gram.bitwiseAND(F.lit(n_buckets - 1)).cast("int")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[int]:
    """For each bucket, the log of its probability in trusted texts over that in all texts, both smoothed, in sixteenths.

    ``trusted`` holds the doc_ids of the trusted documents, every one of which
    is counted, as is every document on the raw side. The number of buckets is
    a power of two that follows the number of grams. Without trusted documents
    all ratios are zero.
    """
    chosen = trusted.where("doc_id is not null").select(F.col("doc_id").alias("_id")).distinct().withColumn("_trusted", F.lit(1))
    if chosen.count() <= MOST_SENT:
        chosen = F.broadcast(chosen)
    marked = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"), "left")
    grams = with_grams(marked).select("_trusted", F.explode(F.concat("_tokens", "_pairs")).alias("gram"))
    counts = cut(grams.groupBy(bucket(MOST_BUCKETS, F.col("gram")).alias("bucket")).agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")))
    raw, target = counts.agg(F.coalesce(F.sum("raw"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0))).first()
    n_buckets = FEWEST_BUCKETS
    while n_buckets < min(raw / GRAMS_PER_BUCKET, MOST_BUCKETS):
        n_buckets *= 2
    if not target:
        return [0] * n_buckets
    share = lambda side, total: F.ln((F.coalesce(F.sum(side), F.lit(0)) + 1) / (total + n_buckets))
    every = docs.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    folded = every.join(counts.select((F.col("bucket") % n_buckets).alias("bucket"), "raw", "target"), "bucket", "left").groupBy(
        "bucket").agg(F.round(UNIT * (share("target", target) - share("raw", raw))).alias("ratio"))
    return folded.agg(F.transform(F.array_sort(F.collect_list(F.struct("bucket", "ratio"))), lambda r: F.greatest(
        F.lit(-MOST_UNITS), F.least(F.lit(MOST_UNITS), r["ratio"].cast("int"))))).first()[0]


def judged(docs: DataFrame, ratios: list[int]) -> DataFrame:
    """``docs`` with the counts of :func:`counted`, base_failed, ratio and kept.

    ``ratio`` is the mean log-likelihood ratio of the text's grams, 0 for a text
    without any. Columns of ``docs`` that have one of these names are replaced.
    """
    # One text literal, which Spark turns into an array once, keeps the plan small.
    weights = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<tinyint>")
    total = lambda grams: F.aggregate(grams, F.lit(0).cast("bigint"), lambda so_far, gram: so_far + F.get(weights, bucket(len(ratios), gram)))
    ratio = (total("_tokens") + total("_pairs")) / (2 * UNIT * F.size("_tokens"))
    return with_grams(counted(docs)).withColumn("ratio", F.when(F.size("_tokens") > 0, ratio).otherwise(F.lit(0.0))).drop(
        "_tokens", "_pairs").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ratio and verdict of every document; documents labelled good are the trusted ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = table(spark, data_dir, "labels").where("quality = 1")
    return judged(docs, likelihood_ratios(docs, trusted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
