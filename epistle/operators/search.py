"""A word index of messages, and ranked search in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.functions.porter import stem_column
from epistle.functions.text import token_array
from epistle.operators import calendar as ops
from epistle.operators import messages as msg
from epistle.sources.tables import text_tasks


def word_index(messages: DataFrame) -> DataFrame:
    """Occurrences of each lower-case token in each good message: ``word, msg_key, size, n, first``.

    ``size`` is the message's number of tokens, and ``first`` marks one row of
    each message. Rows are in word order, so a search reads only the parts of
    the written index that may hold its words. The number of tasks follows the
    amount of text, so what a task holds doesn't grow with the archive.
    """
    good = msg.good_messages(messages).select("msg_key", "body")
    tasks = text_tasks(good, "body")
    # Dealt by message, each message's words are counted without a further shuffle.
    tokens = good.repartition(tasks, "msg_key").select("msg_key", token_array("body").alias("tokens"))
    tokens = tokens.select("msg_key", F.size("tokens").alias("size"), F.posexplode("tokens").alias("pos", "token"))
    counts = tokens.groupBy("msg_key", "size", F.lower("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), (F.min("pos") == 0).alias("first"))
    return counts.repartitionByRange(tasks, "word", "msg_key").sortWithinPartitions("word", "msg_key").select(
        "word", "msg_key", "size", "n", "first")


def index_size(index: DataFrame) -> DataFrame:
    """One row with the number of messages and of tokens in the index: ``messages, tokens``."""
    return index.agg(F.count_if("first").alias("messages"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"))


def matches(index: DataFrame, vocabulary: DataFrame, words: str) -> DataFrame:
    """How often each message holds each stem of the search words: ``stem, msg_key, size, n``.

    The words of a stem differ only in their endings, so they are few: they are
    fetched first and filter the index where it is read.
    """
    asked = index.sparkSession.range(1).select(F.explode(token_array(F.lower(F.lit(words)))).alias("word"))
    stems = [row.stem for row in stem_column(asked, "word", "stem").select("stem").collect()]
    forms = vocabulary.where(F.col("stem").isin(stems)).select("word", "stem").collect()
    stem_of = index.sparkSession.createDataFrame(forms, "word string, stem string")
    found = index.where(F.col("word").isin([row.word for row in forms]))
    return found.join(stem_of, "word").groupBy("stem", "msg_key", "size").agg(F.sum("n").alias("n"))


def best_matches(index: DataFrame, vocabulary: DataFrame, size: DataFrame, words: str, k: int = 20) -> DataFrame:
    """The ``k`` messages that match the search words best, by BM25: ``msg_key, score, rank``.

    ``vocabulary`` is a written table with the stem of every word of the index
    (a filter on stems still to be computed would repeat the stemmer's steps in
    the plan), ``size`` that of :func:`index_size`. Words match by stem, in any
    case; repeated search words count once.
    """
    hits = matches(index, vocabulary, words)
    n_messages, n_tokens = size.select("messages", "tokens").first()
    holding = F.col("holding")
    rarity = F.ln(1 + (n_messages - holding + 0.5) / (holding + 0.5))
    mean_size = n_tokens / max(n_messages, 1) or 1.0
    score = rarity * 2.2 * F.col("n") / (F.col("n") + 1.2 * (0.25 + 0.75 * F.col("size") / mean_size))
    scores = hits.join(hits.groupBy("stem").agg(F.count(F.lit(1)).alias("holding")), "stem").groupBy("msg_key").agg(
        F.round(F.sum(score), 6).alias("score"))
    return ops.top_k(scores, [F.desc("score"), F.asc("msg_key")], k)
