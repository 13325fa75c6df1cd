"""Conversations: which message a reply quotes, and messages joined by replies.

A message's own words stand before its first reply marker, quoted words after
it. A message is an original of another one if its own words, at least
``MIN_WORDS``, stand among the other's quoted words in order and without a gap.
Layout doesn't matter: quote signs and line breaks are no words.

Equal own words are one text, whoever sent them. The first ``MIN_WORDS`` words
of each text are looked up at every place of the quoted words. Where they
stand, the words that follow are compared by digest once for each length that
texts with this beginning have. So texts that begin alike, such as forms, cost
a quoted message at most as many comparisons as it has words behind each of
those places, however many such texts there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.functions.mime import REPLY_MARKER
from epistle.operators.components import connected_components
from epistle.session import shared_dir

MIN_WORDS = 20


def words(text: Column) -> Column:
    """The longest runs of letters and digits, in lower case; none for null."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


def _digest(some: Column) -> Column:
    return F.sha2(F.array_join(some, " "), 256)


def _start(some: str, place: Column) -> Column:
    """A hash of the ``MIN_WORDS`` words from ``place`` (from 0) on, read one by one: a slice would copy the whole array."""
    return F.xxhash64(*[F.get(some, place + i) for i in range(MIN_WORDS)])


def quoted_texts(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(own texts, quotes): ``msg_key, text`` of long enough messages, and the ``msg_key, text`` pairs of who quotes what.

    ``messages`` has ``msg_key`` and ``body``. A message that quotes its own words is among the pairs too.
    """
    shared_dir(messages.sparkSession)
    own = F.substring_index("body", REPLY_MARKER, 1)
    rest = F.expr("substring(body, length(own) + 1)")
    parted = messages.select("msg_key", "body", own.alias("own")).select("msg_key", words("own").alias("own"), rest.alias("rest"))
    quoted = words(F.substring("rest", len(REPLY_MARKER) + 1, 2**31 - 1))
    parted = parted.select("msg_key", "own", quoted.alias("quoted")).checkpoint()

    texts = parted.where(F.size("own") >= MIN_WORDS).select(
        "msg_key", _digest(F.col("own")).alias("text"), F.size("own").alias("n"),
        _start("own", F.lit(0)).alias("start"))
    lengths = texts.select("start", "n").distinct()

    quoting = parted.where(F.size("quoted") >= MIN_WORDS).select("msg_key", "quoted")
    places = F.sequence(F.lit(1), F.size("quoted") - MIN_WORDS + 1)
    starts = quoting.select("msg_key", F.size("quoted").alias("size"), F.explode(F.transform(
        places, lambda i: F.struct(i.alias("place"), _start("quoted", i - 1).alias("start")))).alias("at"))
    found = starts.select("msg_key", "size", "at.*").join(lengths, "start").where("place + n - 1 <= size")
    spans = found.groupBy("msg_key").agg(F.collect_set(F.struct("place", "n")).alias("spans"))
    digests = F.transform("spans", lambda s: _digest(F.slice("quoted", s["place"], s["n"])))
    pairs = quoting.join(spans, "msg_key").select("msg_key", F.explode(F.array_distinct(digests)).alias("text"))
    return texts.select("msg_key", "text"), pairs.distinct().join(texts.select("text").distinct(), "text", "left_semi").select("msg_key", "text")


def conversations(messages: DataFrame) -> DataFrame:
    """The originals and the conversation of each message: ``msg_key, originals, conversation``.

    ``messages`` has a unique ``msg_key``, and ``body``; a null body has no
    words. ``originals`` are the keys of all other messages that the message
    quotes, sorted, and ``conversation`` is the smallest key among the messages
    joined to it by quotes, directly or through others. Messages with equal
    texts are messages of their own.
    """
    texts, pairs = (rows.checkpoint() for rows in quoted_texts(messages))
    originals = pairs.join(texts.withColumnRenamed("msg_key", "original"), "text").where("msg_key <> original").groupBy("msg_key").agg(
        F.array_sort(F.collect_set("original")).alias("originals"))
    # Who quotes a text and who wrote it meet in the text, so copies need no links among each other.
    message, text = F.concat(F.lit("message "), "msg_key").alias("a"), F.concat(F.lit("text "), "text").alias("b")
    edges = pairs.union(texts.join(pairs.select("text").distinct(), "text", "left_semi").select("msg_key", "text")).select(message, text)
    groups = connected_components(edges).where("node like 'message %'").select(F.expr("substring(node, 9)").alias("msg_key"), "component")
    first = groups.groupBy("component").agg(F.min("msg_key").alias("conversation"))
    return messages.select("msg_key").join(originals, "msg_key", "left").join(groups.join(first, "component"), "msg_key", "left").select(
        "msg_key", F.coalesce("originals", F.array().cast("array<string>")).alias("originals"),
        F.coalesce("conversation", "msg_key").alias("conversation"))
