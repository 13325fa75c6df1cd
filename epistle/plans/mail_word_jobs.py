"""The word job over real mail: raw files through tagging, stop words and stems.

Bodies of good inbox messages (``ok`` and ``bad_date``) are tokenized in place
(one token array per message), tagged with the tagger trained on the
hand-tagged sentences, reduced to lower-case singular nouns without stop words
and counted per mailbox, month and word. Each report sums those counts, stems
the distinct words and sums again per stem.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistle.functions import calendar as cal
from epistle.functions.text import NOUN_TAGS, token_array
from epistle.operators import calendar as ops
from epistle.operators import messages as msg
from epistle.operators import tagging
from epistle.operators import text as tx
from epistle.operators.topics import topic_shares
from epistle.plans import mail_jobs as mj
from epistle.plans import tagging_jobs as tj
from epistle.plans import word_jobs as wj
from epistle.plans.shared import input_space, reuse
from epistle.sources.archive import scan_archives
from epistle.sources.settings import load_stop_words
from epistle.sources.sinks import save_and_reload
from epistle.sources.tables import spread, text_tasks


def _token_arrays(messages: DataFrame, *keep: str) -> DataFrame:
    return spread(messages).select("msg_key", *keep, token_array("body").alias("tokens"))


def mail_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every good inbox message, written partitioned by mailbox.

    Returns ``msg_key, pos, token`` from the written token table. Writing sorts
    each task's tokens by mailbox, so the number of tasks follows the amount of
    text; each gets neighbouring messages and writes to few mailboxes.
    """
    good = msg.good_messages(mj.parsed_messages(spark, data_dir)).select("msg_key", "mailbox", "body")
    dealt = good.repartitionByRange(text_tasks(good, "body"), "mailbox", "msg_key")
    toks = dealt.select("msg_key", "mailbox", F.posexplode(token_array("body")).alias("pos", "token"))
    toks = toks.select("msg_key", F.col("pos").cast("int").alias("pos"), "token", "mailbox")
    path = os.path.join(input_space(spark, data_dir), "mail_tokens")
    return save_and_reload(toks, path, partition_by=["mailbox"]).select("msg_key", "pos", "token")


def mail_nouns(messages: DataFrame, model: DataFrame, stop: DataFrame, *keep: str) -> DataFrame:
    """Lower-case NN words (stop words removed) of messages: ``msg_key, keep..., pos, word``."""
    ctx = tagging.token_contexts(_token_arrays(messages, *keep), ["msg_key", *keep])
    tagged = tagging.tag(ctx, model)
    nouns = tagged.where(F.col("tag").isin(NOUN_TAGS)).select("msg_key", *keep, "pos", F.col("w").alias("word"))
    return tx.remove_stop_words(nouns, stop)


def noun_counts_of(messages: DataFrame, model: DataFrame, stop: DataFrame) -> DataFrame:
    """Noun occurrences in good messages: ``mailbox, month, word, n``.

    ``month`` is null for messages without a valid date. Every word report
    sums these rows, so the mail is tagged once for all of them.
    """
    month = F.when(F.col("status") == msg.OK, cal.month_label(cal.wall_clock("sent_at")))
    good = msg.good_messages(messages).select("msg_key", "mailbox", "body", month.alias("month"))
    return ops.count_by(mail_nouns(good, model, stop, "mailbox", "month"), "mailbox", "month", "word")


def noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The noun counts of the archive, written once and reused within one application."""
    def build():
        counts = noun_counts_of(mj.parsed_messages(spark, data_dir), tj.trained_model(spark, data_dir),
                                wj.stop_list(spark, data_dir))
        return save_and_reload(counts, os.path.join(input_space(spark, data_dir), "noun_counts"))
    return reuse(spark, data_dir, ["mail_files", "settings_files", "tagged_sentences"], ("noun_counts",), build)


def stem_counts_of(nouns: DataFrame, *by: str) -> DataFrame:
    """Noun occurrences per Porter stem within each group of ``by``: ``by..., stem, n``."""
    words = nouns.groupBy(*by, "word").agg(F.sum("n").alias("n"))
    return tx.stem_vocabulary(words).groupBy(*by, "stem").agg(F.sum("n").alias("n"))


def _top_stems_within(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most frequent stems of each group: ``group, stem, n, rank``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a group with a large share of the mail sends at most ``k``
    rows per map task, not its whole vocabulary.
    """
    order = Window.partitionBy(group).orderBy(F.desc("n"), F.asc("stem"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "stem", "n", "rank")


def top_stems_of(nouns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent noun stems of good messages: ``stem, n, rank``."""
    return ops.top_k(stem_counts_of(tx.remove_symbols(nouns, "word")), ops.by_count_then_keys("stem"), k)


def stem_month_counts_of(nouns: DataFrame) -> DataFrame:
    """Noun occurrences per (Porter stem, month name) in ``ok`` messages: ``stem, month, n``.

    As in the date job, symbols are not removed here.
    """
    return stem_counts_of(nouns.where(F.col("month").isNotNull()), "month").select("stem", "month", "n")


def top_stem_months_of(nouns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (noun stem, month name) pairs of ``ok`` messages, overall."""
    return ops.top_k(stem_month_counts_of(nouns), ops.by_count_then_keys("stem", "month"), k)


def top_stems_per_month(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent noun stems of each month name in dated inbox mail; written as a report table."""
    top = _top_stems_within(stem_month_counts(spark, data_dir), "month", k)
    return mj.save_report(top, data_dir, "top_stems_per_month")


def stem_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun occurrences per (stem, month name) in dated inbox mail, years pooled."""
    return stem_month_counts_of(noun_counts(spark, data_dir))


def top_stems_per_mailbox(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """What each mailbox's mail is about: its ``k`` most frequent noun stems; written as a report table."""
    counts = stem_counts_of(tx.remove_symbols(noun_counts(spark, data_dir), "word"), "mailbox")
    return mj.save_report(_top_stems_within(counts, "mailbox", k), data_dir, "top_stems_per_mailbox")


def mail_top_stems(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent noun stems in good inbox mail; written as a report table."""
    return mj.save_report(top_stems_of(noun_counts(spark, data_dir), k), data_dir, "mail_top_stems")


def mail_top_stem_months(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (noun stem, month) pairs in ``ok`` inbox mail; written as a report table."""
    return mj.save_report(top_stem_months_of(noun_counts(spark, data_dir), k), data_dir, "mail_top_stem_months")


def approx_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-case tokens per month name in ``ok`` mail.

    One fixed-size sketch per (month, partition) is merged in the shuffle, so
    the cost does not grow with the vocabulary.
    """
    dated = msg.dated_messages(mj.parsed_messages(spark, data_dir))
    dated = dated.select("msg_key", "body", cal.month_label(cal.wall_clock("sent_at")).alias("month"))
    toks = _token_arrays(dated, "month").select("month", F.explode("tokens").alias("token"))
    return toks.groupBy("month").agg(
        F.approx_count_distinct(F.lower("token"), 0.01).cast("double").alias("distinct_words"))


def month_stem_counts_of(messages: DataFrame, stop: DataFrame) -> DataFrame:
    """Stems of all words but stop words in ``ok`` messages, by calendar month: ``month`` (its first day), ``stem, n``."""
    month = F.trunc(F.to_date(cal.wall_clock("sent_at")), "month")
    dated = msg.dated_messages(messages).select("msg_key", "body", month.alias("month"))
    words = _token_arrays(dated, "month").select("month", F.explode("tokens").alias("word"))
    counts = ops.count_by(tx.lowercase_terms(words, "word"), "month", "word").where(F.col("word").rlike(r"\p{L}"))
    return stem_counts_of(tx.remove_stop_words(counts, stop), "month")


def distinctive_stems_of(stems: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stems most typical of each month: ``month, stem, n, score, rank``.

    ``score`` is the log-likelihood ratio of a stem's occurrences in the month
    and in all other months, against an even spread. Only stems that are more
    frequent in the month than elsewhere take part; with a single month none is.
    ``stems`` is a written table of ``month_stem_counts_of``, as it is read three times.
    """
    total = stems.agg(F.sum("n")).scalar().cast("double")
    rows = (stems.join(stems.groupBy("stem").agg(F.sum("n").cast("double").alias("of_stem")), "stem")
            .join(stems.groupBy("month").agg(F.sum("n").cast("double").alias("of_month")), "month")
            .select("month", "stem", "n", "of_stem", "of_month", total.alias("total")))
    here, elsewhere = F.col("n").cast("double"), F.col("of_stem") - F.col("n")
    others = F.col("total") - F.col("of_month")
    expected_here = F.col("of_month") * F.col("of_stem") / F.col("total")
    expected_elsewhere = others * F.col("of_stem") / F.col("total")
    score = 2 * (here * F.ln(here / expected_here)
                 + F.when(elsewhere > 0, elsewhere * F.ln(elsewhere / expected_elsewhere)).otherwise(0.0))
    scored = rows.where(here * others > elsewhere * F.col("of_month")).select("month", "stem", "n", score.alias("score"))
    order = Window.partitionBy("month").orderBy(F.desc("score"), F.asc("stem"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def distinctive_stems_by_month(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """What was new in each month: its ``k`` most typical word stems; written as a report table."""
    stems = month_stem_counts_of(mj.parsed_messages(spark, data_dir), wj.stop_list(spark, data_dir))
    stems = save_and_reload(stems, os.path.join(input_space(spark, data_dir), "month_stem_counts"))
    return mj.save_report(distinctive_stems_of(stems, k), data_dir, "distinctive_stems_by_month")


def stop_word_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stop word of each settings file removes from the mail below that file's root.

    The archives of all settings files are read, parsed and tagged together.
    """
    space = input_space(spark, data_dir)
    lists = load_stop_words(mj.settings_table(spark, data_dir)).where(F.col("word").isNotNull())
    stops = lists.withColumn("root", F.rtrim("root", F.lit("/")))
    inbox = scan_archives(mj.archive_files(spark, data_dir, "path", "content"), stops.select("root").distinct())
    # The parser hands the key on as it is, so the root travels in it.
    keyed = spread(inbox).select(F.struct("root", "msg_key").alias("msg_key"), "mailbox", "folder", "content")
    messages = save_and_reload(msg.parse_messages(keyed), os.path.join(space, "messages_by_root"))
    good = msg.good_messages(messages).select("msg_key", "body", "msg_key.root")
    tagged = tagging.tag(tagging.token_contexts(_token_arrays(good, "root"), ["root"]), tj.trained_model(spark, data_dir))
    words = tagged.groupBy("root", F.col("w").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("tag").isin(NOUN_TAGS)).alias("nouns"))
    return tx.stop_word_effect(stops, words)


def mail_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How much each mailbox writes about each of ``k`` learned topics in each month name; written as a report table.

    Mail without a valid date counts under a null month.
    """
    stems = save_and_reload(stem_counts_of(tx.remove_symbols(noun_counts(spark, data_dir), "word"), "mailbox", "month"),
                            os.path.join(input_space(spark, data_dir), "mailbox_month_stems"))
    return mj.save_report(topic_shares(stems, "mailbox", "month", k=k), data_dir, "mail_topics")
