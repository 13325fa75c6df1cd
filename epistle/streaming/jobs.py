"""Streaming jobs: continuous ingest, running counts, running top stems, change merge.

Running results are written as a new version after every batch (see
``epistle.sources.sinks``). Tables that only grow are written by Spark's file
sink, whose log names the files of each finished batch, so a batch repeated
after a restart counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epistle.functions import calendar as cal
from epistle.operators import calendar as ops
from epistle.operators import changes as ch
from epistle.operators import messages as msg
from epistle.operators import text as tx
from epistle.sources.archive import scan_inbox
from epistle.sources.sinks import is_dir, write_table
from epistle.streaming.sources import file_stream


def _triggered(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn, **trigger) -> StreamingQuery:
    return _triggered(df.writeStream.outputMode(mode).foreachBatch(batch_fn), checkpoint, **trigger)


def _append(df: DataFrame, checkpoint: str, path: str, *partition_by: str, **trigger) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").partitionBy(*partition_by).option("path", path)
    return _triggered(writer, checkpoint, **trigger)


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by :func:`_append`; empty before its first batch."""
    return spark.read.schema(schema).parquet(path) if is_dir(spark, path) else spark.createDataFrame([], schema)


def _new_version(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, path)
    return write


# --- running counts ---------------------------------------------------------

def weekday_hour_counts(events: DataFrame, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    """Keep ``weekday, hour, n`` of a stream of ``ts`` rows current in table ``out``.

    The 168 possible groups live in the checkpointed state store; each batch
    writes the small result table in full, as a new version.
    """
    keys = ops.calendar_keys(events.select("ts"), "ts")
    counts = keys.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, checkpoint, "complete", _new_version(out), **trigger)


def daily_counts(files: DataFrame, root: str, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    """Keep per-UTC-day counts of ``ok`` inbox mail current while files arrive.

    No watermark: a file written months after it was sent still updates its own
    day. The state holds one row per (status, day), bounded by the calendar.
    """
    parsed = msg.parse_messages(scan_inbox(files.select("path", "content"), root))
    day = F.to_date(cal.wall_clock("sent_at")).alias("day")
    counts = parsed.select("status", day).groupBy("status", "day").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.where(F.col("status") == msg.OK).select("day", "n"), out)
    return _start(counts, checkpoint, "complete", write, **trigger)


def top_stems(sentences: DataFrame, stop: DataFrame, checkpoint: str, out: str, k: int = 20,
              **trigger) -> StreamingQuery:
    """Keep the ``k`` most frequent noun stems of arriving tagged sentences in table ``out``.

    Per-word counts are the checkpointed state (they only grow); after each
    batch the vocabulary is stemmed, summed per stem and the top ``k`` rewritten.
    """
    words = tx.remove_stop_words(tx.lowercase_terms(tx.keep_nouns(sentences)), stop)
    words = tx.remove_symbols(words, "word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        stems = tx.stem_vocabulary(batch).groupBy("stem").agg(F.sum("n").alias("n"))
        write_table(ops.top_k(stems, ops.by_count_then_keys("stem"), k), out)
    return _start(counts, checkpoint, "complete", write, **trigger)


# --- continuous ingest --------------------------------------------------------

INGESTED = ("msg_key string, folder string, sent_at timestamp, body string, status string, reason string, "
            "mailbox string")
REJECTED = "msg_key string, mailbox string, reason string"


def ingest(files: DataFrame, root: str, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    """Append every arriving inbox file, parsed, to ``<out>/messages`` exactly once, partitioned by mailbox."""
    parsed = msg.parse_messages(scan_inbox(files.select("path", "content"), root))
    return _append(parsed, checkpoint, os.path.join(out, "messages"), "mailbox", **trigger)


def quarantine(spark: SparkSession, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    """Append every undecodable message of :func:`ingest`, with its reason, to ``<out>/quarantine`` exactly once.

    The stream reads the files that the ingest has finished, so nothing is
    parsed again. ``<out>/messages`` must exist, that is, hold a first batch.
    """
    messages = file_stream(spark, os.path.join(out, "messages"), INGESTED)
    return _append(msg.rejected_messages(messages), checkpoint, os.path.join(out, "quarantine"), **trigger)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The messages table written by :func:`ingest`; empty before its first batch."""
    return _appended(spark, os.path.join(out, "messages"), INGESTED).select(*msg.MESSAGE_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The table written by :func:`quarantine`; empty before its first batch."""
    return _appended(spark, os.path.join(out, "quarantine"), REJECTED)


# --- continuous change merge (merge on read) -----------------------------------

CHANGED = ("msg_key string, event_id bigint, action string, mailbox string, folder string, sent_at timestamp, "
           "body string, status string")


def apply_changes(changes: DataFrame, root: str, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    """Append every file change event, its content parsed, to ``<out>/changes`` exactly once.

    The stream keeps no state. :func:`merged_view` takes the latest event of
    each message, so redelivered and late, superseded events change nothing.
    """
    event = F.struct("event_id", "action", "content").alias("content")
    inbox = scan_inbox(changes.select("path", event), root)
    # The parser hands the key on as it is, so the event's number and action travel in it.
    keyed = inbox.select(F.struct("msg_key", "content.event_id", "content.action").alias("msg_key"), "mailbox", "folder",
                         "content.content")
    parsed = msg.parse_messages(keyed).select("msg_key.*", *msg.MESSAGE_COLUMNS[1:])
    return _append(parsed, checkpoint, os.path.join(out, "changes"), **trigger)


def merged_view(base: DataFrame, out: str) -> DataFrame:
    """The base messages table with the events of :func:`apply_changes` applied."""
    path = os.path.join(out, "changes")
    if not is_dir(base.sparkSession, path):
        return base.select(*msg.MESSAGE_COLUMNS)
    latest = ch.newest(_appended(base.sparkSession, path, CHANGED).select("*", ch.place()), "msg_key")
    return ch.apply_changes(base, latest, latest.where(F.col("action") != "deleted"))
