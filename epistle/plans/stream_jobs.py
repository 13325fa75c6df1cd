"""Streaming jobs run over the tables: each reads its table as a stream, runs
until all available data is processed, and returns the table it keeps current.

``work`` is the folder of a job's checkpoint and output. A job called again with
the same folder goes on where it stopped and reads only what arrived since.
Without it the job starts afresh below the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epistle.operators import messages as msg
from epistle.plans import mail_jobs as mj
from epistle.plans import word_jobs as wj
from epistle.session import scratch_path
from epistle.sources.sinks import is_dir, read_latest, save_and_reload
from epistle.streaming import jobs
from epistle.streaming.sources import table_stream


def _run(query) -> None:
    query.awaitTermination()


def weekday_hour_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running weekday-hour counts over the ``events`` stream."""
    work = work or scratch_path(spark, "stream-weekday-hour")
    out = os.path.join(work, "counts")
    _run(jobs.weekday_hour_counts(table_stream(spark, data_dir, "events"), os.path.join(work, "cp"), out))
    return read_latest(spark, out).select("weekday", "hour", "n")


def daily_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running per-day counts of ``ok`` inbox mail over the ``mail_files`` stream."""
    work = work or scratch_path(spark, "stream-daily")
    out = os.path.join(work, "counts")
    root = mj.configured_root(spark, data_dir) or ""
    _run(jobs.daily_counts(table_stream(spark, data_dir, "mail_files"), root, os.path.join(work, "cp"), out))
    return read_latest(spark, out).select("day", "n")


def resumable_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ingest ``mail_files`` as a stream into the messages table, and undecodable mail into the quarantine table."""
    work = work or scratch_path(spark, "stream-ingest")
    root = mj.configured_root(spark, data_dir) or ""
    _run(jobs.ingest(table_stream(spark, data_dir, "mail_files"), root, os.path.join(work, "cp"), work))
    if is_dir(spark, os.path.join(work, "messages")):
        _run(jobs.quarantine(spark, os.path.join(work, "cp-quarantine"), work))
    return jobs.read_ingested(spark, work)


def running_top_stems(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running top 20 noun stems over the ``tagged_sentences`` stream."""
    work = work or scratch_path(spark, "stream-top-stems")
    out = os.path.join(work, "top")
    stream = table_stream(spark, data_dir, "tagged_sentences").select("sentence_id", "tokens", "tags")
    _run(jobs.top_stems(stream, wj.stop_list(spark, data_dir), os.path.join(work, "cp"), out))
    return read_latest(spark, out).select("stem", "n", "rank")


def streamed_changes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ingest the archive, then merge the ``mail_changes`` stream into it."""
    work = work or scratch_path(spark, "stream-changes")
    base = mj.ingest(spark, data_dir, out_dir=work)
    root = mj.configured_root(spark, data_dir) or ""
    _run(jobs.apply_changes(table_stream(spark, data_dir, "mail_changes"), root, os.path.join(work, "cp"), work))
    merged = jobs.merged_view(base, work)
    return save_and_reload(merged, os.path.join(work, "messages_merged")).select(*msg.MESSAGE_COLUMNS)
