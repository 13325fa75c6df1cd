"""Keeping the messages table and the calendar reports in step with the change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epistle.operators import calendar as ops
from epistle.operators import changes as ch
from epistle.plans import mail_jobs as mj
from epistle.plans.shared import input_space, reuse
from epistle.sources.sinks import save_and_reload
from epistle.sources.tables import read_table


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change events with the place of each in its file."""
    return read_table(spark, data_dir, "mail_changes", "event_id", "path", "action", "content", ch.place())


def changed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(latest event of each changed file, new content of those that still exist), both written."""
    out = input_space(spark, data_dir, out_dir)
    root = mj.configured_root(spark, data_dir) or ""
    latest = save_and_reload(ch.latest_events(change_feed(spark, data_dir), root),
                             os.path.join(out, "latest_changes"))
    return latest, save_and_reload(ch.parsed_upserts(latest), os.path.join(out, "changed_messages"))


def merged_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the archive, merge the change feed, and write the merged messages table."""
    base = mj.ingest(spark, data_dir, out_dir=out_dir)
    latest, upserts = changed_messages(spark, data_dir, out_dir)
    merged = ch.apply_changes(base, latest, upserts)
    return save_and_reload(merged.hint("rebalance", "mailbox"),
                           os.path.join(input_space(spark, data_dir, out_dir), "messages_merged"),
                           partition_by=["mailbox"]).select(*base.columns)


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five calendar counts of the archive as it was ingested, written once within one application."""
    def build():
        return save_and_reload(mj.mail_calendar_counts(spark, data_dir),
                               os.path.join(input_space(spark, data_dir), "reports", "calendar_counts_ingested"))
    return reuse(spark, data_dir, ["mail_files", "settings_files"], ("calendar_counts",), build)


def refreshed_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five calendar counts after the change feed; rewrites the report table.

    The counts of the ingested archive are adjusted: what changed and deleted
    messages counted before is taken away, and what new contents count is added.
    Of messages that did not change only the key is compared; none is counted again.
    """
    latest, upserts = changed_messages(spark, data_dir)
    before = mj.parsed_messages(spark, data_dir).select("msg_key", "mailbox", "status", "sent_at").join(
        latest.select("msg_key", "mailbox"), ["msg_key", "mailbox"], "left_semi")
    removed, added = (ops.calendar_counts_all(mj.dated_keys(rows)) for rows in (before, upserts))
    return save_and_reload(ch.adjusted_counts(calendar_counts(spark, data_dir), removed, added),
                           os.path.join(input_space(spark, data_dir), "reports", "calendar_counts"))
