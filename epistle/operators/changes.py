"""Merging a file change feed into the messages table.

The feed holds ``created``, ``modified`` and ``deleted`` events per file path,
delivered at least once and out of order. Only the event with the largest
``event_id`` of a path matters, so the merge is: latest event per path (found
from keys alone, before any content is read), then the messages table without
the changed keys (anti join) plus the parsed new contents (union). Redelivered
events collapse in the aggregation, and replaying the feed gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.operators import messages as msg
from epistle.operators.text import broadcast_if_small
from epistle.sources.archive import scan_inbox

def place() -> Column:
    """Where a row lies in the Parquet files of its table: tells apart events that were delivered twice."""
    return F.struct("_metadata.file_path", "_metadata.row_index").alias("place")


def newest(events: DataFrame, key: str) -> DataFrame:
    """The row with the largest ``event_id`` of each ``key``, one of its copies if there are several.

    ``events`` has the column ``place`` (see :func:`place`). The aggregation
    holds only keys and places; a join then fetches the rows themselves.
    """
    last = events.groupBy(key).agg(F.max(F.struct("event_id", "place")).alias("last")).select("last.place")
    return events.join(last, "place", "left_semi").drop("place")


def latest_events(changes: DataFrame, root: str) -> DataFrame:
    """Latest event of each inbox path: ``msg_key, mailbox, folder, event_id, action, content``."""
    event = F.struct("event_id", "action", "content", "place").alias("content")
    inbox = scan_inbox(changes.select("path", event), root)
    return newest(inbox.select("msg_key", "mailbox", "folder", "content.*"), "msg_key").select(
        "msg_key", "mailbox", "folder", "event_id", "action", "content")


def parsed_upserts(latest: DataFrame) -> DataFrame:
    """Parse the contents of the latest non-delete events exactly like archive files."""
    files = latest.where(F.col("action") != "deleted").select("msg_key", "mailbox", "folder", "content")
    return msg.parse_messages(files).select(*msg.MESSAGE_COLUMNS)


def apply_changes(messages: DataFrame, latest: DataFrame, upserts: DataFrame) -> DataFrame:
    """``messages`` with every changed key removed and the new rows added."""
    keep = messages.join(broadcast_if_small(latest.select("msg_key")), "msg_key", "left_anti")
    return keep.select(*msg.MESSAGE_COLUMNS).unionByName(upserts.select(*msg.MESSAGE_COLUMNS))


def adjusted_counts(counts: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``counts`` without what ``removed`` counted and with what ``added`` counts; groups that fall to 0 go.

    All three have the same key columns and ``n``.
    """
    keys = [c for c in counts.columns if c != "n"]
    signed = counts.unionByName(added).unionByName(removed.withColumn("n", -F.col("n")))
    return signed.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")
