"""The mail archive as DataFrames.

An archive is ``<root>/<mailbox>/<folder path>/<file>``; only files under a
mailbox's ``inbox`` folder (at any depth) are mail to analyse. The archive
arrives either as a file listing table (``path, mailbox, content, ...``) or as
a directory tree, whose files are listed and read by Spark's tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.session import scratch_path
from epistle.sources.sinks import file_uri, list_dirs, save_and_reload

INBOX_COLUMNS = ["msg_key", "mailbox", "folder", "content"]
# Bytes of mail that one task reads, and that it holds before handing them on.
TASK_BYTES, READ_AT_ONCE = 128 << 20, 8 << 20


def _inbox_pattern(root: str) -> str:
    return "^" + re.escape(root.rstrip("/")) + r"/([^/]+)/(inbox(?:/[^/]+)*)/[^/]+$"


def scan_inbox(files: DataFrame, root: str = "mail") -> DataFrame:
    """Inbox files of an archive listing: ``msg_key, mailbox, folder, content``.

    A file is inbox mail when its path is ``<root>/<mailbox>/inbox/<rest>``,
    the third part exactly ``inbox`` (case-sensitive). ``msg_key`` is the path
    after ``<root>/``. The prefix test reaches the Parquet scan as a pushed
    ``StringStartsWith`` filter; the regular expression then keeps inbox paths.
    """
    prefix = root.rstrip("/") + "/"
    pat = _inbox_pattern(root)
    return (files.where(F.col("path").startswith(prefix))
                 .where(F.col("path").rlike(pat))
                 .select(F.substr("path", F.lit(len(prefix) + 1), F.length("path")).alias("msg_key"),
                         F.regexp_extract("path", pat, 1).alias("mailbox"),
                         F.regexp_extract("path", pat, 2).alias("folder"),
                         "content"))


def list_inboxes(spark: SparkSession, root_dir: str) -> DataFrame:
    """Every file below ``<root_dir>/<mailbox>/inbox``: ``mailbox, path, modification_time, length``.

    The driver lists the mailboxes only; tasks list what is in them. Unlike
    Spark's own listing this keeps empty files and names that start with ``.``
    or ``_``. ``path`` is relative to ``root_dir``. A missing folder, or one
    without mailboxes, gives no rows.
    """
    uri, names = file_uri(spark, root_dir), list_dirs(spark, root_dir, "")

    def listed(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(uri)
        for mailbox in (name for frame in rows for name in frame["mailbox"]):
            found = store.get_file_info(fs.FileSelector(f"{root}/{mailbox}/inbox", allow_not_found=True, recursive=True))
            files = [(mailbox, f.path[len(root) + 1:], f.mtime, f.size) for f in found if f.type == fs.FileType.File]
            yield pd.DataFrame(files, columns=["mailbox", "path", "modification_time", "length"])

    mailboxes = spark.createDataFrame([(os.path.basename(name),) for name in names], "mailbox string")
    tasks = max(1, min(len(names), 4 * spark.sparkContext.defaultParallelism))
    return save_and_reload(mailboxes.repartition(tasks).mapInPandas(
        listed, "mailbox string, path string, modification_time timestamp, length bigint"), scratch_path(spark, "mail-listing"))


def read_archive_dir(spark: SparkSession, root_dir: str, n_mailboxes: int | None = None) -> DataFrame:
    """Read an archive directory into the listing shape ``path, mailbox, modification_time, length, content``.

    Only inboxes are listed, and with ``n_mailboxes`` only the files of the
    first so many mailboxes in name order are opened (see
    :func:`select_mailboxes`). ``path`` starts with the root folder's own name.
    The store must be one that Arrow reads, such as a shared file system, HDFS
    or S3.
    """
    uri = file_uri(spark, root_dir)
    files = list_inboxes(spark, root_dir)
    if n_mailboxes is not None:
        files = select_mailboxes(files, n_mailboxes)

    def opened(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(uri)
        for frame in rows:
            for part in np.split(frame, np.flatnonzero(np.diff(frame["length"].cumsum() // READ_AT_ONCE)) + 1):
                yield part.assign(content=[store.open_input_stream(f"{root}/{path}").read() for path in part["path"]])

    size = files.agg(F.sum("length")).first()[0] or 0
    dealt = files.repartition(max(spark.sparkContext.defaultParallelism, size // TASK_BYTES))
    content = dealt.mapInPandas(opened, "mailbox string, path string, modification_time timestamp, length bigint, content binary")
    name = os.path.basename(root_dir.rstrip("/"))
    return content.select(F.concat(F.lit(name + "/"), "path").alias("path"), "mailbox", "modification_time", "length", "content")


def scan_archives(files: DataFrame, roots: DataFrame) -> DataFrame:
    """Inbox files of several archives in one read: ``root`` and the columns of :func:`scan_inbox`.

    ``roots`` holds distinct roots without a slash at the end. Every folder
    ``inbox`` on a path names one root that the file may belong to, so files are
    matched by an equality join. A file below two roots belongs to both.
    """
    parts = F.split("path", "/")
    above = F.transform(parts, lambda part, i: F.when((part == "inbox") & (i >= 2), F.array_join(F.slice(parts, 1, i - 1), "/")))
    found = files.select("path", "content", F.explode(F.array_compact(above)).alias("root")).join(roots, "root")
    key = F.substr("path", F.length("root") + 2, F.length("path"))
    pattern = _inbox_pattern("")[2:]
    return found.select("root", key.alias("msg_key"), "content").where(F.col("msg_key").rlike("^" + pattern)).select(
        "root", "msg_key", F.regexp_extract("msg_key", pattern, 1).alias("mailbox"),
        F.regexp_extract("msg_key", pattern, 2).alias("folder"), "content")


def select_mailboxes(inbox: DataFrame, k: int) -> DataFrame:
    """Inbox files of the first ``k`` mailboxes in binary name order.

    Only mailboxes that have inbox files take a slot. The chosen names are at
    most ``k`` rows, so they are broadcast for a semi join: the file table is
    never shuffled.
    """
    chosen = inbox.select("mailbox").distinct().orderBy("mailbox").limit(k)
    return inbox.join(F.broadcast(chosen), "mailbox", "left_semi").select(*inbox.columns)


def read_messages(inbox: DataFrame) -> DataFrame:
    """Each file's bytes as one text record: ``msg_key, mailbox, folder, raw, valid``.

    Valid UTF-8 becomes text with CRLF and lone CR turned into LF; anything
    else gives ``raw`` null and ``valid`` false.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return inbox.select("msg_key", "mailbox", "folder",
                        F.regexp_replace(text, "\r\n?", "\n").alias("raw")) \
                .withColumn("valid", F.col("raw").isNotNull())
