"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


# Schemas of the mail tables, so that reading one neither opens files to infer
# them nor depends on which files there are. Other tables bring their own.
SCHEMAS = {
    "mail_files": "path string, mailbox string, modification_time timestamp, length bigint, content binary",
    "mail_changes": "event_id bigint, path string, action string, changed_at timestamp, received_at timestamp, "
                    "length bigint, content binary",
    "settings_files": "file_name string, content string",
    "tagged_sentences": "sentence_id bigint, tokens array<string>, tags array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read a Parquet table, keeping only ``columns`` when given.

    Selecting right at the scan lets Spark prune the Parquet columns it reads
    (``ReadSchema`` in the plan), which matters for the wide binary columns of
    the mail tables.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    For CPU-heavy text work on inputs stored as a few large row groups. When the
    input already has enough partitions (any large table does) the plan is
    unchanged and nothing is shuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


# Tokens take many times the memory of their text, and sorting or counting them holds a task's tokens at once.
TEXT_PER_TASK = 8_000_000


def text_tasks(df: DataFrame, text: str) -> int:
    """Number of tasks that leaves each about ``TEXT_PER_TASK`` characters of column ``text``, and every core some."""
    size = df.agg(F.sum(F.length(text))).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-size // TEXT_PER_TASK))
