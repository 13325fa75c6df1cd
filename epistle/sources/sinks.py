"""Writing result tables as immutable versions, and reading them back.

Nothing is ever overwritten or deleted: each write goes to a new folder
``<path>/version-<time>-<id>`` and readers take the newest complete one
(a folder holding Spark's ``_SUCCESS`` marker). A later run therefore
replaces an earlier copy for every reader while the earlier files stay where
they are; how long old versions are kept is up to the deployment.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from epistle.session import shared_dir

FORMATS = ("parquet", "csv", "json")
VERSION_PREFIX = "version-"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.epistle.output.dir`` if set,
    else a folder below the cluster's shared checkpoint folder."""
    return spark.conf.get("spark.epistle.output.dir", None) or os.path.join(shared_dir(spark), "epistle-tables")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark names the files it reads."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.makeQualified(jpath).toString()


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI that tasks can open with Arrow's file systems."""
    fs, jpath = _hadoop_fs(spark, path)
    return re.sub("^file:/+", "file:///", fs.makeQualified(jpath).toUri().toString())


def stamp(spark: SparkSession, path: str) -> tuple:
    """What changes when the files at ``path`` do: number, bytes and the latest modification at the top."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return (path,)
    summary = fs.getContentSummary(jpath)
    times = [s.getModificationTime() for s in fs.listStatus(jpath)]
    return path, summary.getFileCount(), summary.getLength(), max([fs.getFileStatus(jpath).getModificationTime(), *times])


def list_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` whose names start with ``prefix``, sorted by name."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(os.path.join(path, n) for n in names if n.startswith(prefix))


def _complete(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(jpath)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version folder of table ``path``, or None."""
    for version in reversed(list_dirs(spark, path, VERSION_PREFIX)):
        if _complete(spark, version):
            return version
    return None


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``path``; returns the version folder."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    version = os.path.join(path, f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    getattr(writer, fmt)(version)
    return version


def read_back(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one written folder with the schema it was written with, columns in order."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true")
    # Also for Parquet: an empty table has no file to infer from, and a partition value like 007 is a string.
    df = getattr(reader.schema(schema), fmt)(path)
    return df.select(*schema.fieldNames())


def read_latest(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of table ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of table {path}")
    if schema is None:
        return getattr(spark.read, fmt)(version)
    return read_back(spark, version, schema, fmt)


def save_and_reload(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``path`` and return that copy. Also cuts the lineage."""
    schema = df.schema
    version = write_table(df, path, fmt, partition_by)
    return read_back(df.sparkSession, version, schema, fmt)
