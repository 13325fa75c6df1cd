"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. The session time zone is pinned to UTC so that
# instants print and group the same on every machine; the calendar functions
# themselves never depend on it (see epistle.functions.calendar).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "epistle",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage intermediate tables
    write below this folder, which every executor can reach. It must be set by
    the deployment; a machine-local temporary folder would be lost together
    with the executor that wrote it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by all
        # of its executor threads.
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="epistle-checkpoints-"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` where none is set.

    Only for local runs such as tests; clusters name their own shared folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value
