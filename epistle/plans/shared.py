"""Reusing materialised intermediate tables within one Spark application.

The parsed messages table and the trained tagger are written once and read by
every report of the same application, instead of being rebuilt per report.
The reuse key holds the application id, the input folder, the job settings
and the size and modification time of the input files, so changed inputs or a
new application always rebuild.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epistle.sources.sinks import full_path, output_root, stamp
from epistle.sources.tables import table_path

_TABLES: dict[tuple, DataFrame] = {}


def reuse(spark: SparkSession, data_dir: str, tables: list[str], settings: tuple,
          build: Callable[[], DataFrame]) -> DataFrame:
    """Return the table ``build`` made earlier in this application for the same inputs."""
    key = (spark.sparkContext.applicationId, full_path(spark, data_dir), settings,
           tuple(stamp(spark, table_path(data_dir, t)) for t in tables))
    if key not in _TABLES:
        _TABLES[key] = build()
    return _TABLES[key]


def input_space(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Output folder of the tables derived from one input folder.

    Tables that are reused (messages, tagger) live in a folder named after
    the input, so working on a second archive in the same application never
    overwrites files a first one still reads.
    """
    digest = hashlib.sha1(full_path(spark, data_dir).encode()).hexdigest()[:12]
    return os.path.join(out_dir or output_root(spark), f"input-{digest}")
