"""Reading tables as streams of arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epistle.sources.sinks import is_dir
from epistle.sources.tables import read_table, table_path


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                name_glob: str | None = None) -> DataFrame:
    """Parquet files arriving in folder ``path`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream: a folder of files, or a single file."""
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    if is_dir(spark, path):
        return file_stream(spark, path, schema, max_files_per_trigger)
    return file_stream(spark, data_dir, schema, max_files_per_trigger, name_glob=os.path.basename(path))
