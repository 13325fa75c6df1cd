"""Reading the analysis settings files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epistle.sources import settings
from epistle.sources.tables import read_table


def stop_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every settings file's archive root and distinct stop words: ``file_name, root, word``."""
    return settings.load_stop_words(read_table(spark, data_dir, "settings_files", "file_name", "content"))
