"""Analysis settings files: the archive root and the stop list.

A settings file is CSV text: row 1 starts with the archive root, and every
field of every later row is a stop word, kept exactly as written (no trimming,
case folding or Unicode normalisation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SETTINGS = "analysis.cfg"

# One CSV field after a comma: quoted (with "" for a quote) or bare. A comma is
# put before the line, so that its first field is found like the others.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def _unquote(field):
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def load_stop_words(settings: DataFrame) -> DataFrame:
    """``file_name, root, word``: one row per file and distinct stop word.

    A file without stop words gives one row with ``word`` null.
    """
    lines = settings.select("file_name", F.posexplode(F.split("content", "\r?\n")).alias("line_no", "line"))
    fields = lines.select("file_name", "line_no",
                          F.posexplode(F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD), 1)).alias("field_no", "field"))
    fields = fields.withColumn("value", _unquote(F.col("field")))
    roots = fields.where((F.col("line_no") == 0) & (F.col("field_no") == 0)) \
                  .select("file_name", F.col("value").alias("root"))
    words = fields.where((F.col("line_no") > 0) & (F.col("value") != "")) \
                  .select("file_name", F.col("value").alias("word")).distinct()
    return roots.join(words, "file_name", "left").select("file_name", "root", "word")


def stop_words(settings: DataFrame, file_name: str = DEFAULT_SETTINGS) -> DataFrame:
    """The stop words (column ``word``) of one settings file."""
    return (load_stop_words(settings.where(F.col("file_name") == file_name))
            .where(F.col("word").isNotNull()).select("word"))


def archive_root(settings: DataFrame, file_name: str = DEFAULT_SETTINGS) -> str | None:
    """The archive root named by one settings file (a single value read on the driver)."""
    row = (load_stop_words(settings.where(F.col("file_name") == file_name))
           .select("root").limit(1).collect())
    return row[0].root if row else None
