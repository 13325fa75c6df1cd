"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.session import shared_dir

# Words are runs of characters other than space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``, wherever Spark can read it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from that copy.

    Later steps neither repeat the work before this point nor depend on the
    executors that did it.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def filled(text: Column) -> Column:
    """``text`` with null read as the empty string."""
    return F.coalesce(text, F.lit(""))


_shipped: set[str] = set()


def ship_package() -> None:
    """Send this package to the executors, once for each application.

    Spark serves the archive from the driver and every executor, also one
    that joins later, fetches its own copy, so nothing has to be installed.
    """
    context = SparkSession.getActiveSession().sparkContext
    if context.applicationId in _shipped:
        return
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="epistle-package-"), "epistle.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(top)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def arrow_udf(returns: str):
    """``pyspark.sql.functions.arrow_udf`` for functions that use this package on the executors."""
    ship_package()
    return F.arrow_udf(returns)
