"""Saving every report of the word and date jobs, and checking the saved copies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.plans import mail_jobs as mj
from epistle.plans import mail_word_jobs as mw
from epistle.plans.shared import input_space
from epistle.sources.sinks import read_back, save_and_reload, write_table

REPORT_NAMES = ["mail_daily_timeline", "mail_ranked_weekdays", "mail_ranked_months",
                "mail_top_weekday_hours", "mail_top_weekday_months", "mail_top_stems", "mail_top_stem_months"]


def reports_of(messages: DataFrame, nouns: DataFrame) -> dict[str, DataFrame]:
    """Every report of the word and date jobs over one messages table and its noun counts."""
    return {
        "mail_daily_timeline": mj.daily_timeline_of(messages),
        "mail_ranked_weekdays": mj.ranked_weekdays_of(messages),
        "mail_ranked_months": mj.ranked_months_of(messages),
        "mail_top_weekday_hours": mj.top_weekday_hours_of(messages),
        "mail_top_weekday_months": mj.top_weekday_months_of(messages),
        "mail_top_stems": mw.top_stems_of(nouns),
        "mail_top_stem_months": mw.top_stem_months_of(nouns),
    }


def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_reports(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                  out_dir: str | None = None) -> DataFrame:
    """Write each report to ``<out>/<report>`` in ``fmt`` and verify it by reading it back.

    The archive is parsed and tagged once for all reports. A later
    run replaces the earlier copy. Each report read back must hold the
    same rows as the query (compared with ``exceptAll`` both ways; for CSV,
    which keeps no types, on the text form). Returns ``report, rows``.
    """
    out = out_dir or os.path.join(input_space(spark, data_dir), f"saved_reports_{fmt}")
    reports = reports_of(mj.parsed_messages(spark, data_dir), mw.noun_counts(spark, data_dir))
    results = []
    for name, query in reports.items():
        # Computed once into a Parquet copy; the saved report and the check
        # both start from it.
        df = save_and_reload(query, os.path.join(out, "_computed", name))
        path = os.path.join(out, name)
        version = write_table(df, path, fmt)
        back = read_back(spark, version, df.schema, fmt)
        a, b = (_as_text(df), _as_text(back)) if fmt == "csv" else (df, back)
        if back.columns != df.columns or a.exceptAll(b).count() or b.exceptAll(a).count():
            raise AssertionError(f"report {name} read back from {path} differs from its query")
        results.append((name, back.count()))
    return spark.createDataFrame(results, "report string, rows bigint")
