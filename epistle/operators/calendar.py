"""Counting and ranking operators of the date reports.

Every count is a hash aggregate with a map-side partial step, so a shuffle
moves at most one row per key and partition. Rankings sort small results:
top-k reports use ``orderBy(...).limit(k)`` (planned as a bounded
TakeOrderedAndProject, never a full sort), and full rankings are only applied
to results whose size is bounded by the calendar (at most 7, 12, 168 or one
row per day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistle.functions import calendar as cal


def calendar_keys(df: DataFrame, ts: str, tz: str | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` to the calendar keys of timestamp column ``ts``.

    Rows with a null ``ts`` are dropped. Output columns: ``keep`` columns,
    ``day`` (date), ``day_key``, ``weekday``, ``hour``, ``month``.
    """
    clock = cal.as_wall_clock(ts, df.schema[ts].dataType, tz)
    return (df.where(F.col(ts).isNotNull())
              .select(*keep, clock.alias("_clock"))
              .select(*keep,
                      F.to_date("_clock").alias("day"),
                      cal.day_key("_clock").alias("day_key"),
                      cal.weekday_label("_clock").alias("weekday"),
                      cal.hour_key("_clock").alias("hour"),
                      cal.month_label("_clock").alias("month")))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per group of ``keys``: ``keys..., n``. Empty groups give no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def rank_all(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` (1, 2, ...) in ``order``; for small, bounded results only."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))


def top_k(df: DataFrame, order: list[Column], k: int = 20) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k; ties settle by ``order``."""
    return rank_all(df.orderBy(*order).limit(k), order)


def by_count_then_keys(*keys: str) -> list[Column]:
    """Busiest first, then keys ascending in binary order (the report tie-break)."""
    return [F.desc("n")] + [F.asc(k) for k in keys]


def daily_timeline(counts: DataFrame) -> DataFrame:
    """Daily counts, newest date first: ``day, day_key, n, rank``."""
    out = counts.select("day", cal.day_key("day").alias("day_key"), "n")
    return rank_all(out, [F.desc("day")])


# The five groupings of the date job, each as (name, key_1, key_2).
CALENDAR_GROUPINGS = [
    ("day", "day_key", None),
    ("weekday_hour", "weekday", "hour"),
    ("weekday", "weekday", None),
    ("month", "month", None),
    ("weekday_month", "weekday", "month"),
]


def calendar_counts_all(keys: DataFrame, by: str | None = None) -> DataFrame:
    """All five calendar counts in one pass over a table of calendar keys.

    One grouping-sets aggregate (Expand + partial/final HashAggregate): the
    input is read once and shuffled once, instead of five times.
    Output: ``grouping, key_1, key_2, n``. With ``by``, that column comes
    first: the counts over all rows have it null, and the same counts within
    each of its values follow.
    """
    cols = ["day_key", "weekday", "hour", "month"]
    first = [by] if by else []
    sets = [[k for k in (k1, k2) if k] for _, k1, k2 in CALENDAR_GROUPINGS]
    agg = (keys.select(*first, *cols)
           .groupingSets(sets + [[*first, *s] for s in sets if by], *first, *cols)
           .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
           .withColumn("_gid", F.col("_gid").bitwiseAND((1 << len(cols)) - 1)))

    def gid(present: list[str]) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in present)

    name = F.lit(None).cast("string")
    key_1 = F.lit(None).cast("string")
    key_2 = F.lit(None).cast("string")
    for g_name, k1, k2 in CALENDAR_GROUPINGS:
        hit = F.col("_gid") == gid([k for k in (k1, k2) if k])
        name = F.when(hit, F.lit(g_name)).otherwise(name)
        key_1 = F.when(hit, F.col(k1)).otherwise(key_1)
        key_2 = F.when(hit, F.col(k2) if k2 else F.lit(None).cast("string")).otherwise(key_2)
    return agg.select(*first, name.alias("grouping"), key_1.alias("key_1"), key_2.alias("key_2"),
                      F.col("n"))
