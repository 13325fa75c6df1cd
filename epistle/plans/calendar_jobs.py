"""Calendar keys and reports over generic timestamp tables.

``orders.o_orderdate`` carries dates and months, ``events.ts`` carries hours
and weekdays; both are wall-clock timestamps, used without zone conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.functions import calendar as cal
from epistle.operators import calendar as ops
from epistle.sources.tables import read_table


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "orders", "o_orderkey", "o_orderdate")


def _events(spark, data_dir):
    return read_table(spark, data_dir, "events", "event_id", "ts")


def order_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's date as a ``dd/MM/yyyy`` day key."""
    return _orders(spark, data_dir).select("o_orderkey", cal.day_key("o_orderdate").alias("day_key"))


def event_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's hour as a two-digit string."""
    return _events(spark, data_dir).select("event_id", cal.hour_key("ts").alias("hour"))


def event_weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's weekday as an index (Monday 0) and a label."""
    return _events(spark, data_dir).select(
        "event_id", cal.weekday_index("ts").alias("weekday_index"),
        cal.weekday_label("ts").alias("weekday"))


def order_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's month label, year discarded."""
    return _orders(spark, data_dir).select("o_orderkey", cal.month_label("o_orderdate").alias("month"))


def order_day_keys_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day keys turned back into dates (parsing undoes formatting)."""
    return order_day_keys(spark, data_dir).select(
        "o_orderkey", "day_key", cal.parse_day_key("day_key").alias("day"))


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar date."""
    o = _orders(spark, data_dir).where(F.col("o_orderdate").isNotNull())
    return ops.count_by(o.select(F.to_date("o_orderdate").alias("day")), "day")


def _event_keys(spark, data_dir):
    return ops.calendar_keys(_events(spark, data_dir), "ts")


def _order_keys(spark, data_dir):
    return ops.calendar_keys(_orders(spark, data_dir), "o_orderdate")


def events_per_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (weekday, hour)."""
    return ops.count_by(_event_keys(spark, data_dir), "weekday", "hour")


def events_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per weekday."""
    return ops.count_by(_event_keys(spark, data_dir), "weekday")


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month label, all years pooled."""
    return ops.count_by(_order_keys(spark, data_dir), "month")


def orders_per_weekday_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (weekday, month label), years pooled."""
    return ops.count_by(_order_keys(spark, data_dir), "weekday", "month")


def orders_daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day, newest date first, with the day key and rank."""
    return ops.daily_timeline(orders_per_day(spark, data_dir))


def events_top_weekday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest weekday-hour slots of the events."""
    return ops.top_k(events_per_weekday_hour(spark, data_dir),
                     ops.by_count_then_keys("weekday", "hour"), 20)


def events_ranked_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All weekday counts of the events, busiest first."""
    return ops.rank_all(events_per_weekday(spark, data_dir), ops.by_count_then_keys("weekday"))


def orders_ranked_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """All month counts of the orders, busiest first."""
    return ops.rank_all(orders_per_month(spark, data_dir), ops.by_count_then_keys("month"))


def orders_top_weekday_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest weekday-month pairs of the orders."""
    return ops.top_k(orders_per_weekday_month(spark, data_dir),
                     ops.by_count_then_keys("weekday", "month"), 20)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over views named after the tables.

_WEEKDAYS_SQL = "['Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi','Dimanche']"
_MONTHS_SQL = ("['Janvier','Février','Mars','Avril','Mai','Juin','Juillet','Aout',"
               "'Septembre','Octobre','Novembre','Décembre']")

ORDER_DAY_KEYS_SQL = "SELECT o_orderkey, strftime(o_orderdate, '%d/%m/%Y') AS day_key FROM orders"
EVENT_HOUR_KEYS_SQL = "SELECT event_id, strftime(ts, '%H') AS hour FROM events"
EVENT_WEEKDAY_LABELS_SQL = f"""
SELECT event_id, CAST(isodow(ts) - 1 AS INTEGER) AS weekday_index,
       {_WEEKDAYS_SQL}[isodow(ts)] AS weekday
FROM events"""
ORDER_MONTH_LABELS_SQL = f"SELECT o_orderkey, {_MONTHS_SQL}[month(o_orderdate)] AS month FROM orders"
ORDER_DAY_KEYS_PARSED_SQL = """
SELECT o_orderkey, strftime(o_orderdate, '%d/%m/%Y') AS day_key, CAST(o_orderdate AS DATE) AS day
FROM orders"""
ORDERS_PER_DAY_SQL = """
SELECT CAST(o_orderdate AS DATE) AS day, CAST(count(*) AS BIGINT) AS n
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1"""
EVENTS_PER_WEEKDAY_HOUR_SQL = f"""
SELECT {_WEEKDAYS_SQL}[isodow(ts)] AS weekday, strftime(ts, '%H') AS hour, CAST(count(*) AS BIGINT) AS n
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2"""
EVENTS_PER_WEEKDAY_SQL = f"""
SELECT {_WEEKDAYS_SQL}[isodow(ts)] AS weekday, CAST(count(*) AS BIGINT) AS n
FROM events WHERE ts IS NOT NULL GROUP BY 1"""
ORDERS_PER_MONTH_SQL = f"""
SELECT {_MONTHS_SQL}[month(o_orderdate)] AS month, CAST(count(*) AS BIGINT) AS n
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1"""
ORDERS_PER_WEEKDAY_MONTH_SQL = f"""
SELECT {_WEEKDAYS_SQL}[isodow(o_orderdate)] AS weekday, {_MONTHS_SQL}[month(o_orderdate)] AS month,
       CAST(count(*) AS BIGINT) AS n
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2"""
ORDERS_DAILY_TIMELINE_SQL = f"""
SELECT day, strftime(day, '%d/%m/%Y') AS day_key, n,
       CAST(row_number() OVER (ORDER BY day DESC) AS INTEGER) AS rank
FROM ({ORDERS_PER_DAY_SQL})"""
EVENTS_TOP_WEEKDAY_HOURS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY n DESC, weekday, hour) AS INTEGER) AS rank
  FROM ({EVENTS_PER_WEEKDAY_HOUR_SQL})) WHERE rank <= 20"""
EVENTS_RANKED_WEEKDAYS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, weekday) AS INTEGER) AS rank
FROM ({EVENTS_PER_WEEKDAY_SQL})"""
ORDERS_RANKED_MONTHS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, month) AS INTEGER) AS rank
FROM ({ORDERS_PER_MONTH_SQL})"""
ORDERS_TOP_WEEKDAY_MONTHS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY n DESC, weekday, month) AS INTEGER) AS rank
  FROM ({ORDERS_PER_WEEKDAY_MONTH_SQL})) WHERE rank <= 20"""
