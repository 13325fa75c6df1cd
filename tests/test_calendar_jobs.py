import pytest

from epistle.plans import calendar_jobs as cj
from tests.conftest import assert_same

CASES = [
    (cj.order_day_keys, cj.ORDER_DAY_KEYS_SQL),
    (cj.event_hour_keys, cj.EVENT_HOUR_KEYS_SQL),
    (cj.event_weekday_labels, cj.EVENT_WEEKDAY_LABELS_SQL),
    (cj.order_month_labels, cj.ORDER_MONTH_LABELS_SQL),
    (cj.order_day_keys_parsed, cj.ORDER_DAY_KEYS_PARSED_SQL),
    (cj.orders_per_day, cj.ORDERS_PER_DAY_SQL),
    (cj.events_per_weekday_hour, cj.EVENTS_PER_WEEKDAY_HOUR_SQL),
    (cj.events_per_weekday, cj.EVENTS_PER_WEEKDAY_SQL),
    (cj.orders_per_month, cj.ORDERS_PER_MONTH_SQL),
    (cj.orders_per_weekday_month, cj.ORDERS_PER_WEEKDAY_MONTH_SQL),
    (cj.orders_daily_timeline, cj.ORDERS_DAILY_TIMELINE_SQL),
    (cj.events_top_weekday_hours, cj.EVENTS_TOP_WEEKDAY_HOURS_SQL),
    (cj.events_ranked_weekdays, cj.EVENTS_RANKED_WEEKDAYS_SQL),
    (cj.orders_ranked_months, cj.ORDERS_RANKED_MONTHS_SQL),
    (cj.orders_top_weekday_months, cj.ORDERS_TOP_WEEKDAY_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES[5:], ids=[c[0].__name__ for c in CASES[5:]])
def test_matches_sql_mid_scale(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


def test_weekday_month_sums_to_month(spark, sf_mid):
    wm = cj.orders_per_weekday_month(spark, sf_mid).groupBy("month").sum("n").collect()
    m = dict(cj.orders_per_month(spark, sf_mid).select("month", "n").collect())
    assert {r[0]: r[1] for r in wm} == m


def test_day_key_round_trip_and_order(spark):
    from pyspark.sql import functions as F
    from epistle.functions import calendar as cal
    df = spark.createDataFrame([("02/01/2002",), ("31/12/2001",), (None,)], "k string")
    rows = df.select(cal.parse_day_key("k").alias("d")).orderBy(F.desc_nulls_last("d")).collect()
    assert str(rows[0].d) == "2002-01-02" and str(rows[1].d) == "2001-12-31" and rows[2].d is None


@pytest.mark.parametrize("which", ["odd_dir", "sf_mid"])
def test_mail_steps_match_sql(spark, request, which):
    from epistle.plans import mail_jobs as mj
    data_dir = request.getfixturevalue(which)
    assert_same(mj.message_texts(spark, data_dir), mj.MESSAGE_TEXTS_SQL, data_dir)
    assert_same(mj.cut_texts(spark, data_dir), mj.CUT_TEXTS_SQL, data_dir)
    assert_same(mj.send_times(spark, data_dir), mj.SEND_TIMES_SQL, data_dir)
