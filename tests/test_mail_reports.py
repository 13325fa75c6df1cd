"""Laws of the date job over the mail archive."""

from pyspark.sql import functions as F

from epistle.operators import messages as msg
from epistle.plans import mail_jobs as mj
from epistle.plans import report_jobs as rj
from tests.conftest import spark_rows


def test_groupings_sum_to_ok_messages_and_match_reports(spark, sf_mid):
    ok = msg.dated_messages(mj.parsed_messages(spark, sf_mid)).count()
    allc = mj.mail_calendar_counts(spark, sf_mid)
    sums = {r.grouping: r.n for r in allc.groupBy("grouping").agg(F.sum("n").alias("n")).collect()}
    assert sums == {g: ok for g in ["day", "weekday_hour", "weekday", "month", "weekday_month"]}
    weekdays = {r.weekday: r.n for r in mj.mail_ranked_weekdays(spark, sf_mid).collect()}
    assert {r.key_1: r.n for r in allc.where("grouping = 'weekday'").collect()} == weekdays
    months = {r.month: r.n for r in mj.mail_ranked_months(spark, sf_mid).collect()}
    assert {r.key_1: r.n for r in allc.where("grouping = 'month'").collect()} == months
    per_mailbox = mj.mailbox_month_counts(spark, sf_mid).groupBy("month").agg(F.sum("n").alias("n"))
    assert {r.month: r.n for r in per_mailbox.collect()} == months


def test_calendar_counts_of_mailboxes_sum_to_those_of_all_mail(spark, sf_mid):
    counts = mj.mailbox_calendar_counts(spark, sf_mid)
    key = ["grouping", "key_1", "key_2"]
    total = spark_rows(mj.mail_calendar_counts(spark, sf_mid).select(*key, "n"))
    assert spark_rows(counts.where("mailbox IS NULL").select(*key, "n")) == total
    of_mailboxes = counts.where("mailbox IS NOT NULL")
    assert spark_rows(of_mailboxes.groupBy(*key).agg(F.sum("n").alias("n"))) == total
    months = of_mailboxes.where("grouping = 'month'").select("mailbox", "key_1", "n")
    assert spark_rows(months) == spark_rows(mj.mailbox_month_counts(spark, sf_mid))


def test_noun_counts_equal_those_of_tagging_for_one_report(spark, sf_mid):
    from epistle.functions import calendar as cal
    from epistle.plans import mail_word_jobs as mw
    from epistle.plans import tagging_jobs as tj
    from epistle.plans import word_jobs as wj
    dated = msg.dated_messages(mj.parsed_messages(spark, sf_mid)).select(
        "msg_key", "body", cal.month_label(cal.wall_clock("sent_at")).alias("month"))
    nouns = mw.mail_nouns(dated, tj.trained_model(spark, sf_mid), wj.stop_list(spark, sf_mid), "month")
    counts = mw.noun_counts(spark, sf_mid).where("month IS NOT NULL").groupBy("word", "month").agg(F.sum("n").alias("n"))
    assert spark_rows(counts) == spark_rows(nouns.groupBy("word", "month").count())


def test_rankings(spark, sf_mid):
    t = mj.mail_daily_timeline(spark, sf_mid).orderBy("rank").collect()
    assert [r.rank for r in t] == list(range(1, len(t) + 1))
    assert all(a.day > b.day for a, b in zip(t, t[1:]))
    assert all(r.day_key == r.day.strftime("%d/%m/%Y") for r in t)
    top = mj.mail_top_weekday_hours(spark, sf_mid).orderBy("rank").collect()
    assert len(top) == 20
    assert all((-a.n, a.weekday, a.hour) < (-b.n, b.weekday, b.hour) for a, b in zip(top, top[1:]))


def test_quality_report_covers_every_inbox_file(spark, sf_mid):
    q = mj.quality_report(spark, sf_mid)
    assert q.agg(F.sum("n")).first()[0] == mj.inbox_files(spark, sf_mid).count()


def test_reports_round_trip_as_csv(spark, sf_small, tmp_path):
    out = rj.write_reports(spark, sf_small, "csv", str(tmp_path))
    rows = {r.report: r.rows for r in out.collect()}
    assert set(rows) == set(rj.REPORT_NAMES)
    again = {r.report: r.rows for r in rj.write_reports(spark, sf_small, "csv", str(tmp_path)).collect()}
    assert again == rows


def test_top_stems_per_mailbox_is_a_per_mailbox_top_k(spark, sf_mid):
    from epistle.operators import text as tx
    from epistle.plans import mail_word_jobs as mw
    from epistle.plans import tagging_jobs as tj
    from epistle.plans import word_jobs as wj
    parsed = mj.parsed_messages(spark, sf_mid)
    model, stop = tj.trained_model(spark, sf_mid), wj.stop_list(spark, sf_mid)
    got = {}
    for r in mw.top_stems_per_mailbox(spark, sf_mid).collect():
        got.setdefault(r.mailbox, []).append((r.rank, r.stem, r.n))
    words = tx.remove_symbols(mw.mail_nouns(msg.good_messages(parsed), model, stop, "mailbox"), "word")
    stems = tx.stem_vocabulary(words.groupBy("mailbox", "word").count().withColumnRenamed("count", "n"))
    totals = {}
    for r in stems.collect():
        totals.setdefault(r.mailbox, {}).setdefault(r.stem, 0)
        totals[r.mailbox][r.stem] += r.n
    assert set(got) == set(totals)
    for mailbox, counts in totals.items():
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        assert sorted(got[mailbox]) == [(i + 1, s, n) for i, (s, n) in enumerate(want)]


def test_stem_month_counts_sum_law(spark, sf_mid):
    from epistle.plans import mail_word_jobs as mw
    counts = mw.stem_month_counts(spark, sf_mid)
    top = {(r.stem, r.month): r.n for r in mw.mail_top_stem_months(spark, sf_mid).collect()}
    full = {(r.stem, r.month): r.n for r in counts.collect()}
    assert all(full[k] == v for k, v in top.items())
    cut = min(top.values())
    assert all(v <= cut for k, v in full.items() if k not in top)


def test_reports_follow_a_time_zone(spark, sf_mid):
    parsed = mj.parsed_messages(spark, sf_mid)
    utc = {r.day: r.n for r in mj.daily_timeline_of(parsed).collect()}
    pacific = {r.day: r.n for r in mj.daily_timeline_of(parsed, tz="America/Los_Angeles").collect()}
    assert sum(utc.values()) == sum(pacific.values())
    assert utc != pacific


def test_top_stems_per_month(spark, sf_mid):
    from epistle.plans import mail_word_jobs as mw
    full = {}
    for r in mw.stem_month_counts(spark, sf_mid).collect():
        full.setdefault(r.month, []).append((r.stem, r.n))
    got = {}
    for r in mw.top_stems_per_month(spark, sf_mid).collect():
        got.setdefault(r.month, []).append((r.rank, r.stem, r.n))
    assert set(got) == set(full)
    for month, rows in full.items():
        want = sorted(rows, key=lambda kv: (-kv[1], kv[0]))[:20]
        assert sorted(got[month]) == [(i + 1, s, n) for i, (s, n) in enumerate(want)]
