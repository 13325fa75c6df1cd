"""Approximate queries against exact answers, and the mailbox selection law."""

from pyspark.sql import functions as F

from epistle.functions import calendar as cal
from epistle.functions.text import token_array
from epistle.operators import messages as msg
from epistle.plans import mail_jobs as mj
from epistle.plans import mail_word_jobs as mw
from epistle.plans import word_jobs as wj
from epistle.sources import archive


def test_distinct_stems_within_five_percent(spark, sf_mid):
    exact = wj.stem_counts(spark, sf_mid).count()
    est = wj.approx_distinct_stems(spark, sf_mid).first().distinct_stems
    assert abs(est - exact) <= 0.05 * exact


def test_words_by_month_within_five_percent(spark, sf_mid):
    dated = msg.dated_messages(mj.parsed_messages(spark, sf_mid))
    toks = dated.select(cal.month_label(cal.wall_clock("sent_at")).alias("month"),
                        F.explode(token_array("body")).alias("t"))
    exact = {r.month: r.n for r in toks.groupBy("month").agg(F.countDistinct(F.lower("t")).alias("n")).collect()}
    est = {r.month: r.distinct_words for r in mw.approx_words_by_month(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_top_stems_cover_the_clear_leaders(spark, sf_mid):
    exact = wj.top_stems(spark, sf_mid).collect()
    est = {r.stem: r.n for r in wj.approx_top_stems(spark, sf_mid).collect()}
    cut = exact[-1].n
    for r in exact:
        if r.n >= 1.1 * cut:
            assert abs(est[r.stem] - r.n) <= 0.05 * r.n


def test_select_mailboxes_grows_with_k(spark, sf_mid):
    inbox = mj.inbox_files(spark, sf_mid)
    previous = set()
    for k in range(1, 8):
        keys = {r.msg_key for r in archive.select_mailboxes(inbox, k).select("msg_key").collect()}
        assert previous <= keys
        previous = keys
