"""Busy periods against every choice of dates; stop-word counts against plain Python.

All mail here is made up for the tests.
"""

import math
import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest

from epistle.operators import bursts
from epistle.operators import text as tx
from epistle.plans import mail_word_jobs as mw
from epistle.plans import settings_jobs as sj
from epistle.sources import tables
from epistle.sources.archive import scan_archives, scan_inbox


def best_by_trying_all(counts):
    """The best periods of a list of daily counts, from every subset of its dates."""
    size = len(counts)
    expected = [sum(counts[i % 7::7]) / len(counts[i % 7::7]) for i in range(size)]
    best = (0.0, 0, [])
    for mask in range(1 << size):
        dates = [i for i in range(size) if mask >> i & 1]
        starts = [i for i in dates if i - 1 not in dates]
        ends = [i for i in dates if i + 1 not in dates]
        gain = sum(math.log(2) * counts[i] - expected[i] for i in dates) - len(starts) * math.log(size)
        if (round(gain, 9), -len(dates)) > (round(best[0], 9), -best[1]):
            best = (gain, len(dates), [(a, b, sum(counts[a:b + 1]), sum(expected[a:b + 1])) for a, b in zip(starts, ends)])
    return best[2]


def test_busy_periods_equal_the_best_choice_of_dates(spark):
    rng, first = random.Random(5), date(1969, 12, 24)
    boxes = {"burst": [1, 0, 1, 1, 0, 0, 1, 9, 12, 0, 8, 1, 0, 1], "two": [0] + [9, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 14], "one": [3]}
    for i in range(12):
        boxes[f"random {i}"] = [rng.choice([0, 0, 1, 2, 15]) for _ in range(rng.randint(2, 12))]
    rows = [(box, first + timedelta(i)) for box, counts in boxes.items() for i, n in enumerate(counts) for _ in range(n)]
    got = bursts.busy_periods(spark.createDataFrame(rows, "mailbox string, day date")).collect()
    boxes[None] = [sum(c[i] for c in boxes.values() if i < len(c)) for i in range(14)]
    found = 0
    for box, counts in boxes.items():
        used = [i for i, n in enumerate(counts) if n]
        if not used:
            continue
        start = first + timedelta(used[0])
        want = best_by_trying_all(counts[used[0]:used[-1] + 1])
        mine = sorted(((r.first_day - start).days, (r.last_day - start).days, r.n, r.expected) for r in got if r.mailbox == box)
        assert mine == [(a, b, n, pytest.approx(e)) for a, b, n, e in want], box
        found += len(want)
    assert found >= 5
    assert bursts.busy_periods(spark.createDataFrame([], "mailbox string, day date")).count() == 0


def test_archives_of_several_roots_equal_one_scan_each(spark):
    paths = ["mail/ann/inbox/1", "mail/ann/inbox/sub/2", "mail/ann/sent/inbox", "mail/ann/inbox/", "mail//inbox/3", "inbox/4",
             "old/mail/bob/inbox/5", "mail/ann/inbox/cy/inbox/6", "/dan/inbox/7", "mail/inbox/inbox/8", "other/eve/inbox/9", "", None]
    files = spark.createDataFrame([(p, b"x") for p in paths], "path string, content binary")
    roots = ["mail", "old/mail", "mail/ann/inbox", "", "nowhere"]
    got = scan_archives(files, spark.createDataFrame([(r,) for r in roots], "root string"))
    want = [(r, *row) for r in roots for row in scan_inbox(files, r).select("msg_key", "mailbox", "folder").collect()]
    assert sorted(tuple(r) for r in got.select("root", "msg_key", "mailbox", "folder").collect()) == sorted(want)
    assert len({r for r, *_ in want}) == 4


def test_stop_words_match_exactly_or_by_stem_only(spark):
    words = spark.createDataFrame([("mail", "copy", 5, 4), ("mail", "copies", 2, 1), ("mail", "copi", 1, 0), ("old", "copy", 7, 7)],
                                  "root string, word string, n long, nouns long")
    stops = spark.createDataFrame([("a", "mail", "copi"), ("a", "mail", "copy"), ("a", "mail", "Copy"), ("b", "old", "copy"),
                                   ("b", "old", "copi"), ("c", "none", "copy")], "file_name string, root string, word string")
    got = {tuple(r) for r in tx.stop_word_effect(stops, words).collect()}
    assert got == {("a", "copi", 1, 0, 7), ("a", "copy", 5, 4, 0), ("a", "Copy", 0, 0, 0), ("b", "copy", 7, 7, 0),
                   ("b", "copi", 0, 0, 7), ("c", "copy", 0, 0, 0)}


def test_stop_word_effect_counts_the_mail_tokens(spark, sf_small):
    rows = {(r.file_name, r.word): r for r in mw.stop_word_effect(spark, sf_small).collect()}
    lists = [r for r in sj.stop_word_lists(spark, sf_small).collect() if r.word is not None]
    assert set(rows) == {(r.file_name, r.word) for r in lists}
    tokens = Counter(r.token.lower() for r in mw.mail_tokens(spark, sf_small).select("token").collect())
    for r in lists:
        row = rows[r.file_name, r.word]
        assert row.nouns <= row.tokens
        if r.root == "mail":
            assert row.tokens == tokens[r.word]
    assert any(r.nouns for r in rows.values())


def test_mail_tokens_are_written_by_more_tasks_for_more_text(spark, sf_small, monkeypatch):
    whole = Counter(map(tuple, mw.mail_tokens(spark, sf_small).collect()))
    monkeypatch.setattr(tables, "TEXT_PER_TASK", 1000)
    tokens = mw.mail_tokens(spark, sf_small)
    tasks = {re.search(r"part-(\d+)", path)[1] for path in tokens.inputFiles()}
    assert len(tasks) > 2 * spark.sparkContext.defaultParallelism
    assert Counter(map(tuple, tokens.collect())) == whole
