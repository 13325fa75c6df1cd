"""Contacts, central people, search and typical words, compared with plain Python on a few messages.

All mail here is made up for the tests.
"""

import math
from collections import Counter

import numpy as np
import pytest

from epistle.operators import messages as msg
from epistle.operators import network, search
from epistle.operators.text import stem_vocabulary
from epistle.plans import mail_word_jobs as mw
from epistle.session import scratch_path
from epistle.sources import tables
from epistle.sources.sinks import save_and_reload

DATE = "Date: Mon, {} 2001 10:00:00 +0000\n"


def parsed(spark, *texts):
    rows = [(f"ann/inbox/{i}", "ann", "inbox", bytearray(text.encode())) for i, text in enumerate(texts)]
    files = spark.createDataFrame(rows, "msg_key string, mailbox string, folder string, content binary")
    return written(msg.parse_messages(files))


def written(df):
    return save_and_reload(df, scratch_path(df.sparkSession, "test-table"))


def test_contacts_read_all_recipient_headers(spark):
    messages = parsed(
        spark,
        DATE.format("1 Jan") + "FROM: Ann <'Ann@X.example>, eve@x.example\nTo: bob@x.example,\n\tcy@x.example\ncc: BOB@x.example\n\nTo: no@x.example",
        DATE.format("5 Feb") + "From: ann@x.example\nBcc: bob@x.example\nX-To: dan@x.example\n\nhi",
        "From: ann@x.example\nTo: ann@x.example o'neil@x.example a@b'c@d\n\nno date",
        "From: nobody\nTo: bob@x.example\n\nno sender",
        "From: ann@x.example\n\nno recipients",
        "From: ann@x.example\nTo: bob@x.example\nContent-Type: text/plain; charset=unknown\n\nundecodable", "")
    rows = {(r.sender, r.recipient): (r.n, r.first_sent and r.first_sent.month, r.last_sent and r.last_sent.month)
            for r in network.contacts(messages).collect()}
    ann = "ann@x.example"
    assert rows == {(ann, "bob@x.example"): (2, 1, 2), (ann, "cy@x.example"): (1, 1, 1), (ann, ann): (1, None, None),
                    (ann, "o'neil@x.example"): (1, None, None), (ann, "a@b"): (1, None, None), (ann, "c@d"): (1, None, None)}


def test_centrality_solves_the_page_rank_equation(spark):
    pairs = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "a", 1), ("d", "a", 5), ("c", "e", 1), ("f", "g", 1), ("g", "f", 4)]
    got = {r.address: r.score for r in network.centrality(spark.createDataFrame(pairs, "sender string, recipient string, n long")).collect()}
    names = sorted({x for p in pairs for x in p[:2]})
    moves = np.zeros((len(names), len(names)))
    for sender, recipient, n in pairs:
        moves[names.index(recipient), names.index(sender)] = n
    sent = moves.sum(0)
    moves = np.where(sent > 0, moves / np.maximum(sent, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    assert [got[x] for x in names] == pytest.approx(want.tolist(), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)
    assert network.centrality(spark.createDataFrame([], "sender string, recipient string, n long")).count() == 0


def test_the_index_has_more_tasks_for_more_text(spark, monkeypatch):
    messages = parsed(spark, *[f"Subject: x\n\ngas price {i}" for i in range(300)])
    monkeypatch.setattr(tables, "TEXT_PER_TASK", 100)
    index = search.word_index(messages)
    assert index.rdd.getNumPartitions() >= 30
    assert index.agg({"n": "sum"}).first()[0] == 900


def test_search_ranks_as_the_formula_says(spark):
    bodies = ["Gas prices rise", "the contract for gas gas", "lunch at noon", "price price price list of the year", "", "gas prices rise"]
    index = written(search.word_index(parsed(spark, *[f"Subject: x\n\n{b}" for b in bodies])))
    vocabulary = written(stem_vocabulary(index.select("word").distinct()))
    size = search.index_size(index)
    found = [tuple(r) for r in search.best_matches(index, vocabulary, size, "PRICE gas price contracts").orderBy("rank").collect()]
    stems = {"prices": "price", "price": "price", "gas": "ga", "contract": "contract"}
    texts = {f"ann/inbox/{i}": b.lower().split() for i, b in enumerate(bodies) if b}
    mean = sum(map(len, texts.values())) / len(texts)
    counts = {key: Counter(stems[w] for w in words if w in stems) for key, words in texts.items()}
    holding = Counter(s for c in counts.values() for s in c)
    scores = {key: round(sum(math.log(1 + (len(texts) - holding[s] + 0.5) / (holding[s] + 0.5)) * 2.2 * t
                             / (t + 1.2 * (0.25 + 0.75 * len(texts[key]) / mean)) for s, t in c.items()), 6)
              for key, c in counts.items() if c}
    want = sorted(scores, key=lambda key: (-scores[key], key))
    assert found == [(key, pytest.approx(scores[key], abs=2e-6), i) for i, key in enumerate(want, 1)]
    assert search.best_matches(index, vocabulary, size, "absent").count() == 0
    assert search.best_matches(index.limit(0), vocabulary, search.index_size(index.limit(0)), "gas").count() == 0
    plan = search.matches(index, vocabulary, "price")._jdf.queryExecution().toString()
    assert "PushedFilters: [In(word, [price,prices])" in plan or "PushedFilters: [In(word, [prices,price])" in plan


def test_distinctive_stems_compare_a_month_with_all_others(spark):
    mail = lambda day, body: DATE.format(day) + "\n" + body
    messages = parsed(spark, mail("1 Jan", "storms storm the meeting 12 !"), mail("5 Feb", "budget meeting the the"), "\nundated storm")
    stop = spark.createDataFrame([("the",)], "word string")
    stems = written(mw.month_stem_counts_of(messages, stop))
    assert sorted((r.month.month, r.stem, r.n) for r in stems.collect()) == [
        (1, "meet", 1), (1, "storm", 2), (2, "budget", 1), (2, "meet", 1)]
    rows = {(r.month.month, r["rank"]): (r.stem, r.n, r.score) for r in mw.distinctive_stems_of(stems).collect()}
    assert rows == {(1, 1): ("storm", 2, pytest.approx(4 * math.log(5 / 3))),
                    (2, 1): ("budget", 1, pytest.approx(2 * math.log(5 / 2))),
                    (2, 2): ("meet", 1, pytest.approx(2 * (math.log(5 / 4) + math.log(5 / 6))))}
