"""Topics planted in made-up word counts are found again."""

import random

import pytest

from epistle.operators.topics import topic_shares
from epistle.session import scratch_path
from epistle.sources.sinks import save_and_reload

PLANTED = [["gas", "price", "pipelin", "contract", "market"], ["dinner", "wine", "cook", "tabl", "recip"],
           ["game", "team", "score", "leagu", "coach"]]
SCHEMA = "mailbox string, month string, stem string, n long"


def test_planted_topics_and_their_shares(spark):
    rng, rows, mixes = random.Random(3), [], {}
    for i in range(60):
        month = None if i % 5 == 0 else f"m{i % 5}"
        mix = [0.0] * 3
        mix[i % 3], mix[(i + 1) % 3] = (1.0, 0.0) if i % 2 else (0.75, 0.25)
        mixes[f"box{i}", month] = mix
        rows += [(f"box{i}", month, stem, round(400 * share) + rng.randint(0, 20))
                 for words, share in zip(PLANTED, mix) if share for stem in words]
    table = save_and_reload(spark.createDataFrame(rows, SCHEMA), scratch_path(spark, "test-stems"))
    got = topic_shares(table, "mailbox", "month", k=3, n_words=5).collect()
    planted_as = {r.topic: [set(words) for words in PLANTED].index(set(r.stems)) for r in got}
    assert sorted(planted_as) == [1, 2, 3] and sorted(planted_as.values()) == [0, 1, 2]
    assert len(got) == 3 * len(mixes)
    for r in got:
        assert r.share == pytest.approx(mixes[r.mailbox, r.month][planted_as[r.topic]], abs=0.05)


def test_no_words_give_no_topics(spark):
    assert topic_shares(spark.createDataFrame([], SCHEMA), "mailbox", "month").count() == 0
