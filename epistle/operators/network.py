"""The network of who writes to whom, and who is central in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.operators import messages as msg
from epistle.session import scratch_path
from epistle.sources.sinks import save_and_reload


def contacts(messages: DataFrame) -> DataFrame:
    """Good messages per sender and recipient: ``sender, recipient, n, first_sent, last_sent``.

    Messages without a sender or without recipients give no row; the times are
    null where no message of a pair has a valid date.
    """
    pairs = msg.good_messages(messages).where(F.col("sender").isNotNull()).select(
        "sender", F.explode("recipients").alias("recipient"), "sent_at")
    return pairs.groupBy("sender", "recipient").agg(
        F.count(F.lit(1)).alias("n"), F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))


def centrality(pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, steps: int = 5) -> DataFrame:
    """PageRank of every address in ``sender, recipient, n``, weighted by ``n``: ``address, score``.

    Each address starts with one point and passes on ``damping`` of its points,
    in proportion to ``n``, until no score changes by more than ``tolerance`` of
    itself. Scores are then scaled to sum to 1, which has the same effect as
    sharing out the points of addresses that send nothing among all. Every
    ``steps`` steps the scores are written, which keeps the plan short and lets
    a lost executor's work start from there.
    """
    store = lambda df: save_and_reload(df, scratch_path(df.sparkSession, "network"))
    sent = pairs.groupBy("sender").agg(F.sum("n").alias("sent"))
    shares = store(pairs.join(sent, "sender").select("sender", "recipient", (damping * F.col("n") / F.col("sent")).alias("share")))
    people = store(shares.select(F.explode(F.array("sender", "recipient")).alias("address")).distinct()
                   .withColumn("score", F.lit(1.0)))
    scores, change = people, 1.0
    while change > tolerance:
        after = scores
        for _ in range(steps):
            passed = shares.join(after.withColumnRenamed("address", "sender"), "sender").select(
                F.col("recipient").alias("address"), (F.col("share") * F.col("score")).alias("score"))
            after = people.union(passed).groupBy("address").agg(F.sum("score").alias("score"))
        after = store(after)
        before = scores.withColumnRenamed("score", "before")
        change = after.join(before, "address").agg(F.max(1 - F.col("before") / F.col("score"))).first()[0] or 0.0
        scores = after
    return scores.select("address", (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("score"))
