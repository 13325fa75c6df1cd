"""A mailbox holding most of the archive: results stay whole and exact.

The archive is built by the test from made-up messages in a temporary folder.
"""

import os
import tempfile

from pyspark.sql import functions as F

from epistle.operators import calendar as ops
from epistle.operators import messages as msg
from epistle.sources import archive
from epistle.sources.sinks import save_and_reload

BODY = ("Date: Tue, {day} Oct 2001 10:{minute:02d}:00 -0700\nContent-Type: text/plain\n\n"
        "The invoice and the contract, copy {i}.\n")


def test_hot_mailbox(spark):
    rows = []
    for i in range(3000):
        box = "hot-a" if i % 3 else f"cold-{i % 40:02d}"
        rows.append((f"mail/{box}/inbox/{i}", box, BODY.format(day=1 + i % 28, minute=i % 60, i=i).encode()))
    files = spark.createDataFrame(rows, "path string, mailbox string, content binary").repartition(16)
    parsed = msg.parse_messages(archive.scan_inbox(files, "mail"))
    out = os.path.join(tempfile.mkdtemp(), "messages")
    table = save_and_reload(parsed.hint("rebalance", "mailbox"), out, partition_by=["mailbox"])
    assert table.count() == 3000
    assert table.where(F.col("status") != "ok").count() == 0
    per_box = {r.mailbox: r["count"] for r in table.groupBy("mailbox").count().collect()}
    assert per_box["hot-a"] == 2000 and sum(per_box.values()) == 3000
    days = ops.count_by(ops.calendar_keys(table, "sent_at"), "day")
    assert days.agg(F.sum("n")).first()[0] == 3000
    top = ops.top_k(ops.count_by(ops.calendar_keys(table, "sent_at", keep=("mailbox",)), "mailbox"),
                    ops.by_count_then_keys("mailbox"), 3).collect()
    assert top[0].mailbox == "hot-a" and top[0].n == 2000 and [r.rank for r in top] == [1, 2, 3]
