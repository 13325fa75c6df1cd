"""Change-feed merge against a plain replay, and streaming jobs across restarts."""

import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from epistle.operators import calendar
from epistle.operators import changes as ch
from epistle.operators import messages as msg
from epistle.plans import calendar_jobs as cj
from epistle.plans import change_jobs as chj
from epistle.plans import mail_jobs as mj
from epistle.plans import word_jobs as wj
from epistle.sources.archive import scan_inbox
from epistle.sources.sinks import read_latest
from epistle.streaming import jobs
from epistle.streaming.sources import file_stream

INBOX = re.compile(r"mail/([^/]+)/inbox(/[^/]+)*/[^/]+")


def _replay(data_dir):
    base = {r["path"][5:] for r in pq.read_table(f"{data_dir}/mail_files.parquet", columns=["path"]).to_pylist()
            if INBOX.fullmatch(r["path"])}
    latest = {}
    for e in pq.read_table(f"{data_dir}/mail_changes.parquet").to_pylist():
        if INBOX.fullmatch(e["path"]) and (e["path"] not in latest or e["event_id"] > latest[e["path"]]["event_id"]):
            latest[e["path"]] = e
    keys = set(base)
    for path, e in latest.items():
        if e["action"] == "deleted":
            keys.discard(path[5:])
        else:
            keys.add(path[5:])
    return keys, latest


def _rows(df):
    return sorted(tuple(r) for r in df.select(*msg.MESSAGE_COLUMNS).collect())


def test_merge_matches_replay(spark, sf_mid):
    keys, latest = _replay(sf_mid)
    merged = chj.merged_messages(spark, sf_mid)
    assert {r.msg_key for r in merged.select("msg_key").collect()} == keys
    assert merged.count() == len(keys)
    changed = [(p, e["content"]) for p, e in latest.items() if e["action"] != "deleted"]
    files = spark.createDataFrame(changed, "path string, content binary")
    expect = msg.parse_messages(scan_inbox(files, "mail"))
    got = merged.join(files.select(F.expr("substr(path, 6)").alias("msg_key")), "msg_key", "left_semi")
    assert _rows(got) == _rows(expect)
    untouched = {r[5:] for r in latest}
    base = mj.ingest(spark, sf_mid).where(~F.col("msg_key").isin(list(untouched)))
    kept = merged.where(~F.col("msg_key").isin(list(untouched)))
    assert _rows(base) == _rows(kept)


def test_merge_laws(spark, sf_mid):
    base = mj.ingest(spark, sf_mid, out_dir=tempfile.mkdtemp())
    feed = chj.change_feed(spark, sf_mid)
    cut = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY event_id)")).first()[0]

    def apply(table, events):
        latest = ch.latest_events(events, "mail").cache()
        return ch.apply_changes(table, latest, ch.parsed_upserts(latest))
    once = apply(base, feed)
    assert _rows(apply(once, feed)) == _rows(once)
    assert _rows(apply(apply(base, feed.where(F.col("event_id") <= cut)), feed)) == _rows(once)


def _land(table, folder, n_parts, order_by, start=0, stop=None):
    """Write slices of a table as separate files, to arrive one per micro-batch."""
    rows = table.sort_by(order_by)
    size = -(-rows.num_rows // n_parts)
    for i in range(start, stop if stop is not None else n_parts):
        pq.write_table(rows.slice(i * size, size), os.path.join(folder, f"part-{i:04d}.parquet"))


def test_weekday_hour_stream_survives_restart(spark, sf_small):
    events = pq.read_table(f"{sf_small}/events.parquet", columns=["event_id", "ts"])
    work = tempfile.mkdtemp()
    land, out, cp = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "cp")
    os.makedirs(land)
    schema = spark.read.parquet(f"{sf_small}/events.parquet").select("event_id", "ts").schema
    _land(events, land, 6, [("event_id", "descending")], 0, 3)
    jobs.weekday_hour_counts(file_stream(spark, land, schema, 1), cp, out).awaitTermination()
    _land(events, land, 6, [("event_id", "descending")], 3, 6)
    jobs.weekday_hour_counts(file_stream(spark, land, schema, 1), cp, out).awaitTermination()
    got = sorted(tuple(r) for r in read_latest(spark, out).select("weekday", "hour", "n").collect())
    want = sorted(tuple(r) for r in cj.events_per_weekday_hour(spark, sf_small).collect())
    assert got == want


def test_ingest_stream_exactly_once_across_restart(spark, sf_small):
    files = pq.read_table(f"{sf_small}/mail_files.parquet")
    work = tempfile.mkdtemp()
    land, cp = os.path.join(work, "in"), os.path.join(work, "cp")
    os.makedirs(land)
    schema = spark.read.parquet(f"{sf_small}/mail_files.parquet").schema
    _land(files, land, 5, [("modification_time", "ascending")], 0, 2)
    jobs.ingest(file_stream(spark, land, schema, 1), "mail", cp, work).awaitTermination()
    _land(files, land, 5, [("modification_time", "ascending")], 2, 5)
    jobs.ingest(file_stream(spark, land, schema, 2), "mail", cp, work).awaitTermination()
    got = jobs.read_ingested(spark, work)
    assert got.count() == got.select("msg_key").distinct().count()
    assert _rows(got) == _rows(mj.ingest(spark, sf_small, out_dir=tempfile.mkdtemp()))
    jobs.quarantine(spark, cp + "-quarantine", work).awaitTermination()
    assert jobs.read_quarantine(spark, work).count() == got.where("status = 'undecodable'").count()


def test_quarantine_table_holds_each_rejected_file_once(spark, tmp_path):
    land, cp = tmp_path / "in", str(tmp_path / "cp-quarantine")
    land.mkdir()
    schema = "path string, content binary"

    def arrive(number, *contents):
        rows = {"path": [f"mail/ann/inbox/{number}-{i}" for i in range(len(contents))], "content": list(contents)}
        pq.write_table(pa.table(rows), str(land / f"{number}.parquet"))
        jobs.ingest(file_stream(spark, str(land), schema, 1), "mail", str(tmp_path / "cp"), str(tmp_path)).awaitTermination()

    def rejected():
        return sorted((r.msg_key, r.mailbox, r.reason) for r in jobs.read_quarantine(spark, str(tmp_path)).collect())
    assert rejected() == []
    arrive(1, b"Subject: a\n\nfine", b"\xff\xfe")
    jobs.quarantine(spark, cp, str(tmp_path)).awaitTermination()
    first = [("ann/inbox/1-1", "ann", "invalid_utf8")]
    assert rejected() == first
    arrive(2, b"Subject: b\n\nfine")
    arrive(3, b"Content-Type: text/plain; charset=unknown\n\nx", b"\xff")
    for _ in range(2):
        jobs.quarantine(spark, cp, str(tmp_path)).awaitTermination()
    assert rejected() == first + [("ann/inbox/3-0", "ann", "undecodable_body"), ("ann/inbox/3-1", "ann", "invalid_utf8")]


def test_only_keys_are_aggregated_in_the_merge(spark, sf_mid):
    plan = ch.latest_events(chj.change_feed(spark, sf_mid), "mail")._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "content" in line]


def test_change_stream_with_redelivery_and_late_events(spark, sf_mid):
    feed = pq.read_table(f"{sf_mid}/mail_changes.parquet")
    # Deliver every event twice and the newest first, so late, superseded events arrive last.
    doubled = pa.concat_tables([feed, feed])
    work = tempfile.mkdtemp()
    land, cp = os.path.join(work, "in"), os.path.join(work, "cp")
    os.makedirs(land)
    schema = spark.read.parquet(f"{sf_mid}/mail_changes.parquet").schema
    _land(doubled, land, 4, [("event_id", "descending")], 0, 2)
    jobs.apply_changes(file_stream(spark, land, schema, 1), "mail", cp, work).awaitTermination()
    _land(doubled, land, 4, [("event_id", "descending")], 2, 4)
    jobs.apply_changes(file_stream(spark, land, schema, 1), "mail", cp, work).awaitTermination()
    base = mj.ingest(spark, sf_mid, out_dir=tempfile.mkdtemp())
    got = jobs.merged_view(base, work)
    assert _rows(got) == _rows(chj.merged_messages(spark, sf_mid, out_dir=tempfile.mkdtemp()))


def test_top_stems_stream_matches_batch(spark, sf_mid):
    sentences = pq.read_table(f"{sf_mid}/tagged_sentences.parquet")
    work = tempfile.mkdtemp()
    land, cp, out = os.path.join(work, "in"), os.path.join(work, "cp"), os.path.join(work, "top")
    os.makedirs(land)
    schema = spark.read.parquet(f"{sf_mid}/tagged_sentences.parquet").schema
    stop = wj.stop_list(spark, sf_mid)
    _land(sentences, land, 3, [("sentence_id", "descending")])
    jobs.top_stems(file_stream(spark, land, schema, 1).select("sentence_id", "tokens", "tags"),
                   stop, cp, out).awaitTermination()
    got = sorted(tuple(r) for r in read_latest(spark, out).select("stem", "n", "rank").collect())
    assert got == sorted(tuple(r) for r in wj.top_stems(spark, sf_mid).collect())


def test_daily_counts_stream_survives_restart(spark, sf_mid):
    files = pq.read_table(f"{sf_mid}/mail_files.parquet")
    work = tempfile.mkdtemp()
    land, out, cp = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "cp")
    os.makedirs(land)
    schema = spark.read.parquet(f"{sf_mid}/mail_files.parquet").schema
    # Newest files first, so that the late-written ones arrive in the first batches.
    _land(files, land, 6, [("modification_time", "descending")], 0, 3)
    jobs.daily_counts(file_stream(spark, land, schema, 1), "mail", cp, out).awaitTermination()
    _land(files, land, 6, [("modification_time", "descending")], 3, 6)
    jobs.daily_counts(file_stream(spark, land, schema, 2), "mail", cp, out).awaitTermination()
    got = sorted(tuple(r) for r in read_latest(spark, out).select("day", "n").collect())
    want = sorted(tuple(r) for r in mj.mail_daily_timeline(spark, sf_mid).select("day", "n").collect())
    assert got == want


def test_ingest_stream_in_single_file_batches(spark, sf_small):
    files = pq.read_table(f"{sf_small}/mail_files.parquet")
    work = tempfile.mkdtemp()
    land, cp = os.path.join(work, "in"), os.path.join(work, "cp")
    os.makedirs(land)
    schema = spark.read.parquet(f"{sf_small}/mail_files.parquet").schema
    _land(files, land, 5, [("path", "ascending")])
    jobs.ingest(file_stream(spark, land, schema, 1), "mail", cp, work).awaitTermination()
    got = jobs.read_ingested(spark, work)
    assert got.count() == got.select("msg_key").distinct().count()
    assert _rows(got) == _rows(mj.ingest(spark, sf_small, out_dir=tempfile.mkdtemp()))


def test_adjusted_calendar_counts_equal_a_recount(spark, sf_mid):
    recount = calendar.calendar_counts_all(mj.dated_keys(chj.merged_messages(spark, sf_mid)))
    adjusted = chj.refreshed_calendar_counts(spark, sf_mid)
    assert adjusted.columns == recount.columns
    assert sorted(map(tuple, adjusted.collect()), key=repr) == sorted(map(tuple, recount.collect()), key=repr)
