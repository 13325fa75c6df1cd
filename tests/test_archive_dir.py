"""Mail kept as a directory tree. The files are written by the tests themselves into fresh temporary folders."""

import os

import pyarrow.parquet as pq
import pytest

from epistle.__main__ import main
from epistle.operators import calendar as ops
from epistle.operators import messages as msg
from epistle.plans import directory_jobs
from epistle.plans import mail_jobs as mj
from epistle.sources import archive
from epistle.sources.sinks import read_latest, save_and_reload


def _write(folder, path, content):
    target = os.path.join(folder, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as f:
        f.write(content)


@pytest.fixture(scope="module")
def mail_dir(sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("some mail"))
    for row in pq.read_table(f"{sf_small}/mail_files.parquet", columns=["path", "content"]).to_pylist():
        _write(folder, row["path"], row["content"])
    for row in pq.read_table(f"{sf_small}/settings_files.parquet").to_pylist():
        _write(folder, row["file_name"], row["content"].encode())
    for name in (".hidden", "_hidden", "deep/er/x=1"):
        _write(folder, f"mail/zz/inbox/{name}", b"Date: Mon, 1 Jan 2001 10:00:00 +0000\n\nplan")
    os.makedirs(os.path.join(folder, "mail", "no-inbox", "sent"))
    return folder


def test_directory_holds_what_the_table_does(spark, sf_small, mail_dir):
    got = archive.scan_inbox(archive.read_archive_dir(spark, mail_dir + "/mail"), "mail")
    want = {tuple(r) for r in archive.scan_inbox(spark.read.parquet(f"{sf_small}/mail_files.parquet"), "mail").collect()}
    rows = {tuple(r) for r in got.collect()}
    assert want < rows
    assert {r[0] for r in rows - want} == {"zz/inbox/.hidden", "zz/inbox/_hidden", "zz/inbox/deep/er/x=1"}


def test_reports_on_a_directory(spark, sf_small, mail_dir, tmp_path):
    counts = lambda rows: sorted(map(tuple, rows.collect()), key=repr)
    inbox = archive.scan_inbox(archive.read_archive_dir(spark, mail_dir + "/mail"))
    for k in (None, 2):
        chosen = inbox if k is None else archive.select_mailboxes(inbox, k)
        parsed = save_and_reload(msg.parse_messages(chosen), f"{tmp_path}/parsed")
        want = ops.calendar_counts_all(mj.dated_keys(parsed))
        got = directory_jobs.report_directory(spark, mail_dir, n_mailboxes=k, out_dir=f"{tmp_path}/{k}")
        assert counts(got) == counts(want)
        assert 0 < read_latest(spark, f"{tmp_path}/{k}/top_stems").count() <= 20


def test_added_files_count_and_missing_roots_give_nothing(spark, tmp_path, capsys):
    _write(tmp_path, "own.cfg", b"post,x\nthe\n")
    run = lambda: directory_jobs.report_directory(spark, str(tmp_path), "own.cfg").where("grouping = 'day'").collect()
    assert run() == []
    for day in (1, 2):
        _write(tmp_path, f"post/a b%20/inbox/{day}", f"Date: Mon, {day} Jan 2001 10:00:00 +0000\n\nplan".encode())
        assert len(run()) == day
    assert main(["report-directory", str(tmp_path), "--settings", "own.cfg", "--mailboxes", "1"]) == 0
    assert "weekday" in capsys.readouterr().out
