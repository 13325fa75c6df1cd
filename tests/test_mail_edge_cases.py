"""Odd messages, settings and archives, all made up for these tests."""

import base64
import os

from pyspark.sql import functions as F

from epistle.functions import text as tokens
from epistle.operators import messages as msg
from epistle.plans import mail_jobs as mj
from epistle.plans import stream_jobs
from epistle.sources import archive, settings
from epistle.streaming import jobs


def _parsed(spark, *contents):
    rows = [(str(i), "ann", "inbox", c if isinstance(c, bytes) else c.encode()) for i, c in enumerate(contents)]
    files = spark.createDataFrame(rows, "msg_key string, mailbox string, folder string, content binary")
    return msg.parse_messages(files).orderBy("msg_key").collect()


DATE = "Date: Mon, 1 Jan 2001 10:00:00 +0000\n"
PLAIN, HTML = "Content-Type: text/plain\n\nhello", "Content-Type: text/html\n\n<b>hi</b>"


def test_bodies_of_nested_html_only_and_strange_multiparts(spark):
    inner = f'Content-Type: multipart/alternative;\n boundary="in"\n\n--in\n{PLAIN}\n--in\n{HTML}\n--in--'
    nested = f'{DATE}Content-Type: multipart/mixed; boundary=out\n\n--out\n{inner}\n--out\nContent-Type: image/png\n\nxx\n--out--\nend'
    html_only = f"{DATE}Content-Type: multipart/mixed; boundary=out\n\n--out\n{HTML}\n--out--"
    quoting = f'{DATE}Content-Type: multipart/mixed; boundary="a\\E(b"\n\n--a\\E(b\n{PLAIN}\n--a\\E(b--'
    assert [r.body for r in _parsed(spark, nested, html_only, quoting)] == ["hello", "<b>hi</b>", "hello"]


def test_only_line_feeds_end_a_header_and_ascii_is_ascii(spark):
    subject = "Subject: x Date: Tue, 2 Jan 2001 10:00:00 +0000\n"
    rows = _parsed(spark, f"{subject}{DATE}\nbody", f"{DATE}\nbody\u0085")
    assert rows[0].sent_at.day == 1
    assert rows[1].status == "undecodable"


def test_windows_1252_bodies(spark):
    head = f"{DATE}Content-Type: text/plain; charset=windows-1252\nContent-Transfer-Encoding: quoted-printable\n\n"
    rows = _parsed(spark, head + "=93caf=E9=94 =80", head + "=81", head + "plain")
    assert [r.body for r in rows] == ["“café” €", None, "plain"]


def test_clitics_in_a_row_and_empty_first_field(spark):
    row = spark.range(1).select(tokens.token_array(F.lit("I couldn't've")).alias("t")).first()
    assert row.t == ["I", "could", "n't", "'ve"]
    files = spark.createDataFrame([("a.cfg", 'mail\n,alpha,beta\n"x, y",')], "file_name string, content string")
    assert {r.word for r in settings.load_stop_words(files).collect()} == {"alpha", "beta", "x, y"}


def _archive(spark, folder, *paths):
    rows = [(p, p.split("/")[1], f"{DATE}\nhello".encode()) for p in paths]
    spark.createDataFrame(rows, "path string, mailbox string, content binary").selectExpr(
        "path", "mailbox", "timestamp'2001-01-01' as modification_time", "length(content) + 0L as length", "content").write.mode(
        "append").parquet(os.path.join(folder, "mail_files.parquet"))


def test_root_without_files_number_names_and_new_mail(spark, tmp_path):
    folder = f"file://{tmp_path}"
    spark.createDataFrame([("analysis.cfg", "mail\n"), ("other.cfg", "nowhere\n")], "file_name string, content string").write.parquet(
        folder + "/settings_files.parquet")
    _archive(spark, folder, "mail/007/inbox/1", "mail/007/sent/2")
    assert mj.ingest(spark, folder, "other.cfg").count() == 0
    assert [r.mailbox for r in mj.ingest(spark, folder).collect()] == ["007"]
    work = str(tmp_path / "work")
    assert stream_jobs.resumable_ingest(spark, folder, work).count() == 1
    _archive(spark, folder, "mail/008/sent/3")  # a batch without inbox mail
    assert stream_jobs.resumable_ingest(spark, folder, work).count() == 1
    _archive(spark, folder, "mail/ann/inbox/4")
    assert {r.mailbox for r in stream_jobs.resumable_ingest(spark, folder, work).collect()} == {"007", "ann"}
    assert jobs.read_quarantine(spark, work).count() == 0
    assert mj.ingest(spark, folder).count() == 2


def test_directory_by_path_and_by_uri(spark, tmp_path):
    (tmp_path / "mail/ann/inbox").mkdir(parents=True)
    (tmp_path / "mail/ann/inbox/1").write_text(f"{DATE}\nhello")
    for root in (f"{tmp_path}/mail", f"file://{tmp_path}/mail"):
        assert [r.msg_key for r in archive.scan_inbox(archive.read_archive_dir(spark, root), "mail").collect()] == ["ann/inbox/1"]


def test_quoted_boundaries_are_text_and_declared_ones_are_not(spark):
    quoting = ("Content-Type: multipart/mixed; boundary=out\n\n--out\nContent-Type: text/plain\n\n"
               "They wrote: Content-Type: multipart/mixed; boundary=abc\n--abc\nand this stays.\n--out--\n")
    nested = ("Content-Type: multipart/mixed; boundary=out\n\n--out\nContent-Type: multipart/related;\n boundary=\"in.1\"\n\n--in.1\n"
              "Content-Type: multipart/alternative; boundary=in2\n\n--in2\nContent-Type: text/plain\n\ninner\n--in2--\n--in.1--\n--out--\n")
    rows = [("mail/a/inbox/1", quoting.encode()), ("mail/a/inbox/2", nested.encode())]
    inbox = archive.scan_inbox(spark.createDataFrame(rows, "path string, content binary"))
    bodies = {r.msg_key[-1]: r.body for r in msg.parse_messages(inbox).collect()}
    assert bodies == {"1": "They wrote: Content-Type: multipart/mixed; boundary=abc\n--abc\nand this stays.", "2": "inner"}


def test_single_byte_charsets_equal_pythons(spark):
    every, rows = bytes(range(1, 256)), []
    for charset in ("windows-1252", "windows-1251", "iso-8859-2", "iso-8859-15"):
        usable = bytes(b for b in every if bytes([b]).decode(charset, "ignore"))
        for name, data in (("usable", usable), ("every", every), ("empty", b"")):
            head = f'Content-Type: text/plain; charset="{charset.upper()}"\nContent-Transfer-Encoding: base64\n\n'
            rows.append((f"mail/{charset}/inbox/{name}", head.encode() + base64.encodebytes(data)))
    inbox = archive.scan_inbox(spark.createDataFrame(rows, "path string, content binary"))
    for row in msg.parse_messages(inbox).collect():
        data = {"usable": bytes(b for b in every if bytes([b]).decode(row.mailbox, "ignore")), "every": every, "empty": b""}[row.msg_key.split("/")[-1]]
        try:
            assert row.body == data.decode(row.mailbox)
        except UnicodeDecodeError:
            assert row.body is None and row.status == "undecodable"
