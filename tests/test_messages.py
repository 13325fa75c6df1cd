"""Archive scanning and message parsing on hand-built files with awkward cases.

All addresses, names and message texts below are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from epistle.functions import mime
from epistle.operators import calendar as ops
from epistle.operators import messages as msg
from epistle.sources import archive

HEAD = ("Message-ID: <1@example.test>\nDate: Mon, 31 Dec 2001 17:30:00 -0800 (PST)\nFrom: sam@example.test\n"
        "To: alex@example.test,\n\trobin@example.test\nSubject: RE: budget\nMime-Version: 1.0\n")


def _files(spark, rows):
    return spark.createDataFrame([(p, p.split("/")[1], c) for p, c in rows],
                                 "path string, mailbox string, content binary")


PARSED = ("msg_key string, mailbox string, folder string, sent_at timestamp, body string, status string, reason string, "
          "sender string, recipients array<string>")


def _parse(spark, rows):
    inbox = archive.scan_inbox(_files(spark, rows), "mail")
    return {r.msg_key: r for r in msg.parse_messages(inbox).collect()}


def test_scan_inbox_rules(spark):
    rows = [("mail/a/inbox/1", b"x"), ("mail/a/inbox/sub/deep/2", b""), ("mail/a/Inbox/3", b"x"),
            ("mail/a/notes_inbox/4", b"x"), ("mail/a/sent/5", b"x"), ("mail/b/inbox/.hidden", b"x"),
            ("other/c/inbox/6", b"x"), ("mail/d/inbox", b"x"), ("mail/e/inbox/_x", b"y")]
    got = {r.msg_key: (r.mailbox, r.folder) for r in archive.scan_inbox(_files(spark, rows), "mail").collect()}
    assert got == {"a/inbox/1": ("a", "inbox"), "a/inbox/sub/deep/2": ("a", "inbox/sub/deep"),
                   "b/inbox/.hidden": ("b", "inbox"), "e/inbox/_x": ("e", "inbox")}


def test_select_mailboxes_counts_only_mailboxes_with_inbox(spark):
    rows = [(f"mail/{m}/inbox/{i}", b"x") for m in ["c", "a", "d", "b"] for i in range(2)]
    rows += [("mail/aa/sent/1", b"x")]
    inbox = archive.scan_inbox(_files(spark, rows), "mail")
    for k, want in [(1, {"a"}), (2, {"a", "b"}), (9, {"a", "b", "c", "d"})]:
        got = {r.mailbox for r in archive.select_mailboxes(inbox, k).collect()}
        assert got == want
    assert archive.select_mailboxes(inbox, 2).count() == 4


def test_fixture_message_keys(spark):
    body = ("Content-Type: text/plain; charset=us-ascii\nContent-Transfer-Encoding: quoted-printable\n\n"
            "The con=\ntract is a copy of the contract.\n -----Original Message-----\nFrom: Alex\n\n"
            "Where is the invoice?\n")
    got = _parse(spark, [("mail/s/inbox/1", (HEAD + body).encode())])["s/inbox/1"]
    assert got.status == "ok"
    assert got.sent_at == datetime(2002, 1, 1, 1, 30)
    assert got.body == "The contract is a copy of the contract.\n "
    keys = ops.calendar_keys(spark.createDataFrame([got], PARSED), "sent_at").collect()[0]
    assert (keys.day_key, keys.weekday, keys.hour, keys.month) == ("01/01/2002", "Mardi", "01", "Janvier")


@pytest.mark.parametrize("raw,cut", [
    ("a -----Original Message----- b -----Original Message----- c", "a "),
    ("x\n> -----Original Message-----\nq", "x\n> "),
    ("x ----- Original Message ----- y", "x ----- Original Message ----- y"),
    ("no marker", "no marker"),
])
def test_strip_quoted_reply(spark, raw, cut):
    df = spark.createDataFrame([(raw,)], "raw string")
    once = df.select(mime.strip_quoted_reply("raw").alias("c"))
    twice = once.select(mime.strip_quoted_reply("c").alias("c"))
    assert once.first().c == cut and twice.first().c == cut


CASES = {
    "plain": (HEAD + "Content-Type: text/plain; charset=us-ascii\n\nHello there.\n", "ok", "Hello there.\n"),
    "crlf": ((HEAD + "Content-Type: text/plain\n\nLine one\nLine two\n").replace("\n", "\r\n"), "ok",
             "Line one\nLine two\n"),
    "ansi": (HEAD + "Content-Type: text/plain; charset=ANSI_X3.4-1968\n\nplain\n", "ok", "plain\n"),
    "soft_break": (HEAD + "Content-Transfer-Encoding: quoted-printable\n\n50% off=\n + more=3D\n", "ok",
                   "50% off + more=\n"),
    "latin1_qp": (HEAD + "Content-Type: text/plain; charset=iso-8859-1\n"
                  "Content-Transfer-Encoding: quoted-printable\n\ncaf=E9 na=EFve\n", "ok", "café naïve\n"),
    "utf8_qp": (HEAD + "Content-Type: text/plain; charset=utf-8\n"
                "Content-Transfer-Encoding: quoted-printable\n\ncaf=C3=A9\n", "ok", "café\n"),
    "bad_utf8_qp": (HEAD + "Content-Type: text/plain; charset=utf-8\n"
                    "Content-Transfer-Encoding: quoted-printable\n\ncaf=E9\n", "undecodable", None),
    "base64": (HEAD + "Content-Type: text/plain; charset=utf-8\nContent-Transfer-Encoding: base64\n\n"
               "Y2Fmw6kgb2s=\n", "ok", "café ok"),
    "bad_base64": (HEAD + "Content-Transfer-Encoding: base64\n\n@@@@\n", "undecodable", None),
    "ascii_with_accent": (HEAD + "Content-Type: text/plain; charset=us-ascii\n\ncafé\n", "undecodable", None),
    "multipart": (HEAD + 'Content-Type: multipart/mixed; boundary="b1=x"\n\npreamble\n--b1=x\n'
                  "Content-Type: text/html\n\n<p>hi</p>\n--b1=x\nContent-Type: text/plain; charset=utf-8\n"
                  "Content-Transfer-Encoding: quoted-printable\n\nplain =C3=A9\n--b1=x--\nepilogue\n", "ok",
                  "plain é"),
    "html_only": (HEAD + "Content-Type: text/html\n\n<p>x</p>", "ok", "<p>x</p>"),
    "no_date": ("Subject: x\n\nbody", "bad_date", "body"),
    "feb_30": ("Date: 30 Feb 2001 10:00:00 +0000\n\nbody", "bad_date", "body"),
    "two_digit_year": ("date: 4 Dec 01 14:39 PST\n\nbody", "ok", "body"),
    "folded_date": ("Date: Mon, 4 Dec 2000\n 14:39:17 -0800\n\nbody", "ok", "body"),
    "body_date_only": ("Subject: x\n\nDate: Mon, 4 Dec 2000 14:39:17 -0800\n", "bad_date",
                       "Date: Mon, 4 Dec 2000 14:39:17 -0800\n"),
    "blank_before_marker": (HEAD + "\n -----Original Message-----\nold", "ok", " "),
    "empty_file": ("", "bad_date", ""),
}


def test_parse_cases(spark):
    rows = [(f"mail/m/inbox/{k}", v[0].encode()) for k, v in CASES.items()]
    rows.append(("mail/m/inbox/invalid_utf8", b"Date: Mon, 4 Dec 2000 14:39:17 -0800\n\n\xff\xfe"))
    got = _parse(spark, rows)
    for k, (_, status, body) in CASES.items():
        assert (got[f"m/inbox/{k}"].status, got[f"m/inbox/{k}"].body) == (status, body), k
    bad = got["m/inbox/invalid_utf8"]
    assert (bad.status, bad.sent_at, bad.body, bad.reason) == ("undecodable", None, None, "invalid_utf8")
    assert got["m/inbox/two_digit_year"].sent_at == datetime(2001, 12, 4, 22, 39)


def test_copies_in_two_mailboxes_count_twice(spark):
    raw = (HEAD + "\nsame text\n").encode()
    got = _parse(spark, [("mail/a/inbox/1", raw), ("mail/b/inbox/9", raw)])
    keys = ops.calendar_keys(spark.createDataFrame(list(got.values()), PARSED), "sent_at")
    assert ops.count_by(keys, "day").collect()[0].n == 2


def test_no_file_dropped(spark, sf_mid):
    from epistle.plans import mail_jobs as mj
    parsed = mj.parsed_messages(spark, sf_mid)
    inbox = mj.inbox_files(spark, sf_mid)
    assert parsed.count() == inbox.count()
    assert parsed.groupBy("msg_key").count().where(F.col("count") > 1).count() == 0
