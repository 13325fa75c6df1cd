"""Message parsing checked against Python's standard ``email`` package.

The stdlib parser is an independent implementation of the same RFCs: for
every inbox file of the mid-size archive, the Spark expressions must give the
same send instant and the same decoded body.
"""

from __future__ import annotations

import base64
import binascii
import email
import email.utils
import quopri
import re
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from epistle.functions.mime import REPLY_MARKER
from epistle.plans import mail_jobs as mj

ZONES = {"UT": 0, "GMT": 0, "EST": -5, "EDT": -4, "CST": -6, "CDT": -5,
         "MST": -7, "MDT": -6, "PST": -8, "PDT": -7}


def _expected_date(headers_text: str):
    msg = email.message_from_string(headers_text + "\n\n")
    value = msg.get("Date")
    if value is None:
        return None
    value = re.sub(r"\n(?=[ \t])", "", str(value))
    m = re.fullmatch(r"(?i)[ \t]*(?:(mon|tue|wed|thu|fri|sat|sun)[ \t]*,[ \t]*)?(\d{1,2})[ \t]+([a-z]{3})[ \t]+"
                     r"(\d{4}|\d{2})[ \t]+(\d{2}):(\d{2})(?::(\d{2}))?[ \t]+([+-]\d{4}|[a-z]{2,3})"
                     r"[ \t]*(?:\([^()]*\)[ \t]*)?", value)
    if not m:
        return None
    zone = m.group(8)
    if zone[0] not in "+-" and zone.upper() not in ZONES:
        return None
    if zone[0] in "+-" and int(zone[3:]) >= 60:
        return None
    try:
        parsed = email.utils.parsedate_to_datetime(value)
    except (ValueError, TypeError):
        return None
    if parsed is None:
        return None
    return parsed.astimezone(timezone.utc).replace(tzinfo=None)


def _decode(payload: bytes, cte: str, charset: str):
    cte = (cte or "").strip().lower()
    if cte in ("", "7bit", "8bit", "binary"):
        data = payload
    elif cte == "quoted-printable":
        data = quopri.decodestring(re.sub(rb"=[ \t]*\n", b"", payload))
    elif cte == "base64":
        try:
            data = base64.b64decode(re.sub(rb"\s", b"", payload), validate=True)
        except (binascii.Error, ValueError):
            return None
    else:
        return None
    charset = (charset or "us-ascii").lower()
    try:
        if charset in ("us-ascii", "ascii", "ansi_x3.4-1968"):
            return data.decode("ascii")
        if charset in ("utf-8", "utf8"):
            return data.decode("utf-8")
        if charset in ("iso-8859-1", "latin1", "latin-1", "iso8859-1"):
            return data.decode("latin-1")
    except UnicodeDecodeError:
        return None
    return None


def _split(text: str):
    t = "\n" + text
    p = t.find("\n\n")
    if p < 0:
        return text, ""
    return t[1:p] if p > 0 else "", t[p + 2:]


def _header(headers: str, name: str):
    unfolded = re.sub(r"\n(?=[ \t])", "", headers)
    m = re.search(r"(?im)^" + name + r"[ \t]*:[ \t]*(.*)$", unfolded)
    return m.group(1) if m else None


def _param(ctype: str, name: str):
    m = re.search(r'(?i);\s*' + name + r'\s*=\s*(?:"([^"]*)"|([^";\s]+))', ctype or "")
    return (m.group(1) if m.group(1) is not None else m.group(2)) if m else None


def _expected_body(cut: str):
    headers, text = _split(cut)
    ctype = _header(headers, "content-type") or ""
    boundary = _param(ctype, "boundary")
    if ctype.strip().lower().startswith("multipart/") and boundary:
        b = "\n" + text
        close = re.search(r"\n--" + re.escape(boundary) + r"--[ \t]*(?=\n|$)", b)
        if close:
            b = b[:close.start()]
        parts = re.split(r"\n--" + re.escape(boundary) + r"[ \t]*(?=\n|$)", b)[1:]
        for part in parts:
            part = part[1:] if part.startswith("\n") else part
            ph, pt = _split(part)
            pct = (_header(ph, "content-type") or "text/plain").strip().lower()
            if re.match(r"text/plain(\s|;|$)", pct):
                return _decode(pt.encode("utf-8"), _header(ph, "content-transfer-encoding"),
                               _param(_header(ph, "content-type") or "", "charset"))
        return ""
    return _decode(text.encode("utf-8"), _header(headers, "content-transfer-encoding"), _param(ctype, "charset"))


@pytest.fixture(scope="module")
def expected(sf_mid):
    table = pq.read_table(f"{sf_mid}/mail_files.parquet", columns=["path", "content"]).to_pylist()
    out = {}
    for row in table:
        m = re.fullmatch(r"mail/([^/]+)/inbox(/[^/]+)*/[^/]+", row["path"])
        if not m:
            continue
        try:
            raw = row["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        raw = raw.replace("\r\n", "\n").replace("\r", "\n")
        cut = raw.split(REPLY_MARKER)[0]
        headers, _ = _split(cut)
        out[row["path"][5:]] = (_expected_date(headers), _expected_body(cut))
    return out


def test_send_times_match_email_package(spark, sf_mid, expected):
    got = {r.msg_key: r.sent_at for r in mj.send_times(spark, sf_mid).collect()}
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k][0]) for k in got if got[k] != expected[k][0]]
    assert not bad, bad[:5]


def test_bodies_match_email_package(spark, sf_mid, expected):
    got = {r.msg_key: r.body for r in mj.message_bodies(spark, sf_mid).collect()}
    assert set(got) == set(expected)
    bad = [(k, (got[k] or "")[:80], (expected[k][1] or "")[:80]) for k in got if got[k] != expected[k][1]]
    assert not bad, bad[:5]
