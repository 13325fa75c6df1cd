"""Parsing raw RFC 5322 / MIME messages with Spark SQL built-ins.

Everything here is a Column expression evaluated inside whole-stage codegen:
no Python runs per message. The input is a message as text with LF line ends
(see :func:`epistle.sources.archive.read_messages`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reply marker that starts the quoted earlier mail in a reply.
REPLY_MARKER = "-----Original Message-----"

# Obsolete zone names allowed by RFC 5322 (section 4.3) and their offsets.
ZONE_OFFSETS = {
    "UT": "+00:00", "GMT": "+00:00",
    "EST": "-05:00", "EDT": "-04:00",
    "CST": "-06:00", "CDT": "-05:00",
    "MST": "-07:00", "MDT": "-06:00",
    "PST": "-08:00", "PDT": "-07:00",
}
# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]
# English weekday abbreviations, Monday first.
WEEKDAY_ABBREVIATIONS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

# RFC 5322 date-time, obsolete forms included: optional weekday, 1-2 digit day,
# month name, 2 or 4 digit year, hh:mm[:ss], numeric offset or zone name,
# optional trailing comment.
_DATE_RE = (
    r"(?i)^[ \t]*(?:(?:" + "|".join(WEEKDAY_ABBREVIATIONS) + r")[ \t]*,[ \t]*)?"
    r"(\d{1,2})[ \t]+([a-z]{3})[ \t]+(\d{4}|\d{2})[ \t]+(\d{2}):(\d{2})(?::(\d{2}))?"
    r"[ \t]+([+-]\d{4}|[a-z]{2,3})[ \t]*(?:\([^()]*\)[ \t]*)?$"
)

_ASCII_ONLY = r"^[\x00-\x7F]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quoted_reply(raw, marker: str = REPLY_MARKER) -> Column:
    """Text before the first ``marker`` (exact, case-sensitive, anywhere), or all of it."""
    return F.substring_index(_col(raw), marker, 1)


def _blank_line_pos(text: Column) -> Column:
    # Position of the first empty line, in a copy of text with one leading LF,
    # so that a text starting with an empty line has empty headers.
    return F.instr(F.concat(F.lit("\n"), text), "\n\n")


def header_block(text) -> Column:
    """Headers: the text up to the first empty line (all of it when there is none)."""
    t = _col(text)
    p = _blank_line_pos(t)
    return F.when(p == 0, t).otherwise(F.substr(t, F.lit(1), p - 2))


def body_text(text) -> Column:
    """The text after the first empty line; empty when there is none."""
    t = _col(text)
    p = _blank_line_pos(t)
    return F.when(p == 0, F.lit("")).otherwise(F.substr(t, p + 1, F.length(t)))


def unfold(headers) -> Column:
    """RFC 5322 unfolding: a line break followed by space or tab continues the line."""
    return F.regexp_replace(_col(headers), r"\n(?=[ \t])", "")


def header_value(unfolded_headers, name: str) -> Column:
    """Value of the first header called ``name`` (any case); null when absent."""
    h = _col(unfolded_headers)
    pat = r"(?imd)^" + name + r"[ \t]*:[ \t]*(.*)$"
    return F.when(h.rlike(pat), F.regexp_extract(h, pat, 1))


# A run of the characters before an address's @, and the rest of the address where one follows.
# Runs without an @ are matched too, so that none is looked at twice.
_ADDRESS = r"[A-Za-z0-9._%+-][A-Za-z0-9._%+'-]*+(?:@[A-Za-z0-9.-]++)?"


def addresses(text) -> Column:
    """The e-mail addresses in ``text`` in order, in lower case."""
    found = F.regexp_extract_all(_col(text), F.lit(_ADDRESS), F.lit(0))
    return F.transform(F.filter(found, lambda a: F.contains(a, F.lit("@"))), lambda a: F.lower(a))


def sender_of(unfolded_headers) -> Column:
    """The first address in the first From header; null when there is none."""
    return F.get(addresses(header_value(unfolded_headers, "from")), 0)


def recipients_of(unfolded_headers) -> Column:
    """The distinct addresses in all To, Cc and Bcc headers."""
    values = F.regexp_extract_all(_col(unfolded_headers), F.lit(r"(?imd)^(?:to|cc|bcc)[ \t]*:(.*)$"), F.lit(1))
    return F.array_distinct(addresses(F.array_join(values, " ")))


def date_parts(value) -> dict[str, Column]:
    """The fields of an RFC 5322 date-time string, as strings ('' when absent).

    Evaluate these in one projection and pass the resulting columns to
    :func:`instant_from_parts`; keeping the two steps apart keeps the plan small.
    """
    v = _col(value)
    names = ["d_day", "d_mon", "d_year", "d_hour", "d_min", "d_sec", "d_zone"]
    parts = {n: F.regexp_extract(v, _DATE_RE, i + 1) for i, n in enumerate(names)}
    parts["d_ok"] = F.coalesce(v.rlike(_DATE_RE), F.lit(False))
    return parts


def instant_from_parts() -> Column:
    """The instant named by the ``date_parts`` columns; null when it is not a valid time.

    Impossible dates such as 30 February and unknown zones give null
    (``try_make_timestamp``), never an error.
    """
    year_s, zone = F.col("d_year"), F.col("d_zone")
    y = year_s.cast("int")
    year = F.when(F.length(year_s) == 4, y).when(y < 50, y + 2000).otherwise(y + 1900)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower("d_mon"))
    seconds = F.when(F.col("d_sec") == "", F.lit(0)).otherwise(F.col("d_sec").cast("int"))
    zone_map = F.create_map(*[x for k, off in ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(off))])
    numeric = F.concat(F.substr(zone, F.lit(1), F.lit(3)), F.lit(":"), F.substr(zone, F.lit(4), F.lit(2)))
    offset = (F.when(zone.rlike(r"^[+-]\d{4}$"),
                     F.when(F.substr(zone, F.lit(4), F.lit(2)).cast("int") < 60, numeric))
               .otherwise(zone_map[F.upper(zone)]))
    ts = F.try_make_timestamp(year, month.cast("int"), F.col("d_day").cast("int"),
                              F.col("d_hour").cast("int"), F.col("d_min").cast("int"), seconds, offset)
    return F.when(F.col("d_ok") & (month > 0) & offset.isNotNull(), ts)


# --- bodies ---------------------------------------------------------------

# Charset names read as ASCII, as UTF-8 and as Latin-1.
ASCII_CHARSETS = ["us-ascii", "ascii", "ansi_x3.4-1968"]
UTF8_CHARSETS = ["utf-8", "utf8"]
LATIN1_CHARSETS = ["iso-8859-1", "iso8859-1", "latin1", "latin-1"]
# Other single-byte charsets, read as Latin-1 first: the names of each and Python's name of its code page.
CODE_PAGES = {
    ("windows-1252", "cp1252"): "cp1252",
    ("windows-1251", "cp1251"): "cp1251",
    ("iso-8859-2", "iso8859-2", "latin2", "latin-2"): "iso8859-2",
    ("iso-8859-15", "iso8859-15", "latin9", "latin-9"): "iso8859-15",
}
# Transfer encodings that leave the text as it is.
IDENTITY_ENCODINGS = ["", "7bit", "8bit", "binary"]


def _param(content_type: Column, name: str) -> Column:
    quoted = F.regexp_extract(content_type, r'(?i);\s*' + name + r'\s*=\s*"([^"]*)"', 1)
    bare = F.regexp_extract(content_type, r'(?i);\s*' + name + r'\s*=\s*([^";\s]+)', 1)
    return F.when(quoted != "", quoted).when(bare != "", bare)


def _latin1_view(text: Column) -> Column:
    # Reinterpret the UTF-8 bytes of a string as Latin-1 characters.
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")


def _qp_to_url(text: Column, latin1: bool) -> Column:
    # Quoted-printable -> percent-encoding, so that url_decode does the byte
    # decoding: drop soft line breaks, escape literal % and +, map =XX to %XX.
    t = F.regexp_replace(text, r"=[ \t]*\n", "")
    if latin1:
        # Latin-1 byte 0xXY becomes the UTF-8 bytes of U+00XY.
        t = _latin1_view(t)
        t = F.regexp_replace(t, "%", "%25")
        t = F.regexp_replace(t, r"\+", "%2B")
        t = F.regexp_replace(t, r"(?i)=([89ab][0-9a-f])", "%C2%$1")
        t = F.regexp_replace(t, r"(?i)=c([0-9a-f])", "%C3%8$1")
        t = F.regexp_replace(t, r"(?i)=d([0-9a-f])", "%C3%9$1")
        t = F.regexp_replace(t, r"(?i)=e([0-9a-f])", "%C3%A$1")
        t = F.regexp_replace(t, r"(?i)=f([0-9a-f])", "%C3%B$1")
    else:
        t = F.regexp_replace(t, "%", "%25")
        t = F.regexp_replace(t, r"\+", "%2B")
    return F.regexp_replace(t, r"=([0-9A-Fa-f]{2})", "%$1")


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _qp_utf8(text: Column) -> Column:
    # url_decode turns malformed UTF-8 into U+FFFD. If the output holds more
    # U+FFFD than the input spelled out (literally or as =EF=BF=BD), some
    # bytes were invalid and the body is null.
    out = F.try_url_decode(_qp_to_url(text, latin1=False))
    spelled = _count(text, "\uFFFD") + _count(text, r"(?i)=EF=BF=BD") / 9
    return F.when(_count(out, "\uFFFD") <= spelled, out)


def encoding_of(unfolded_headers) -> Column:
    """Lower-case Content-Transfer-Encoding, '' when absent."""
    return F.lower(F.trim(F.coalesce(header_value(_col(unfolded_headers), "content-transfer-encoding"),
                                     F.lit(""))))


def content_type_of(unfolded_headers) -> Column:
    """Content-Type value, '' when absent."""
    return F.coalesce(header_value(_col(unfolded_headers), "content-type"), F.lit(""))


def charset_of(content_type) -> Column:
    """Lower-case charset parameter, ``us-ascii`` when absent."""
    return F.lower(F.coalesce(_param(_col(content_type), "charset"), F.lit("us-ascii")))


def boundary_of(content_type) -> Column:
    """Multipart boundary parameter; null when absent."""
    return _param(_col(content_type), "boundary")


def decode_content(cte, charset, text) -> Column:
    """Decode ``text`` by a transfer encoding and a charset (both lower case).

    Transfer encodings: 7bit, 8bit, binary or none (unchanged),
    quoted-printable and base64. Charsets: ASCII, UTF-8, Latin-1, and those of ``CODE_PAGES`` read as Latin-1.
    Null when decoding fails (bad base64, bytes invalid in the charset, or
    an encoding or charset outside these).
    """
    cte, charset, t = _col(cte), _col(charset), _col(text)
    is_ascii = charset.isin(ASCII_CHARSETS)
    is_utf8 = charset.isin(UTF8_CHARSETS)
    is_latin1 = charset.isin(LATIN1_CHARSETS + [name for names in CODE_PAGES for name in names])

    def ascii_only(s: Column) -> Column:
        return F.when(s.rlike(_ASCII_ONLY), s)

    identity = (F.when(is_utf8, t)
                 .when(is_ascii, ascii_only(t))
                 .when(is_latin1, _latin1_view(t)))
    qp = (F.when(is_utf8, _qp_utf8(t))
           .when(is_ascii, ascii_only(F.try_url_decode(_qp_to_url(t, latin1=False))))
           .when(is_latin1, F.try_url_decode(_qp_to_url(t, latin1=True))))
    raw = F.try_to_binary(F.regexp_replace(t, r"\s", ""), F.lit("base64"))
    utf8 = F.try_validate_utf8(raw.cast("string"))
    b64 = (F.when(is_utf8, utf8)
            .when(is_ascii, ascii_only(utf8))
            .when(is_latin1, F.decode(raw, "ISO-8859-1")))
    return (F.when(cte.isin(IDENTITY_ENCODINGS), identity)
             .when(cte == "quoted-printable", qp)
             .when(cte == "base64", b64))


def code_page_characters(charset, decoded) -> Column:
    """Decoded text with the bytes that a code page uses otherwise than Latin-1 put right; null for bytes it leaves unused.

    A step of its own after :func:`decode_content`, so that the plan holds the
    decoding once. Text of other charsets stays as it is.
    """
    charset, decoded = _col(charset), _col(decoded)
    result = F.when(F.lit(False), decoded)
    for names, page in CODE_PAGES.items():
        high = {chr(b): bytes([b]).decode(page, "ignore") for b in range(0x80, 0x100)}
        moved = {byte: character for byte, character in high.items() if character not in ("", byte)}
        unused = "".join(byte for byte, character in high.items() if not character)
        text = F.translate(decoded, "".join(moved), "".join(moved.values()))
        result = result.when(charset.isin(*names), F.when(~decoded.rlike(f"[{unused}]"), text) if unused else text)
    return result.otherwise(decoded)


# Stands for the type of what follows a close delimiter, which is not a part.
_EPILOGUE = "x-epilogue/none"


# A delimiter line and the header lines below it.
_PART_HEAD = r"\n--[^\n]+\n(?!--)[^\n]+(?:\n(?!--)[^\n]+){0,50}"


def delimiters(body, boundary) -> Column:
    """A pattern for the boundary of a multipart message and those that its parts declare in their own headers.

    Parts are taken in order, so one within a part follows the one that
    declares its boundary. Text that merely quotes a boundary declares none.
    """
    heads = F.regexp_extract_all(F.concat(F.lit("\n"), _col(body)), F.lit(_PART_HEAD), F.lit(0))
    types = F.transform(heads, lambda x: F.struct(
        F.regexp_extract(x, r"\A\n--([^\n]*[^\n \t])", 1).alias("within"),
        content_type_of(unfold(F.regexp_replace(x, r"\A\n[^\n]*\n", ""))).alias("type")))
    inner = F.transform(F.filter(types, lambda x: F.lower(F.trim(x["type"])).startswith("multipart/")), lambda x: F.struct(
        x["within"].alias("within"), boundary_of(x["type"]).alias("boundary")))
    known = F.aggregate(inner, F.array(_col(boundary)), lambda known, x: F.when(
        F.array_contains(known, x["within"]) & x["boundary"].isNotNull(), F.array_append(known, x["boundary"])).otherwise(known))
    quoted = F.transform(known, lambda x: F.concat(F.lit(r"\Q"), F.replace(x, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit("(?:"), F.array_join(quoted, "|"), F.lit(")"))


def leaf_parts(body, delimiter) -> Column:
    """The parts of a multipart body in order, as structs of ``kind`` (lower-case Content-Type) and ``text``.

    Parts may hold parts of their own: the body is split at the lines of every
    delimiter (see :func:`delimiters`; the line break before one belongs to
    it). What comes before the first delimiter or after a close delimiter is no
    part to read, and a part without a Content-Type counts as text/plain.
    """
    delimiter = _col(delimiter)
    b = F.concat(F.lit("\n"), _col(body))
    b = F.regexp_replace(b, F.concat(F.lit(r"\n--("), delimiter, F.lit(r")--[ \t]*(?=\n|\z)")),
                         F.lit("\n--$1\nContent-Type: " + _EPILOGUE + "\n"))
    parts = F.split(b, F.concat(F.lit(r"\n--"), delimiter, F.lit(r"[ \t]*(?=\n|\z)")))
    parts = F.transform(F.filter(parts, lambda x, i: i > 0), lambda x: F.regexp_replace(x, r"\A\n", ""))
    return F.transform(parts, lambda x: F.struct(
        F.coalesce(F.lower(F.trim(header_value(unfold(header_block(x)), "content-type"))), F.lit("text/plain")).alias("kind"),
        x.alias("text")))


def first_plain_part(parts) -> Column:
    """Text of the first text/plain part of ``leaf_parts``, else of the first text/html part, or null."""
    def first_of(kind: str) -> Column:
        return F.get(F.filter(_col(parts), lambda x: x["kind"].rlike(rf"^{kind}(\s|;|$)")), 0)["text"]

    return F.coalesce(first_of("text/plain"), first_of("text/html"))
