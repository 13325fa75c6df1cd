"""From raw inbox files to the typed messages table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.functions import mime
from epistle.sources.archive import read_messages

MESSAGE_COLUMNS = ["msg_key", "mailbox", "folder", "sent_at", "body", "status"]

OK, BAD_DATE, UNDECODABLE = "ok", "bad_date", "undecodable"


def cut_messages(raw: DataFrame, marker: str = mime.REPLY_MARKER) -> DataFrame:
    """Valid rows of ``read_messages`` with ``cut``: the text before the first reply marker."""
    return raw.where("valid").select("msg_key", mime.strip_quoted_reply("raw", marker).alias("cut"))


def parse_stages(inbox: DataFrame, marker: str = mime.REPLY_MARKER) -> DataFrame:
    """All parse steps as a chain of narrow projections over ``read_messages``.

    Each projection only refers to columns made by the one before, so Catalyst
    never has to copy a large sub-expression into several places (a single
    nested Column would grow exponentially in size). Adds ``raw, cut,
    sent_at, body`` and the intermediate header fields.
    """
    raw = read_messages(inbox)
    s = raw.withColumn("cut", mime.strip_quoted_reply("raw", marker))
    s = s.select("*", mime.unfold(mime.header_block("cut")).alias("headers"),
                 mime.body_text("cut").alias("text"))
    s = s.select("*", mime.header_value("headers", "date").alias("date_value"),
                 mime.content_type_of("headers").alias("ctype"),
                 mime.encoding_of("headers").alias("cte"))
    s = s.select("*", *[c.alias(n) for n, c in mime.date_parts("date_value").items()],
                 mime.charset_of("ctype").alias("charset"),
                 mime.boundary_of("ctype").alias("boundary"))
    multipart = F.lower(F.trim("ctype")).startswith("multipart/") & F.col("boundary").isNotNull()
    s = s.select("*", mime.instant_from_parts().alias("sent_at"), multipart.alias("multipart"))
    s = s.select("*", F.when(F.col("multipart"), mime.delimiters("text", "boundary")).alias("delimiter"))
    s = s.select("*", F.when(F.col("multipart"), mime.leaf_parts("text", "delimiter")).alias("parts"))
    s = s.select("*", mime.first_plain_part("parts").alias("part"))
    s = s.select("*",
                 F.when(F.col("multipart"), mime.unfold(mime.header_block("part"))).alias("part_headers"),
                 F.when(F.col("multipart"), mime.body_text("part")).otherwise(F.col("text")).alias("eff_text"))
    s = s.select("*",
                 F.when(F.col("multipart"), mime.encoding_of("part_headers"))
                  .otherwise(F.col("cte")).alias("eff_cte"),
                 F.when(F.col("multipart"), mime.charset_of(mime.content_type_of("part_headers")))
                  .otherwise(F.col("charset")).alias("eff_charset"))
    body = (F.when(F.col("multipart") & F.col("part").isNull(), F.lit(""))
             .otherwise(mime.decode_content("eff_cte", "eff_charset", "eff_text")))
    s = s.select("*", body.alias("decoded"))
    return s.select("*", mime.code_page_characters("eff_charset", "decoded").alias("body"))


def parse_messages(inbox: DataFrame, marker: str = mime.REPLY_MARKER) -> DataFrame:
    """Parse inbox files into ``msg_key, mailbox, folder, sent_at, body, status, reason, sender, recipients``.

    ``status`` is ``undecodable`` when the file is not UTF-8 or its body does
    not decode (then ``sent_at`` and ``body`` are null), ``bad_date`` when the
    Date header is missing or invalid, and ``ok`` otherwise. No file is
    dropped. Materialise the result (see ``epistle.sources.sinks``) before
    filtering on ``status``, so the filter is not pushed into the parse.
    """
    s = parse_stages(inbox, marker).select(
        "msg_key", "mailbox", "folder", F.col("raw").isNull().alias("bad_bytes"), "sent_at", "body",
        mime.sender_of("headers").alias("sender"), mime.recipients_of("headers").alias("recipients"))
    status = (F.when(F.col("bad_bytes") | F.col("body").isNull(), F.lit(UNDECODABLE))
               .when(F.col("sent_at").isNull(), F.lit(BAD_DATE))
               .otherwise(F.lit(OK)))
    s = s.select("*", status.alias("status"))
    undecodable = F.col("status") == UNDECODABLE
    return s.select(
        "msg_key", "mailbox", "folder",
        F.when(~undecodable, F.col("sent_at")).alias("sent_at"),
        F.when(~undecodable, F.col("body")).alias("body"),
        "status",
        F.when(F.col("bad_bytes"), F.lit("invalid_utf8"))
         .when(F.col("body").isNull(), F.lit("undecodable_body")).alias("reason"),
        "sender", "recipients")


def good_messages(messages: DataFrame) -> DataFrame:
    """Rows that feed word counts: ``ok`` and ``bad_date``."""
    return messages.where(F.col("status").isin(OK, BAD_DATE))


def dated_messages(messages: DataFrame) -> DataFrame:
    """Rows that feed calendar and stem-month reports: ``ok`` only."""
    return messages.where(F.col("status") == OK)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: ``msg_key, mailbox, reason`` of undecodable rows."""
    return messages.where(F.col("status") == UNDECODABLE).select("msg_key", "mailbox", "reason")
