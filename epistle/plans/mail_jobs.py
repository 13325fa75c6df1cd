"""The archive ingest job and the date job over real mail.

The flow is one lazy plan per report:
settings -> archive root -> inbox files -> text -> cut -> (sent_at, body) ->
status -> calendar keys -> counts -> ranking. Calendar reports use ``ok``
messages in UTC; the day grouping follows the UTC calendar date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.operators import calendar as ops
from epistle.operators import messages as msg
from epistle.operators.bursts import busy_periods
from epistle.sources import archive, settings
from epistle.sources.sinks import save_and_reload
from epistle.sources.tables import read_table, spread
from epistle.plans.shared import input_space, reuse


def archive_files(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The archive file listing (``mail_files``), pruned to ``columns``."""
    return read_table(spark, data_dir, "mail_files", *(columns or ("path", "mailbox", "content")))


def settings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "settings_files", "file_name", "content")


def configured_root(spark: SparkSession, data_dir: str,
                    settings_file: str = settings.DEFAULT_SETTINGS) -> str | None:
    """The archive root named by a settings file."""
    return settings.archive_root(settings_table(spark, data_dir), settings_file)


def inbox_files(spark: SparkSession, data_dir: str,
                settings_file: str = settings.DEFAULT_SETTINGS) -> DataFrame:
    """Inbox files of the archive whose root the settings file names."""
    root = configured_root(spark, data_dir, settings_file)
    files = archive_files(spark, data_dir, "path", "content")
    if root is None:
        return archive.scan_inbox(files.limit(0))
    # Parsing is CPU work: spread an archive stored as a few row groups over all cores.
    return spread(archive.scan_inbox(files, root))


def messages_path(spark: SparkSession, data_dir: str, settings_file: str = settings.DEFAULT_SETTINGS,
                  out_dir: str | None = None) -> str:
    """Folder of the messages table of one archive and settings file."""
    name = "messages" if settings_file == settings.DEFAULT_SETTINGS else f"messages-{settings_file}"
    return os.path.join(input_space(spark, data_dir, out_dir), name)


def parsed_messages(spark: SparkSession, data_dir: str,
                    settings_file: str = settings.DEFAULT_SETTINGS, out_dir: str | None = None) -> DataFrame:
    """Every inbox file parsed, with status and reject reason: the messages table.

    The parse runs once and is written partitioned by mailbox (a rebalance
    spreads a hot mailbox over several writers and merges small ones); later
    filters and reports of the same application start from that table instead
    of re-running the parse.
    """
    def build():
        parsed = msg.parse_messages(inbox_files(spark, data_dir, settings_file))
        return save_and_reload(parsed.hint("rebalance", "mailbox"),
                               messages_path(spark, data_dir, settings_file, out_dir), partition_by=["mailbox"])
    return reuse(spark, data_dir, ["mail_files", "settings_files"], ("messages", settings_file, out_dir), build)


# --- step-by-step views of the ingest, one query each ----------------------

def inbox_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox files with their message key, mailbox and folder."""
    return inbox_files(spark, data_dir)


def first_mailboxes(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Inbox files of the first ``k`` mailboxes in name order."""
    return archive.select_mailboxes(inbox_files(spark, data_dir), k)


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inbox file as UTF-8 text with LF line ends, or flagged invalid."""
    return archive.read_messages(inbox_files(spark, data_dir))


def cut_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid message cut at the first reply marker."""
    return msg.cut_messages(message_texts(spark, data_dir))


def send_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid message's send instant from its Date header, or null."""
    return msg.parse_stages(inbox_files(spark, data_dir)).where("valid").select("msg_key", "sent_at")


def message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid message's decoded body text, or null when it does not decode."""
    return msg.parse_stages(inbox_files(spark, data_dir)).where("valid").select("msg_key", "body")


def quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label inbox messages ok, bad_date or undecodable and write the rejects table.

    Returns ``msg_key, mailbox, status, sent_at, body``; undecodable rows also
    go, with their reason, to the quarantine table.
    """
    parsed = parsed_messages(spark, data_dir, out_dir=out_dir)
    save_and_reload(msg.rejected_messages(parsed), os.path.join(input_space(spark, data_dir, out_dir),
                                                             f"quarantine-{settings.DEFAULT_SETTINGS}"))
    return parsed.select("msg_key", "mailbox", "status", "sent_at", "body")


def ingest(spark: SparkSession, data_dir: str, settings_file: str = settings.DEFAULT_SETTINGS,
           out_dir: str | None = None) -> DataFrame:
    """Turn the archive into the messages table, written partitioned by mailbox.

    The archive root comes from ``settings_file``. Undecodable rows are also
    written with their reason to a quarantine table next to it. A rerun overwrites both
    tables, so it never duplicates rows. Returns the written messages table.
    """
    messages = parsed_messages(spark, data_dir, settings_file, out_dir)
    save_and_reload(msg.rejected_messages(messages),
                    os.path.join(input_space(spark, data_dir, out_dir), f"quarantine-{settings_file}"))
    return messages.select(*msg.MESSAGE_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox files per mailbox and validation status."""
    return ops.count_by(parsed_messages(spark, data_dir), "mailbox", "status")


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents stored in two or more files, anywhere in the archive.

    Grouping is by a SHA-256 digest plus the byte length, so the shuffle moves
    40-byte keys instead of whole files; the partial aggregate combines copies
    map-side, so a content held by a third of all files does not overload one
    task. Output: ``first_path, copies, mailboxes``.
    """
    files = archive_files(spark, data_dir, "path", "mailbox", "content", "length")
    keyed = files.where(F.col("length") > 0).select(
        F.sha2("content", 256).alias("digest"), "length", "path", "mailbox")
    groups = keyed.groupBy("digest", "length").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("mailbox")).alias("mailboxes"))
    return groups.where(F.col("copies") >= 2).select("first_path", "copies", "mailboxes")


# --- the date job ------------------------------------------------------------

def dated_keys(messages: DataFrame, tz: str | None = None) -> DataFrame:
    """Calendar keys of ``ok`` messages, from ``sent_at`` in ``tz`` (UTC by default)."""
    return ops.calendar_keys(msg.dated_messages(messages), "sent_at", tz, keep=("mailbox",))


def _mail_keys(spark, data_dir):
    return dated_keys(parsed_messages(spark, data_dir))


def save_report(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a report table next to the other tables of its input and return that copy."""
    return save_and_reload(df, os.path.join(input_space(df.sparkSession, data_dir), "reports", name))


def daily_timeline_of(messages: DataFrame, tz: str | None = None) -> DataFrame:
    """``ok`` messages per date, newest first: ``day, day_key, n, rank``.

    Dates, weekdays, hours and months are read in UTC, or in zone ``tz``
    (an IANA name such as ``Europe/Paris``) when given; the same holds for
    the other ``*_of`` reports.
    """
    return ops.daily_timeline(ops.count_by(dated_keys(messages, tz), "day"))


def ranked_weekdays_of(messages: DataFrame, tz: str | None = None) -> DataFrame:
    """``ok`` messages per UTC weekday, busiest first: ``weekday, n, rank``."""
    return ops.rank_all(ops.count_by(dated_keys(messages, tz), "weekday"), ops.by_count_then_keys("weekday"))


def ranked_months_of(messages: DataFrame, tz: str | None = None) -> DataFrame:
    """``ok`` messages per month name, years pooled, busiest first: ``month, n, rank``."""
    return ops.rank_all(ops.count_by(dated_keys(messages, tz), "month"), ops.by_count_then_keys("month"))


def top_weekday_hours_of(messages: DataFrame, k: int = 20, tz: str | None = None) -> DataFrame:
    """The ``k`` busiest UTC (weekday, hour) slots: ``weekday, hour, n, rank``."""
    counts = ops.count_by(dated_keys(messages, tz), "weekday", "hour")
    return ops.top_k(counts, ops.by_count_then_keys("weekday", "hour"), k)


def top_weekday_months_of(messages: DataFrame, k: int = 20, tz: str | None = None) -> DataFrame:
    """The ``k`` busiest (weekday, month) pairs, years pooled: ``weekday, month, n, rank``."""
    counts = ops.count_by(dated_keys(messages, tz), "weekday", "month")
    return ops.top_k(counts, ops.by_count_then_keys("weekday", "month"), k)


def mail_daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox messages per UTC date, newest first; written as a report table."""
    return save_report(daily_timeline_of(parsed_messages(spark, data_dir)), data_dir, "mail_daily_timeline")


def mail_ranked_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox messages per UTC weekday, busiest first; written as a report table."""
    return save_report(ranked_weekdays_of(parsed_messages(spark, data_dir)), data_dir, "mail_ranked_weekdays")


def mail_ranked_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox messages per month name, years pooled, busiest first; written as a report table."""
    return save_report(ranked_months_of(parsed_messages(spark, data_dir)), data_dir, "mail_ranked_months")


def mail_top_weekday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest UTC weekday-hour slots; written as a report table."""
    return save_report(top_weekday_hours_of(parsed_messages(spark, data_dir)), data_dir, "mail_top_weekday_hours")


def mail_top_weekday_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest weekday-month pairs, years pooled; written as a report table."""
    return save_report(top_weekday_months_of(parsed_messages(spark, data_dir)), data_dir, "mail_top_weekday_months")


def mail_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with unusually much mail, overall and within each mailbox; written as a report table."""
    return save_report(busy_periods(_mail_keys(spark, data_dir)), data_dir, "mail_busy_periods")


def mail_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five calendar counts of ``ok`` inbox mail from one read and one shuffle."""
    return ops.calendar_counts_all(_mail_keys(spark, data_dir))


def mailbox_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five calendar counts over all mailboxes (``mailbox`` null) and within each mailbox.

    Reports over any choice of mailboxes are sums of their rows. Written as a report table.
    """
    return save_report(ops.calendar_counts_all(_mail_keys(spark, data_dir), "mailbox"), data_dir,
                       "mailbox_calendar_counts")


def mailbox_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ok`` inbox messages per mailbox and month name, years pooled."""
    return ops.count_by(_mail_keys(spark, data_dir), "mailbox", "month")


# ---------------------------------------------------------------------------
# DuckDB statements of the parts that need no body decoding.

INBOX_LISTING_SQL = r"""
SELECT substr(path, 6) AS msg_key,
       regexp_extract(path, '^mail/([^/]+)/(inbox(/[^/]+)*)/[^/]+$', 1) AS mailbox,
       regexp_extract(path, '^mail/([^/]+)/(inbox(/[^/]+)*)/[^/]+$', 2) AS folder,
       content
FROM mail_files WHERE regexp_matches(path, '^mail/([^/]+)/inbox(/[^/]+)*/[^/]+$')"""

FIRST_MAILBOXES_SQL = f"""
WITH inbox AS ({INBOX_LISTING_SQL}),
chosen AS (SELECT DISTINCT mailbox FROM inbox ORDER BY mailbox LIMIT 6)
SELECT * FROM inbox WHERE mailbox IN (SELECT mailbox FROM chosen)"""

DUPLICATE_FILES_SQL = """
SELECT min(path) AS first_path, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list_distinct(list(mailbox))) AS mailboxes
FROM mail_files WHERE length > 0
GROUP BY content HAVING count(*) >= 2"""

MESSAGE_TEXTS_SQL = f"""
SELECT msg_key, mailbox, folder,
       regexp_replace(try(decode(content)), '\\r\\n?', chr(10), 'g') AS raw,
       try(decode(content)) IS NOT NULL AS valid
FROM ({INBOX_LISTING_SQL})"""

CUT_TEXTS_SQL = f"""
SELECT msg_key, split_part(raw, '-----Original Message-----', 1) AS cut
FROM ({MESSAGE_TEXTS_SQL}) WHERE valid"""

SEND_TIMES_SQL = r"""
WITH cut AS (""" + CUT_TEXTS_SQL + r"""),
head AS (
  SELECT msg_key, regexp_replace(
           CASE WHEN instr(chr(10) || cut, chr(10) || chr(10)) = 0 THEN cut
                WHEN instr(chr(10) || cut, chr(10) || chr(10)) = 1 THEN ''
                ELSE substr(cut, 1, instr(chr(10) || cut, chr(10) || chr(10)) - 2) END,
           '\n([ \t])', '\1', 'g') AS h
  FROM cut),
val AS (
  SELECT msg_key, CASE WHEN regexp_matches(h, '(?im)^date[ \t]*:')
                       THEN regexp_extract(h, '(?im)^date[ \t]*:[ \t]*(.*)$', 1) END AS v
  FROM head),
parts AS (
  SELECT msg_key, coalesce(regexp_matches(v, '""" + r"""(?i)^[ \t]*(?:(?:mon|tue|wed|thu|fri|sat|sun)[ \t]*,[ \t]*)?(\d{1,2})[ \t]+([a-z]{3})[ \t]+(\d{4}|\d{2})[ \t]+(\d{2}):(\d{2})(?::(\d{2}))?[ \t]+([+-]\d{4}|[a-z]{2,3})[ \t]*(?:\([^()]*\)[ \t]*)?$'), false) AS ok,
         regexp_extract(v, '(?i)^[ \t]*(?:(?:mon|tue|wed|thu|fri|sat|sun)[ \t]*,[ \t]*)?(\d{1,2})[ \t]+([a-z]{3})[ \t]+(\d{4}|\d{2})[ \t]+(\d{2}):(\d{2})(?::(\d{2}))?[ \t]+([+-]\d{4}|[a-z]{2,3})[ \t]*(?:\([^()]*\)[ \t]*)?$',
                        ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'zone']) AS p
  FROM val),
fields AS (
  SELECT msg_key, ok,
         TRY_CAST(p.d AS INTEGER) AS d,
         list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(p.mon)) AS m,
         CASE WHEN length(p.y) = 4 THEN TRY_CAST(p.y AS INTEGER)
              WHEN TRY_CAST(p.y AS INTEGER) < 50 THEN TRY_CAST(p.y AS INTEGER) + 2000
              ELSE TRY_CAST(p.y AS INTEGER) + 1900 END AS y,
         TRY_CAST(p.hh AS INTEGER) AS hh, TRY_CAST(p.mi AS INTEGER) AS mi,
         CASE WHEN p.ss = '' THEN 0 ELSE TRY_CAST(p.ss AS INTEGER) END AS ss,
         CASE WHEN regexp_matches(p.zone, '^[+-][0-9]{4}$') THEN
                   CASE WHEN TRY_CAST(substr(p.zone, 4, 2) AS INTEGER) < 60 THEN
                        (CASE WHEN p.zone[1] = '-' THEN -1 ELSE 1 END)
                        * (TRY_CAST(substr(p.zone, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(p.zone, 4, 2) AS INTEGER)) END
              ELSE CASE upper(p.zone) WHEN 'UT' THEN 0 WHEN 'GMT' THEN 0 WHEN 'EST' THEN -300 WHEN 'EDT' THEN -240
                                      WHEN 'CST' THEN -360 WHEN 'CDT' THEN -300 WHEN 'MST' THEN -420
                                      WHEN 'MDT' THEN -360 WHEN 'PST' THEN -480 WHEN 'PDT' THEN -420 END END AS off
  FROM parts)
SELECT msg_key,
       CASE WHEN ok AND m > 0 AND off IS NOT NULL THEN
            try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', y, m, d, hh, mi, ss), '%Y-%m-%d %H:%M:%S')
            - to_minutes(off) END AS sent_at
FROM fields"""
