"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epistle.plans import calendar_jobs as cal
from epistle.plans import change_jobs as changes
from epistle.plans import contact_jobs as contacts
from epistle.plans import directory_jobs as directories
from epistle.plans import mail_jobs as mail
from epistle.plans import mail_word_jobs as mail_words
from epistle.plans import report_jobs as reports
from epistle.plans import settings_jobs as cfg
from epistle.plans import stream_jobs as streams
from epistle.plans import tagging_jobs as tagger
from epistle.plans import word_jobs as words

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # archive and ingest
    "inbox-listing": mail.inbox_listing,
    "first-mailboxes": mail.first_mailboxes,
    "message-texts": mail.message_texts,
    "cut-texts": mail.cut_texts,
    "send-times": mail.send_times,
    "message-bodies": mail.message_bodies,
    "quarantine": mail.quarantine,
    "ingest": mail.ingest,
    "ingest-quality": mail.quality_report,
    "duplicate-files": mail.duplicate_files,
    "stop-words": cfg.stop_word_lists,
    # date job over mail
    "daily-timeline": mail.mail_daily_timeline,
    "ranked-weekdays": mail.mail_ranked_weekdays,
    "ranked-months": mail.mail_ranked_months,
    "top-weekday-hours": mail.mail_top_weekday_hours,
    "top-weekday-months": mail.mail_top_weekday_months,
    "calendar-counts": mail.mail_calendar_counts,
    "mailbox-months": mail.mailbox_month_counts,
    "mailbox-calendar-counts": mail.mailbox_calendar_counts,
    "busy-periods": mail.mail_busy_periods,
    # word job over mail
    "mail-tokens": mail_words.mail_tokens,
    "top-stems": mail_words.mail_top_stems,
    "top-stem-months": mail_words.mail_top_stem_months,
    "stem-month-counts": mail_words.stem_month_counts,
    "top-stems-per-mailbox": mail_words.top_stems_per_mailbox,
    "top-stems-per-month": mail_words.top_stems_per_month,
    "words-by-month": mail_words.approx_words_by_month,
    "distinctive-stems": mail_words.distinctive_stems_by_month,
    "stop-word-effect": mail_words.stop_word_effect,
    "topics": mail_words.mail_topics,
    # people and search
    "contact-network": contacts.contact_network,
    "central-people": contacts.central_people,
    "search": contacts.search_mail,
    # tagger and hand-tagged text
    "train-tagger": tagger.held_out_tags,
    "tag-documents": tagger.document_tags,
    "tagger-confusion": tagger.tagger_confusion,
    "sentence-top-stems": words.top_stems,
    "sentence-stem-counts": words.stem_counts,
    "document-tokens": words.document_tokens,
    "document-stems": words.document_vocabulary_stems,
    # calendar over generic tables
    "orders-daily-timeline": cal.orders_daily_timeline,
    "events-weekday-hours": cal.events_per_weekday_hour,
    # change feed, reports, streams
    "apply-changes": changes.merged_messages,
    "refresh-calendar": changes.refreshed_calendar_counts,
    "write-reports": reports.write_reports,
    "report-directory": directories.report_directory,
    "stream-ingest": streams.resumable_ingest,
    "stream-daily-counts": streams.daily_counts,
    "stream-weekday-hours": streams.weekday_hour_counts,
    "stream-changes": streams.streamed_changes,
    "stream-top-stems": streams.running_top_stems,
}
