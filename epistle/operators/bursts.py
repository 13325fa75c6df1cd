"""Busy periods: runs of dates with unusually much mail."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = "mailbox string, first_day int, last_day int, n bigint, expected double"


def _best_periods(series: pd.DataFrame) -> pd.DataFrame:
    """The busy periods of one series; ``day`` counts days from a fixed date.

    A period that is worth its cost begins and ends on dates with mail, so only
    these are visited, once each: ``opened`` is the best total with a period
    still open, ``best`` the best with none, and ``chosen`` links its periods.
    """
    series = series.sort_values("day")
    day, n = series["day"].to_numpy(np.int64), series["n"].to_numpy(np.int64)
    weekdays = np.arange(7)

    def dates_through(last):
        return (np.asarray(last)[..., None] - weekdays) // 7 - (day[0] - 1 - weekdays) // 7

    mean = np.bincount(day % 7, n, 7) / np.maximum(dates_through(day[-1]), 1)
    sent = np.cumsum(n)
    through, before = dates_through(day) @ mean, dates_through(day - 1) @ mean
    at_end, at_start = math.log(2) * sent - through, math.log(2) * (sent - n) - before
    cost = math.log(day[-1] - day[0] + 1)
    best, opened, start, earlier, chosen = 0.0, -math.inf, 0, None, None
    for i in range(len(day)):
        if best - at_start[i] > opened:
            opened, start, earlier = best - at_start[i], i, chosen
        if opened + at_end[i] - cost > best:
            best, chosen = opened + at_end[i] - cost, (start, i, earlier)
    rows = []
    while chosen:
        i, j, chosen = chosen
        rows.append((series["mailbox"].iloc[0], day[i], day[j], sent[j] - sent[i] + n[i], through[j] - before[i]))
    return pd.DataFrame(rows, columns=["mailbox", "first_day", "last_day", "n", "expected"])


def busy_periods(keys: DataFrame) -> DataFrame:
    """Periods with unusually much mail, for all mail (``mailbox`` null) and each mailbox.

    ``keys`` has ``mailbox, day`` for each message. A date is expected to bring
    the mean of its weekday, from the first date with mail to the last. A period
    gains ln 2 for each message, less the messages expected and less the log of
    the series' number of dates; the periods with the highest total gain are
    returned as ``mailbox, first_day, last_day, n, expected``. A task holds one
    row for each date of a series, however much mail there is.
    """
    counts = keys.groupBy("mailbox", "day").agg(F.count(F.lit(1)).alias("n"))
    series = counts.select(F.explode(F.array(F.lit(None).cast("string"), "mailbox")).alias("mailbox"),
                           F.unix_date("day").alias("day"), "n")
    days = series.groupBy("mailbox", "day").agg(F.sum("n").alias("n"))
    periods = days.groupBy("mailbox").applyInPandas(_best_periods, PERIODS)
    return periods.withColumns({c: F.date_from_unix_date(c) for c in ("first_day", "last_day")})
