"""Calendar keys of the date reports.

All keys are computed from a *wall-clock* timestamp (``TimestampNTZType``).
Instants (``TimestampType``) are first turned into the wall clock of a zone,
UTC by default, with :func:`wall_clock`; this never depends on the session
time zone, so the reports come out the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weekday names used by the reports, Monday first (index 0 to 6).
WEEKDAY_LABELS = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]
# Month names used by the reports, January to December; "Aout" has no circumflex.
MONTH_LABELS = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet",
                "Aout", "Septembre", "Octobre", "Novembre", "Décembre"]

DAY_KEY_FORMAT = "dd/MM/yyyy"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(instant, tz: str | None = None) -> Column:
    """The wall-clock reading (TimestampNTZ) of an instant in zone ``tz`` (UTC if None).

    Uses the epoch offset in microseconds, so the session time zone plays no part.
    """
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH_NTZ))
    if tz is None or tz.upper() in ("UTC", "Z", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def as_wall_clock(c, dtype: T.DataType, tz: str | None = None) -> Column:
    """Wall clock of ``c``: NTZ values pass through, instants go through :func:`wall_clock`."""
    if isinstance(dtype, T.TimestampType):
        return wall_clock(c, tz)
    return _col(c)


def day_key(ts) -> Column:
    """Date written day first, zero padded: ``07/12/2001``."""
    return F.date_format(_col(ts), DAY_KEY_FORMAT)


def hour_key(ts) -> Column:
    """Hour on a 24-hour clock as a two-digit string, ``00`` to ``23``."""
    return F.date_format(_col(ts), "HH")


def weekday_index(ts) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(ts))


def weekday_label(ts, labels: list[str] = WEEKDAY_LABELS) -> Column:
    """Weekday name from ``labels`` (Monday first)."""
    return F.get(F.array(*[F.lit(x) for x in labels]), F.weekday(_col(ts)))


def month_label(ts, labels: list[str] = MONTH_LABELS) -> Column:
    """Month name from ``labels`` (January first); the year is discarded."""
    return F.get(F.array(*[F.lit(x) for x in labels]), F.month(_col(ts)) - 1)


def parse_day_key(key) -> Column:
    """Turn a ``dd/MM/yyyy`` key back into a date, so that it sorts chronologically."""
    return F.try_to_date(_col(key), DAY_KEY_FORMAT)
