"""Timestamp parsing, epoch arithmetic and local time.

The session runs in UTC (see ``meterlake.session.use_utc``), so a
``timestamp`` value renders and truncates to dates in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading time text: date, time, optional 1-6 fraction digits, optional " UTC".
TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?( UTC)?\\z"
)


def parse_utc_timestamp(s: Column) -> Column:
    """A reading time, or null when the text is not of the form
    ``yyyy-MM-dd HH:mm:ss[.f{1,6}][ UTC]`` or names no real instant
    (``2024-02-30``, hour 24, minute 60).

    The pattern fixes the shape; Spark's own timestamp cast (in the UTC
    session zone) then rejects impossible dates and times.
    """
    core = F.regexp_replace(s, " UTC\\z", "")
    return F.when(s.rlike(TIMESTAMP_PATTERN), core.try_cast("timestamp"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds, rounded down (also before 1970)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def age_days(last_seen_s: Column, as_of_s: Column) -> Column:
    """Elapsed whole 24-hour periods between two epoch seconds, floored:
    7 days less one second gives 6."""
    diff = as_of_s - last_seen_s
    return ((diff - F.pmod(diff, F.lit(86_400))) / F.lit(86_400)).cast("long")


def shift_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds, time of day kept."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(ts)


def day_key(ts_or_date: Column) -> Column:
    """A UTC day as ``yyyyMMdd``."""
    return F.date_format(ts_or_date, "yyyyMMdd")


def local_time(epoch_s: Column, tz: str) -> Column:
    """Epoch seconds as local wall time text ``yyyy-MM-dd HH:mm:ss`` in
    ``tz``; the repeated hour of a clock change renders twice."""
    return F.date_format(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_s), tz), "yyyy-MM-dd HH:mm:ss"
    )


def local_midnight(day: Column, tz: str) -> Column:
    """Epoch second of 00:00 local time in ``tz`` on a date."""
    return F.unix_seconds(F.to_utc_timestamp(day.cast("timestamp"), tz))
