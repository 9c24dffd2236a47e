"""Time helpers that do not depend on the session time zone.

A ``TIMESTAMP`` value is an instant stored as UTC microseconds. Local dates
and wall clocks are computed from those microseconds and an explicit zone,
so a job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text form of record times in exported results and landed files, e.g.
# 2024-06-16T07:22:51.364+0000; one to six fraction digits are accepted.
API_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]Z"

# Form used when this library writes timestamps into tab-separated files.
TSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ"

# Run log stamp: 24-hour time, then day-month-year.
STAMP_FORMAT = "HH:mm:ss dd-MM-yyyy"


def as_utc(moment: datetime) -> datetime:
    """Attach UTC to a naive datetime; convert an aware one to UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def local_day(moment: datetime, tz: str = "UTC") -> date:
    """The calendar date of an instant in zone ``tz``."""
    return as_utc(moment).astimezone(ZoneInfo(tz)).date()


def local_midnight(day: date, tz: str = "UTC") -> datetime:
    """The UTC instant at which ``day`` starts in zone ``tz``."""
    return datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).astimezone(timezone.utc)


def epoch_micros(moment: datetime) -> int:
    delta = as_utc(moment) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(moment: datetime) -> Column:
    """A ``TIMESTAMP`` literal for an instant. It folds to a constant, so a
    comparison with a column reaches the Parquet scan as a pushed filter."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def wall_ntz_lit(moment: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal holding the UTC wall clock of an instant."""
    text = as_utc(moment).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def shift_to_zone(ts: Column, tz: str) -> Column:
    """Instant -> timestamp whose UTC fields read as the wall clock in ``tz``."""
    return ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def zoned_date(ts: Column, tz: str) -> Column:
    """Calendar date of an instant column in zone ``tz`` (daylight saving applied)."""
    return utc_date(shift_to_zone(ts, tz))


def wall_clock(ts: Column, tz: str = "UTC") -> Column:
    """``TIMESTAMP_NTZ`` wall clock of an instant column in zone ``tz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(shift_to_zone(ts, tz)), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def format_instant(ts: Column, pattern: str, tz: str = "UTC") -> Column:
    """Format an instant column in zone ``tz``, independent of the session zone."""
    return F.date_format(wall_clock(ts, tz), pattern)


def run_stamp(ts: Column, tz: str = "UTC") -> Column:
    """``HH:mm:ss dd-MM-yyyy`` stamp for run logs, seconds truncated."""
    return format_instant(ts, STAMP_FORMAT, tz)


def api_time(text: Column) -> Column:
    """Parse service time text such as ``2024-06-16T07:22:51.364+0000`` into an
    instant; text that does not parse gives null."""
    return F.try_to_timestamp(text, F.lit(API_TIME_FORMAT))


def stamp_now(tz: str = "UTC") -> str:
    """Current time as a run-log stamp (driver side, for run reports)."""
    return datetime.now(timezone.utc).astimezone(ZoneInfo(tz)).strftime("%H:%M:%S %d-%m-%Y")


def days(n: int) -> timedelta:
    return timedelta(days=n)
