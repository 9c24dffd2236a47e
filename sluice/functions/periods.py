"""Relative periods: FULL, DELETED and seven calendar keywords.

A run has one ``as_of`` instant and one zone ``tz``. With ``D`` the local
date of ``as_of``, ``W`` the latest week-start day on or before ``D`` and
``M`` the first day of ``D``'s month, every bound is the local midnight that
starts a day. Two readings are offered:

``bounds="coded"`` (default) -- the comparisons the extract job has always
sent to the service:

=============  ==================================
YESTERDAY      ``[D-1, D)``
TODAY          from ``D`` on (future rows included)
LAST_N_DAYS:N  ``[D-N, D+1)``
THIS_WEEK      before ``W``
LAST_WEEK      from ``W`` on
THIS_MONTH     before ``M``
LAST_MONTH     ``CloseDate`` on or after ``M``
=============  ==================================

``bounds="documented"`` -- the bounded ranges the keywords are documented
to mean: TODAY ``[D, D+1)``, THIS_WEEK ``[W, W+7)``, LAST_WEEK
``[W-7, W)``, THIS_MONTH ``[M, next M)``, LAST_MONTH ``CloseDate`` in
``[previous M, M)``; YESTERDAY and LAST_N_DAYS read the same either way.

DELETED keeps ``IsDeleted`` true rows, FULL keeps everything. A null period
column never matches. Bounds are computed once on the driver and compared
with the bare column, so they fold to literals and are pushed to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import instant_lit, local_day, local_midnight, wall_ntz_lit

KEYWORDS = (
    "FULL",
    "DELETED",
    "YESTERDAY",
    "TODAY",
    "LAST_N_DAYS",
    "THIS_WEEK",
    "LAST_WEEK",
    "THIS_MONTH",
    "LAST_MONTH",
)

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

DELETED_COLUMN = "IsDeleted"
CLOSE_COLUMN = "CloseDate"


@dataclass(frozen=True)
class Range:
    """Half-open range of local days ``[start, end)``; ``None`` is unbounded.

    ``on_close`` marks ranges that apply to the close date column."""

    start: date | None
    end: date | None
    on_close: bool = False


def validate(keyword: str, n: int | None = None) -> str:
    """Check a keyword and its day count; raise ``ValueError`` before any work."""
    key = keyword.upper() if isinstance(keyword, str) else keyword
    if key not in KEYWORDS:
        raise ValueError(f"unknown period keyword {keyword!r}; expected one of {', '.join(KEYWORDS)}")
    if key == "LAST_N_DAYS":
        if n is None or isinstance(n, bool) or not isinstance(n, int) or n < 0:
            raise ValueError(f"LAST_N_DAYS needs a non-negative whole number of days, got {n!r}")
    return key


def week_start_day(day: date, week_start: str = "MON") -> date:
    """The latest ``week_start`` weekday on or before ``day``."""
    first = WEEKDAYS.index(week_start.upper()[:3])
    return day - timedelta(days=(day.weekday() - first) % 7)


def _month_start(day: date, months: int = 0) -> date:
    index = day.year * 12 + day.month - 1 + months
    return date(index // 12, index % 12 + 1, 1)


def day_range(
    keyword: str,
    as_of: datetime,
    n: int | None = None,
    tz: str = "UTC",
    week_start: str = "MON",
    bounds: str = "coded",
) -> Range | None:
    """The local-day range a keyword selects, or ``None`` for FULL and DELETED."""
    key = validate(keyword, n)
    if bounds not in ("coded", "documented"):
        raise ValueError(f"bounds must be 'coded' or 'documented', got {bounds!r}")
    d = local_day(as_of, tz)
    w = week_start_day(d, week_start)
    m = _month_start(d)
    one = timedelta(days=1)
    if key in ("FULL", "DELETED"):
        return None
    if key == "YESTERDAY":
        return Range(d - one, d)
    if key == "LAST_N_DAYS":
        return Range(d - timedelta(days=n), d + one)
    coded = bounds == "coded"
    if key == "TODAY":
        return Range(d, None) if coded else Range(d, d + one)
    if key == "THIS_WEEK":
        return Range(None, w) if coded else Range(w, w + 7 * one)
    if key == "LAST_WEEK":
        return Range(w, None) if coded else Range(w - 7 * one, w)
    if key == "THIS_MONTH":
        return Range(None, m) if coded else Range(m, _month_start(d, 1))
    # LAST_MONTH
    return Range(m, None, True) if coded else Range(_month_start(d, -1), m, True)


def _bound(day: date, dtype: T.DataType, tz: str) -> Column:
    if isinstance(dtype, T.DateType):
        return F.lit(day)
    midnight = local_midnight(day, tz)
    if isinstance(dtype, T.TimestampNTZType):
        return wall_ntz_lit(midnight)
    return instant_lit(midnight)


def range_condition(column: Column, dtype: T.DataType, rng: Range, tz: str = "UTC") -> Column:
    """``start <= column < end`` with null-safe semantics (null never matches)."""
    cond = column.isNotNull()
    if rng.start is not None:
        cond = cond & (column >= _bound(rng.start, dtype, tz))
    if rng.end is not None:
        cond = cond & (column < _bound(rng.end, dtype, tz))
    return cond


def has_column(df: DataFrame, name: str) -> bool:
    """Exact, case-sensitive column test."""
    return name in df.columns


def period_condition(
    df: DataFrame,
    keyword: str,
    as_of: datetime,
    column: str = "LastModifiedDate",
    n: int | None = None,
    tz: str = "UTC",
    week_start: str = "MON",
    bounds: str = "coded",
    close_column: str = CLOSE_COLUMN,
) -> Column | None:
    """The predicate for a period on ``df``; ``None`` means no condition (FULL).

    A frame without the period's date column (only some objects have a close
    date for LAST_MONTH) has no match, as if the column were null. Raises
    ``LookupError`` for DELETED when there is no ``IsDeleted``."""
    key = validate(keyword, n)
    if key == "FULL":
        return None
    if key == "DELETED":
        if not has_column(df, DELETED_COLUMN):
            raise LookupError(f"no {DELETED_COLUMN} column")
        return F.col(DELETED_COLUMN).eqNullSafe(True)
    rng = day_range(key, as_of, n, tz, week_start, bounds)
    name = close_column if rng.on_close else column
    if not has_column(df, name):
        return F.lit(False)
    return range_condition(F.col(name), df.schema[name].dataType, rng, tz)


def apply_period(df: DataFrame, keyword: str, as_of: datetime, **options) -> DataFrame:
    """``df`` restricted to a period (see :func:`period_condition`)."""
    cond = period_condition(df, keyword, as_of, **options)
    return df if cond is None else df.where(cond)


def extract_name(object_name: str, keyword: str) -> str:
    """``query_<object>_<KEYWORD>``; a full dump has no suffix and N is not named."""
    key = validate(keyword, 0 if str(keyword).upper() == "LAST_N_DAYS" else None)
    return f"query_{object_name}" if key == "FULL" else f"query_{object_name}_{key}"


def extract_name_of(object_name: Column, keyword: Column) -> Column:
    """:func:`extract_name` of columns; keywords must be known ones."""
    return F.concat_ws("_", F.lit("query"), object_name, F.nullif(keyword, F.lit("FULL")))
