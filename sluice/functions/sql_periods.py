"""Period keywords inside SQL text.

:func:`register_periods` defines SQL functions for one run, named after a
comparison and a keyword: ``in_last_month(LastModifiedDate)``,
``before_this_week(...)``, ``from_today(...)``, ``after_yesterday(...)``,
``in_last_n_days(LastModifiedDate, 30)``. Functions for date columns start with
``date_``: ``date_in_last_month(CloseDate)``. They may stand wherever a condition
may, on columns of any joined table. Spark puts their definition in their place,
so bounds are literals and reach the scan, and a keyword that does not exist is
an error before a query runs.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from sluice.functions.periods import KEYWORDS, day_range

#: What each comparison asks of a value ``t``, for a period from ``{start}`` up to ``{end}``.
COMPARISONS = {
    "in": "t >= {start} AND t < {end}",  # =
    "before": "t < {start}",  # <
    "from": "t >= {start}",  # >=
    "after": "t >= {end}",  # >
    "until": "t < {end}",  # <=
}

DATE_KEYWORDS = tuple(k for k in KEYWORDS if k not in ("FULL", "DELETED"))


def _day(day: date) -> str:
    return f"DATE'{day:%Y-%m-%d}'"


def register_periods(spark: SparkSession, as_of: datetime, tz: str = "UTC", week_start: str = "MON") -> None:
    """Define the period functions of a run at ``as_of`` in the session. Bounds
    are those that the keywords are documented to mean. A later call replaces
    them. Null is in no period, nor before or after one."""

    def midnight(day: str) -> str:
        """The instant a day starts in ``tz``, whatever the session's zone."""
        return f"to_utc_timestamp(timestamp_micros(unix_date({day}) * 86400000000L), '{tz}')"

    for keyword in DATE_KEYWORDS:
        with_n = keyword == "LAST_N_DAYS"
        days = day_range(keyword, as_of, 0 if with_n else None, tz, week_start, bounds="documented")
        start = f"date_sub({_day(days.start)}, n)" if with_n else _day(days.start)
        for name, condition in COMPARISONS.items():
            for prefix, kind, bound in (("", "TIMESTAMP", midnight), ("date_", "DATE", str)):
                spark.sql(
                    f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}_{keyword.lower()}(t {kind}{', n INT' * with_n}) "
                    f"RETURNS BOOLEAN RETURN {condition.format(start=bound(start), end=bound(_day(days.end)))}"
                )
