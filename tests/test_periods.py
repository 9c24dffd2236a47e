"""Period predicates at their edges, in both readings."""

import contextlib
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sluice.functions.periods import apply_period, day_range, extract_name, period_condition, week_start_day
from sluice.plans import periods

UTC = timezone.utc
AS_OF = datetime(2024, 6, 19, 12, 0, tzinfo=UTC)  # a Wednesday
US = timedelta(microseconds=1)


def frame(spark, stamps, close=None):
    rows = [
        (i, s, (close[i] if close else None), bool(i % 2))
        for i, s in enumerate(stamps)
    ]
    return spark.createDataFrame(rows, "Id int, LastModifiedDate timestamp, CloseDate date, IsDeleted boolean")


def ids(df):
    return sorted(r["Id"] for r in df.select("Id").collect())


def at(y, m, d, h=0):
    return datetime(y, m, d, h, tzinfo=UTC)


def test_yesterday_bounds_are_half_open(spark):
    start, end = at(2024, 6, 18), at(2024, 6, 19)
    df = frame(spark, [start - US, start, end - US, end, None])
    assert ids(apply_period(df, "YESTERDAY", AS_OF)) == [1, 2]


def test_yesterday_in_amsterdam_uses_local_midnights(spark):
    start = datetime(2024, 6, 17, 22, tzinfo=UTC)
    end = datetime(2024, 6, 18, 22, tzinfo=UTC)
    df = frame(spark, [start - US, start, end - US, end])
    assert ids(apply_period(df, "YESTERDAY", AS_OF, tz="Europe/Amsterdam")) == [1, 2]


def test_result_does_not_depend_on_session_zone(spark):
    df = frame(spark, [at(2024, 6, 18) - US, at(2024, 6, 18), at(2024, 6, 19) - US, at(2024, 6, 19)])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert ids(apply_period(df, "YESTERDAY", AS_OF)) == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_short_day_when_clocks_go_forward():
    rng = day_range("YESTERDAY", datetime(2024, 4, 1, 12, tzinfo=UTC), tz="Europe/Amsterdam")
    assert (rng.start, rng.end) == (date(2024, 3, 31), date(2024, 4, 1))


def test_coded_ranges_on_their_edges(spark):
    d, w, m = at(2024, 6, 19), at(2024, 6, 17), at(2024, 6, 1)
    stamps = [d - US, d, w - US, w, m - US, m, at(2030, 1, 1)]
    df = frame(spark, stamps)
    assert ids(apply_period(df, "TODAY", AS_OF)) == [1, 6]
    assert ids(apply_period(df, "THIS_WEEK", AS_OF)) == [2, 4, 5]
    assert ids(apply_period(df, "LAST_WEEK", AS_OF)) == [0, 1, 3, 6]
    assert ids(apply_period(df, "THIS_MONTH", AS_OF)) == [4]


def test_documented_ranges_on_their_edges(spark):
    d, w, m = at(2024, 6, 19), at(2024, 6, 17), at(2024, 6, 1)
    stamps = [d - US, d, d + timedelta(days=1) - US, d + timedelta(days=1), w - US, w, w + timedelta(days=7), m - US, m]
    df = frame(spark, stamps)
    def doc(key):
        return ids(apply_period(df, key, AS_OF, bounds="documented"))

    assert doc("TODAY") == [1, 2]
    assert doc("THIS_WEEK") == [0, 1, 2, 3, 5]
    assert doc("LAST_WEEK") == [4]
    assert doc("THIS_MONTH") == [0, 1, 2, 3, 4, 5, 6, 8]


@pytest.mark.parametrize("key", ["THIS_WEEK", "LAST_WEEK", "THIS_MONTH"])
def test_coded_and_documented_never_share_rows(spark, tables, key):
    from sluice.sources.tables import read_table

    tasks = read_table(spark, tables, "crm_tasks")
    coded = apply_period(tasks, key, AS_OF).select("Id")
    documented = apply_period(tasks, key, AS_OF, bounds="documented").select("Id")
    assert coded.intersect(documented).count() == 0


def test_last_n_days_includes_today_and_n_zero_is_today(spark):
    df = frame(spark, [at(2024, 6, 17) - US, at(2024, 6, 17), at(2024, 6, 19), at(2024, 6, 20) - US, at(2024, 6, 20)])
    assert ids(apply_period(df, "LAST_N_DAYS", AS_OF, n=2)) == [1, 2, 3]
    assert ids(apply_period(df, "LAST_N_DAYS", AS_OF, n=0)) == [2, 3]


def test_week_start_is_a_parameter():
    assert week_start_day(date(2024, 6, 19), "MON") == date(2024, 6, 17)
    assert week_start_day(date(2024, 6, 19), "SUN") == date(2024, 6, 16)
    assert week_start_day(date(2024, 6, 17), "MON") == date(2024, 6, 17)


def test_last_month_uses_close_date_and_leap_february(spark):
    as_of = datetime(2024, 3, 15, 12, tzinfo=UTC)
    closes = [date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1), date(2024, 1, 31), None]
    df = frame(spark, [at(2020, 1, 1)] * 5, close=closes)
    assert ids(apply_period(df, "LAST_MONTH", as_of)) == [2]
    assert ids(apply_period(df, "LAST_MONTH", as_of, bounds="documented")) == [0, 1]


def test_year_end():
    rng = day_range("YESTERDAY", datetime(2025, 1, 1, 9, tzinfo=UTC))
    assert (rng.start, rng.end) == (date(2024, 12, 31), date(2025, 1, 1))
    rng = day_range("THIS_MONTH", datetime(2024, 12, 31, 9, tzinfo=UTC), bounds="documented")
    assert (rng.start, rng.end) == (date(2024, 12, 1), date(2025, 1, 1))


def test_deleted_and_full(spark):
    df = frame(spark, [at(2024, 1, 1)] * 4)
    assert ids(apply_period(df, "DELETED", AS_OF)) == [1, 3]
    assert ids(apply_period(df, "FULL", AS_OF)) == [0, 1, 2, 3]


def test_bad_keyword_and_negative_n_are_rejected(spark):
    df = frame(spark, [at(2024, 1, 1)])
    with pytest.raises(ValueError):
        apply_period(df, "LAST_YEAR", AS_OF)
    with pytest.raises(ValueError):
        apply_period(df, "LAST_N_DAYS", AS_OF, n=-1)
    with pytest.raises(LookupError):
        period_condition(df.drop("IsDeleted"), "DELETED", AS_OF)


def test_before_inside_after_cover_every_non_null_row_once(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.datetimes(min_value=datetime(2024, 5, 1), max_value=datetime(2024, 7, 31)), min_size=1, max_size=30))
    def check(stamps):
        df = frame(spark, [s.replace(tzinfo=UTC) for s in stamps])
        inside = set(ids(apply_period(df, "LAST_WEEK", AS_OF, bounds="documented")))
        before = set(ids(df.where(F.col("LastModifiedDate") < F.lit(datetime(2024, 6, 10, tzinfo=UTC)))))
        after = set(ids(df.where(F.col("LastModifiedDate") >= F.lit(datetime(2024, 6, 17, tzinfo=UTC)))))
        assert inside | before | after == set(range(len(stamps)))
        assert not (inside & before) and not (inside & after)

    check()


def test_period_bounds_reach_the_parquet_scan(spark, tables):
    from sluice.sources.tables import read_table

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        apply_period(read_table(spark, tables, "crm_tasks"), "YESTERDAY", AS_OF).select("Id").explain("formatted")
    pushed = [line for line in out.getvalue().splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(LastModifiedDate" in pushed[0] and "LessThan(LastModifiedDate" in pushed[0]
    schema = [line for line in out.getvalue().splitlines() if "ReadSchema" in line][0]
    assert "Description" not in schema


def test_extract_names():
    assert extract_name("order", "FULL") == "query_order"
    assert extract_name("order", "LAST_N_DAYS") == "query_order_LAST_N_DAYS"


def test_extract_names_of_all_runs(spark, tables):
    rows = periods.extract_names(spark, tables).collect()
    assert len(rows) > 40 and all(r["extract"] == extract_name(r["object"], r["period"]) for r in rows)
