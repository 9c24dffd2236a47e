"""User SQL with period keywords, runs published as a whole, and alarms for
extracts that do not land."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import local_midnight
from sluice.functions.periods import day_range
from sluice.functions.sql_periods import DATE_KEYWORDS, register_periods
from sluice.plans.publish import land_run, publish_run, published, read_published
from sluice.plans.user_sql import ORDER_ACTIVITY_SQL, land_query, user_sql_periods
from sluice.sources.tables import catalog_frames
from sluice.streaming.overdue import alarms, expected_files, raise_alarms, start_overdue_stream
from tests.oracle import assert_same

NOON = datetime(2024, 3, 31, 12, tzinfo=timezone.utc)  # the clocks go forward in Amsterdam


@pytest.mark.parametrize("tz", ["UTC", "Europe/Amsterdam"])
def test_every_keyword_compares_like_its_range(spark, tz):
    register_periods(spark, NOON, tz)
    edges = set()
    for keyword in DATE_KEYWORDS:
        days = day_range(keyword, NOON, 3 if keyword == "LAST_N_DAYS" else None, tz, bounds="documented")
        edges |= {days.start, days.end}
    times = [local_midnight(d, tz) + timedelta(microseconds=k) for d in edges for k in (-1, 0, 1)] + [None]
    rows = spark.createDataFrame([(t, t and t.astimezone(timezone.utc).date()) for t in times], "t timestamp, d date")
    for keyword in DATE_KEYWORDS:
        n = ", 3" if keyword == "LAST_N_DAYS" else ""
        days = day_range(keyword, NOON, 3 if n else None, tz, bounds="documented")
        for kind, column, start, end in (("", "t", local_midnight(days.start, tz), local_midnight(days.end, tz)), ("date_", "d", days.start, days.end)):
            asked = {c: f"{kind}{c}_{keyword.lower()}({column}{n})" for c in ("in", "before", "from", "after", "until")}
            for row in rows.selectExpr(column, *(f"{call} AS {c}_" for c, call in asked.items())).collect():
                v = row[0].replace(tzinfo=timezone.utc) if isinstance(row[0], datetime) else row[0]
                want = (None,) * 5 if v is None else (start <= v < end, v < start, v >= start, v >= end, v < end)
                assert tuple(row)[1:] == want, (keyword, v)


def test_user_text_lands_and_unknown_keywords_do_not(spark, tables, scratch):
    got = user_sql_periods(spark, tables, landing_root=scratch)
    assert_same(got, tables, ORDER_ACTIVITY_SQL)
    assert os.path.isdir(f"{scratch}/query_order_activity/2024/06/19")
    with pytest.raises(AnalysisException):
        land_query(spark, tables, "query_wrong", "SELECT Id FROM contact WHERE in_last_moon(LastModifiedDate)", landing_root=scratch)
    assert not os.path.exists(f"{scratch}/query_wrong")
    plan = spark.sql("SELECT Id FROM survey_task WHERE in_last_month(LastModifiedDate)")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(LastModifiedDate" in plan


def test_runs_appear_whole_or_not_at_all(spark, tables, scratch):
    entries = [(obj, df) for obj, _, df in catalog_frames(spark, tables)]
    columns = [("Id", T.StringType())]
    seen = lambda: sorted((r["day"], r["extract"], r["Id"]) for r in read_published(spark, scratch, columns).collect())
    day = date(2024, 6, 17)
    assert seen() == []
    landed = land_run(spark, entries, day, scratch)
    assert seen() == []  # landed, not published
    publish_run(spark, landed, day, scratch)
    first = seen()
    assert len({e for _, e, _ in first}) > 3 and published(spark, scratch).count() == 6
    broken = [*entries[:2], ("contact", entries[3][1].withColumn("Phone", F.raise_error(F.lit("cut off")).cast("string")))]
    with pytest.raises(RuntimeError, match="query_contact_YESTERDAY"):
        publish_run(spark, land_run(spark, broken, date(2024, 6, 18), scratch), date(2024, 6, 18), scratch)
    assert seen() == first
    publish_run(spark, land_run(spark, entries, day, scratch), day, scratch)  # a rerun takes the first one's place
    assert seen() == first


def test_an_alarm_is_raised_once_for_each_missing_file(spark, scratch):
    at = lambda d, h: datetime(2024, 6, d, h, tzinfo=timezone.utc)
    waves = [
        [("zone/a/2024/06/01/x.csv", at(1, 5), 9), ("zone/b/2024/06/01/x.csv", at(1, 6), 0), ("zone/a/2024/06/02/deep/x.csv", at(1, 7), 9)],
        [("zone/b/2024/06/01/late.csv", at(2, 1), 9), ("zone/a/2024/06/02/x.csv", at(2, 21), 9)],
        [("zone/b/2024/06/02/x.csv", at(2, 22), 9)],  # midnight in Amsterdam: too late
        [],
    ]
    expected = expected_files(spark, ["a", "b", "never"], date(2024, 6, 1), date(2024, 6, 2), "Europe/Amsterdam")
    counts = []
    for n, wave in enumerate(waves):
        spark.createDataFrame(wave, "path string, modificationTime timestamp, length bigint").coalesce(1).write.parquet(f"{scratch}/in/wave={n}")
        start_overdue_stream(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/checkpoint", expected, "zone").awaitTermination()
        counts.append(alarms(spark, f"{scratch}/state").count())
    assert counts == [0, 2, 4, 4]
    for batch in (1000, 1001):
        raise_alarms(expected, f"{scratch}/state", at(9, 0), batch)
    found = [(r["extract"], r["day"].day, r["deadline"].replace(tzinfo=timezone.utc)) for r in alarms(spark, f"{scratch}/state").collect()]
    assert sorted(found) == [("b", 1, at(1, 22)), ("b", 2, at(2, 22)), ("never", 1, at(1, 22)), ("never", 2, at(2, 22))]
