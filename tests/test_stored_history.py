"""Full dumps in one file, history stored by time, and saved summaries."""

import json
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sluice.operators.records import object_column
from sluice.plans.dumps import land_as_one_file, refine_full_dump
from sluice.plans.history import read_days, refined_history_by_time, write_by_time
from sluice.plans.volumes import distinct_records, save_summaries, weekly_distinct_records
from sluice.sinks.files import hadoop_path, replace_file, store_of
from sluice.sinks.tsv import read_tsv, write_tsv
from sluice.sources.tables import read_table


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_a_dump_is_refined_unchanged(spark, tables, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for _ in range(2):  # a rerun replaces the day
            got = refine_full_dump(spark, tables, lake_root=scratch)
        tasks = read_table(spark, tables, "crm_tasks").drop("attributes")
        empty_as_null = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name) for f in tasks.schema]
        want = tasks.select(*empty_as_null)
        assert got.dtypes == want.dtypes and got.count() == want.count()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    landed = os.listdir(f"{scratch}/landing/query_survey_task/2024/06/19")
    assert [f for f in landed if not f.startswith(".")] == ["query_survey_task.csv"]


def test_several_tasks_write_a_dump_of_one_file(spark, scratch):
    target = f"{scratch}/numbers/2024/06/19/numbers.csv"
    write_tsv(spark.range(9).coalesce(1), f"{scratch}/earlier")  # has checksums, which do not fit the new file
    (earlier,) = store_of(spark, scratch).globStatus(hadoop_path(spark, f"{scratch}/earlier/part-*"))
    replace_file(spark, earlier.getPath().toString(), target)
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    numbers = spark.range(0, 100, 1, 4).select("id", task("id").alias("task"), F.lit('a "b"\n\tc').alias("text"))
    assert land_as_one_file(numbers, scratch, "numbers", date(2024, 6, 19)) == target
    rows = read_tsv(spark, target).collect()
    assert [(r["id"], r["text"]) for r in rows] == [(str(i), 'a "b"\n\tc') for i in range(100)]
    assert len({r["task"] for r in rows}) == 4
    land_as_one_file(numbers.where("id < 0"), scratch, "numbers", date(2024, 6, 19))
    with open(target) as file:
        assert file.read() == "id\ttask\ttext\n"


def test_days_lie_together_in_few_files(spark, tables):
    rows = refined_history_by_time(spark, tables).collect()
    days = Counter(r[0] for r in read_table(spark, tables, "crm_tasks").select(F.to_date("LastModifiedDate")).collect())
    assert {r["day"]: r["row_count"] for r in rows} == days
    (total,) = {r["files_total"] for r in rows}
    assert total >= 20 and sum(r["files"] for r in rows) < len(days) + total


def test_a_day_opens_a_small_share_of_a_year(spark, scratch):
    start = datetime(2023, 1, 1, tzinfo=timezone.utc)
    # made-up load: one day of the year has a third of all rows
    times = [start + timedelta(hours=i % 8760, seconds=i) for i in range(20_000)] + [start + timedelta(days=90, seconds=5 * i) for i in range(10_000)]
    write_by_time(spark.createDataFrame([(i, t) for i, t in enumerate(times)] + [(-1, None)], "n int, LastModifiedDate timestamp"), scratch)
    files = spark.read.parquet(f"{scratch}/data").select("n", F.col("_metadata.file_path").alias("file"))
    sizes = Counter(r["file"] for r in files.collect())
    assert len(sizes) >= 20 and max(sizes.values()) <= sum(sizes.values()) / 10
    day = date(2023, 7, 4)
    found = read_days(spark, scratch, day, day)
    assert sorted(r["n"] for r in found.collect()) == [i for i, t in enumerate(times) if t.date() == day]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_span" in plan
    opened = spark.read.parquet(f"{scratch}/spans").where(F.lit(day).between(F.to_date("first"), F.to_date("last"))).count()
    assert opened <= 2


def test_summaries_estimate_every_week(spark, data_root, scratch):
    tables = f"{data_root}/sf0.1"
    ids, records = defaultdict(set), Counter()
    for table in ("result_pages", "cursor_pages"):
        rows = read_table(spark, tables, table).select(object_column(F.col("extract")), F.to_date("run_at"), "records").collect()
        for name, day, text in rows:
            found = json.loads(text)
            records[name, day] += len(found)
            ids[name, day] |= {r["Id"] for r in found}
    got = {(r["object"], r["day"]): r for r in weekly_distinct_records(spark, tables, scratch).collect()}
    assert got.keys() == records.keys()
    for (name, day), row in got.items():
        week = [(name, day - timedelta(days=i)) for i in range(7)]
        exact = len(set().union(*(ids.get(k, set()) for k in week)))
        assert row["records"] == sum(records.get(k, 0) for k in week)
        assert abs(row["distinct_ids"] - exact) <= 0.05 * exact
    # a day that is run again replaces its summary, and other spans can be asked for
    pages = read_table(spark, tables, "result_pages")
    again = spark.createDataFrame([pages.orderBy("run_at", "locator").first()], pages.schema)
    name, day, text = again.select(object_column(F.col("extract")), F.to_date("run_at"), "records").first()
    save_summaries(again, scratch)
    alone = {(r["object"], r["day"]): r["records"] for r in distinct_records(spark, scratch, days=1).collect()}
    assert alone == dict(records) | {(name, day): len(json.loads(text))}
