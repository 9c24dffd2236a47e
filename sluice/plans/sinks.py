"""Landing and refined-zone writes checked by reading them back.

Each job writes a table (or a period selection of it) with the library's
sinks into a folder of its own and returns what a reader finds there, so
the result shows what the write actually kept: values, types, and which
day folders or partitions a rerun replaced.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clock import local_day
from sluice.functions.periods import apply_period
from sluice.plans.extract import extract_entries
from sluice.session import scratch_dir
from sluice.sinks.parquet import read_partitioned, write_day
from sluice.sinks.tsv import drop_attributes, read_tsv, tsv_schema, write_tsv
from sluice.sources.landing import list_landing, with_folders
from sluice.sources.tables import read_table


def sink_tsv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every task (without ``attributes``) as tab-separated text twice to
    the same place and read it back with the written schema. The second
    write replaces the first; values return exactly, except that empty
    strings return as null."""
    tasks = drop_attributes(read_table(spark, tables_dir, "crm_tasks"))
    path = root or scratch_dir(spark, "tsv")
    write_tsv(tasks, path)
    write_tsv(tasks, path)
    return read_tsv(spark, path, schema=tsv_schema(tasks))


def _utc_noon(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)


def sink_tsv_dated(
    spark: SparkSession,
    tables_dir: str,
    run_days: tuple[date, ...] = (date(2024, 6, 18), date(2024, 6, 19), date(2024, 6, 19)),
    landing_root: str | None = None,
) -> DataFrame:
    """Land yesterday's changed tasks for each run day in turn (a day may be
    run twice), then count the data rows found in each day folder."""
    root = landing_root or scratch_dir(spark, "landing")
    tasks = read_table(spark, tables_dir, "crm_tasks")
    for day in run_days:
        extract_entries(spark, [("survey_task", tasks)], "YESTERDAY", _utc_noon(day), root)
    files = with_folders(list_landing(spark, root, "query_survey_task_YESTERDAY/*/*/*/*", with_content=False))
    day_paths = files.select(F.concat_ws("/", "year", "month", "day_of_month").alias("day_path")).distinct().collect()
    parts = []
    for r in sorted(day_paths, key=lambda r: r["day_path"]):
        rows = read_tsv(spark, f"{root}/query_survey_task_YESTERDAY/{r['day_path']}/")
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(r["day_path"]).alias("day_path"), "row_count"))
    if not parts:
        return spark.createDataFrame([], "day_path string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sink_parquet_daily(
    spark: SparkSession,
    tables_dir: str,
    run_days: tuple[date, ...] = (date(2024, 6, 18), date(2024, 6, 19), date(2024, 6, 19)),
    refined_root: str | None = None,
) -> DataFrame:
    """Write each run day's batch (tasks changed the day before) into that
    day's partition, rerunning the last day, and count rows per partition
    read back."""
    root = refined_root or scratch_dir(spark, "refined")
    tasks = drop_attributes(read_table(spark, tables_dir, "crm_tasks"))
    for day in run_days:
        batch = apply_period(tasks, "YESTERDAY", _utc_noon(day))
        write_day(batch, root, local_day(_utc_noon(day)))
    return read_partitioned(spark, root).groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("row_count")
    )
