"""Full dumps that land as one file and are refined whole."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.typing import declared_types
from sluice.plans.refine import read_refined, refine_day
from sluice.session import scratch_dir
from sluice.sinks.files import hadoop_path, join_files, replace_file, store_of
from sluice.sinks.tsv import write_tsv
from sluice.sources.landing import day_folder_files, list_landing
from sluice.sources.tables import read_table

DUMP = "query_survey_task"


def land_as_one_file(df: DataFrame, root: str, extract: str, day: date) -> str:
    """Land ``df`` as ``<root>/<extract>/YYYY/MM/DD/<extract>.csv`` and return its
    path. An earlier file stays until the new one is complete.

    On a file system that the executors share, several tasks write the rows and put
    them in their places in the file. Other stores take a file from one writer only,
    so there one task streams all rows."""
    spark, folder = df.sparkSession, scratch_dir(df.sparkSession, "dump")
    store = store_of(spark, folder)
    found = lambda name: sorted(f.getPath().toUri().getPath() for f in store.globStatus(hadoop_path(spark, f"{folder}/{name}/part-*")))
    if store.getUri().getScheme() == "file":
        write_tsv(df.limit(0), f"{folder}/header")
        write_tsv(df, f"{folder}/rows", max_records_per_file=0, header=False)
        whole = f"{hadoop_path(spark, folder).toUri().getPath()}/{extract}.csv"
        join_files(spark, found("header") + found("rows"), whole)
    else:
        write_tsv(df.coalesce(1), f"{folder}/rows", max_records_per_file=0)
        (whole,) = found("rows")
    target = f"{root.rstrip('/')}/{extract}/{day:%Y/%m/%d}/{extract}.csv"
    replace_file(spark, store.makeQualified(hadoop_path(spark, whole)).toString(), target)
    store.delete(hadoop_path(spark, folder), True)  # the parts, written above
    return target


def refine_full_dump(spark: SparkSession, tables_dir: str, day: date = date(2024, 6, 19), lake_root: str | None = None) -> DataFrame:
    """Land all survey tasks, soft-deleted ones included, as one file, refine it
    into the day's partition and read that back."""
    root = (lake_root or scratch_dir(spark, "lake")).rstrip("/")
    tasks = read_table(spark, tables_dir, "crm_tasks")
    land_as_one_file(tasks, f"{root}/landing", DUMP, day)
    files = day_folder_files(list_landing(spark, f"{root}/landing", f"{DUMP}/{day:%Y/%m/%d}/*", with_content=False))
    types = declared_types(spark, tables_dir, (("survey_task", "crm_tasks"),))
    if failed := refine_day(spark, files, f"{root}/refined", day, types).where("status = 'failed'").first():
        raise RuntimeError(f"refining {DUMP} failed: {failed['error']}")
    rows = read_refined(spark, f"{root}/refined/{DUMP}").where(f"year = '{day:%Y}' and month = '{day:%m}' and day = '{day:%d}'")
    return rows.select(*(c for c in tasks.columns if c in rows.columns))
