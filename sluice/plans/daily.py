"""The daily run end to end: extract, land, refine, read back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clock import local_day
from sluice.operators.typing import declared_types
from sluice.plans import REPORT_AS_OF
from sluice.plans.extract import extract_entries
from sluice.plans.refine import read_refined, refine_day
from sluice.session import scratch_dir
from sluice.sources.landing import day_folder_files, list_landing
from sluice.sources.tables import read_table

EXTRACT = "query_survey_task_YESTERDAY"


def daily_sync(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    tz: str = "UTC",
    lake_root: str | None = None,
) -> DataFrame:
    """Land the tasks changed yesterday under the run day's folder, refine that
    day's landed files into the run day's Parquet partition, and read the
    refined rows back.

    The landing listing is narrowed to the run day by a path glob, so only
    that day's folders are listed; the refined types are the task table's
    own, so every column keeps its type through both zones.
    """
    root = (lake_root or scratch_dir(spark, "lake")).rstrip("/")
    landing, refined = f"{root}/landing", f"{root}/refined"
    tasks = read_table(spark, tables_dir, "crm_tasks")
    report = extract_entries(spark, [("survey_task", tasks)], "YESTERDAY", as_of, landing, tz=tz).first()
    if report["status"] == "failed":
        raise RuntimeError(f"landing {EXTRACT} failed: {report['error']}")
    d = local_day(as_of, tz)
    files = day_folder_files(list_landing(spark, landing, f"*/{d:%Y/%m/%d}/*"))
    types = declared_types(spark, tables_dir, (("survey_task", "crm_tasks"),))
    refined_report = refine_day(spark, files, refined, d, types, tz=tz).where("status = 'failed'").first()
    if refined_report is not None:
        raise RuntimeError(f"refining {refined_report['extract']} failed: {refined_report['error']}")
    columns = ["Id", "IsDeleted", "LastModifiedDate"]
    if report["status"] == "empty":
        parts = {"year": f"{d:%Y}", "month": f"{d:%m}", "day": f"{d:%d}"}
        return tasks.limit(0).select(*columns, *(F.lit(v).alias(k) for k, v in parts.items()))
    day = (F.col("year") == f"{d:%Y}") & (F.col("month") == f"{d:%m}") & (F.col("day") == f"{d:%d}")
    return read_refined(spark, f"{refined}/{EXTRACT}").where(day).select(*columns, "year", "month", "day")
