"""Run reports: one row per extract or refined partition of a run."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import stamp_now

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("extract", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("finished_at", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass
class Timer:
    """Wall-clock seconds of one extract, started on creation."""

    started: float = field(default_factory=time.perf_counter)

    def seconds(self) -> float:
        return max(0.0, time.perf_counter() - self.started)


def report_row(extract, status, row_count, path, timer: Timer, error=None, tz="UTC") -> tuple:
    return (extract, status, row_count, path, stamp_now(tz), timer.seconds(), error)


def report_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """The report rows as a DataFrame (one row per extract, never data rows)."""
    return spark.createDataFrame(rows, schema)


def save_report(report: DataFrame, reports_root: str, as_of_text: str) -> str:
    """Append a run's report under ``reports_root/run=<as_of>/`` so totals can
    be computed over many runs later; rerunning the same run replaces it."""
    path = f"{reports_root.rstrip('/')}/run={as_of_text}"
    report.write.mode("overwrite").parquet(path)
    return path


def read_reports(spark: SparkSession, reports_root: str) -> DataFrame:
    return spark.read.parquet(reports_root)


def run_totals(reports: DataFrame) -> DataFrame:
    """Per extract: runs, total rows and total seconds over saved reports."""
    return reports.groupBy("extract").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("row_count").cast("bigint").alias("total_rows"),
        F.sum("seconds").cast("double").alias("total_seconds"),
    )
