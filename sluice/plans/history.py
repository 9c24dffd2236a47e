"""An object's refined history, stored so that a short period opens few files.

Rows are cut into spans of time that hold about equally many, whatever the load
of single days. Each span is a partition with one file, and a small table beside
the data says which time it covers, so a reader names the partitions it needs
and Spark opens no others.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clock import instant_lit, local_midnight, utc_date
from sluice.session import scratch_dir
from sluice.sinks.tsv import drop_attributes
from sluice.sources.tables import read_table

SPAN = "_span"


def write_by_time(df: DataFrame, root: str, column: str = "LastModifiedDate", rows_per_file: int = 2_000_000, least_files: int = 24) -> None:
    """Write ``df`` below ``root`` in spans of ``column``. Rows without a time
    are in the first."""
    n = max(least_files, df.count() // rows_per_file + 1)
    spread = df.repartitionByRange(n, column).withColumn(SPAN, F.spark_partition_id())
    spread.sortWithinPartitions(SPAN, column).write.mode("overwrite").partitionBy(SPAN).parquet(f"{root}/data")
    covered = df.sparkSession.read.parquet(f"{root}/data").groupBy(SPAN).agg(F.min(column).alias("first"), F.max(column).alias("last"))
    covered.coalesce(1).write.mode("overwrite").parquet(f"{root}/spans")


def read_days(spark: SparkSession, root: str, first: date, last: date, column: str = "LastModifiedDate", tz: str = "UTC") -> DataFrame:
    """Rows whose ``column`` is on the days ``first`` to ``last`` in ``tz``. Only
    files that hold such times are opened."""
    low, high = (instant_lit(local_midnight(d, tz)) for d in (first, last + timedelta(days=1)))
    spans = spark.read.parquet(f"{root}/spans").where((F.col("last") >= low) & (F.col("first") < high)).select(SPAN).collect()
    rows = spark.read.parquet(f"{root}/data").where(F.col(SPAN).isin([r[0] for r in spans]))
    return rows.where((F.col(column) >= low) & (F.col(column) < high)).drop(SPAN)


def refined_history_by_time(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store all survey tasks by time of change, and count for each day its tasks
    and the files that hold them."""
    root = root or scratch_dir(spark, "history")
    write_by_time(drop_attributes(read_table(spark, tables_dir, "crm_tasks")), root)
    rows = spark.read.parquet(f"{root}/data").select(utc_date(F.col("LastModifiedDate")).alias("day"), SPAN)
    per_file = rows.groupBy("day", SPAN).count()
    days = per_file.where("day is not null").groupBy("day").agg(F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("files"))
    total = spark.read.parquet(f"{root}/spans").select(F.count(F.lit(1)).alias("files_total"))
    return days.crossJoin(F.broadcast(total))  # one row
