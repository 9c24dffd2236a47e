"""Alarms for daily extracts that have not landed when their day ends.

The landing zone's listing is read as a stream. Every micro-batch moves the clock
to the latest write time it brings and raises the alarms of all deadlines passed
by then, so an extract that never lands is reported too. Files and alarms are
kept in tables with a folder for each batch, which a replay overwrites: no alarm
is lost or raised twice over restarts, and a later file withdraws none.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.clock import local_midnight
from sluice.sinks.files import make_folder
from sluice.sources.landing import day_folder_files
from sluice.streaming import MAX_FILE_AGE

LISTING = "path string, modificationTime timestamp, length bigint"
_ARRIVED = "extract string, day date, modificationTime timestamp"
ALARMS = "extract string, day date, deadline timestamp"


def expected_files(spark: SparkSession, extracts: Iterable[str], first: date, last: date, tz: str) -> DataFrame:
    """One row per extract and day, with the midnight in ``tz`` that ends it."""
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    rows = [(e, d, local_midnight(d + timedelta(days=1), tz)) for e in extracts for d in days]
    return spark.createDataFrame(rows, ALARMS)


def _stored(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    make_folder(spark, f"{root}/{name}")
    return spark.read.schema(f"{schema}, batch bigint").parquet(f"{root}/{name}")


def raise_alarms(expected: DataFrame, root: str, now: datetime, batch_id: int) -> None:
    """Store an alarm for each deadline passed by ``now`` without a file in time,
    unless an earlier batch has raised it."""
    spark = expected.sparkSession
    arrived = _stored(spark, root, "arrived", _ARRIVED).where(F.col("batch") <= batch_id)
    in_time = arrived.groupBy("extract", "day").agg(F.min("modificationTime").alias("first"))
    before = _stored(spark, root, "alarms", ALARMS).where(F.col("batch") != batch_id).select("extract", "day")
    due = expected.where(F.col("deadline") <= F.lit(now)).join(in_time, ["extract", "day"], "left")
    late = due.where(F.col("first").isNull() | (F.col("first") >= F.col("deadline"))).drop("first")
    late.join(before, ["extract", "day"], "left_anti").write.mode("overwrite").parquet(f"{root}/alarms/batch={batch_id}")


def start_overdue_stream(
    spark: SparkSession, source_glob: str, root: str, checkpoint: str, expected: DataFrame, zone: str = "", available_now: bool = True
) -> StreamingQuery:
    """Watch a listing that arrives as Parquet files in the order of write times.
    Only files with data directly in a day folder of ``zone`` count."""
    files = (
        spark.readStream.schema(T.StructType.fromDDL(LISTING)).options(maxFilesPerTrigger=100, maxFileAge=MAX_FILE_AGE).parquet(source_glob)
    )

    def watch(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("modificationTime")).first()[0]
        found = day_folder_files(batch.where("length > 0"), zone).groupBy("extract", "day").agg(F.min("modificationTime").alias("modificationTime"))
        found.write.mode("overwrite").parquet(f"{root}/arrived/batch={batch_id}")
        if now is not None:
            raise_alarms(expected, root, now, batch_id)

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alarms(spark: SparkSession, root: str) -> DataFrame:
    """All alarms raised so far."""
    return _stored(spark, root, "alarms", ALARMS).drop("batch")
