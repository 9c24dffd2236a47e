"""How many different records the runs delivered, from summaries saved per day.

A summary is a HyperLogLog sketch of the day's record ids and the number of its
records. Sketches have a bounded size and merge without loss, so any span of
days is answered from them, and no record is read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clock import utc_date
from sluice.operators.records import object_column, parse_records
from sluice.session import scratch_dir
from sluice.sources.tables import read_table

#: Base-2 logarithm of a sketch's registers: a standard error of 0.4 %, and at
#: most 64 kB for each object and day.
REGISTERS = 16

SUMMARY = "object string, date date, records bigint, ids binary"


def save_summaries(pages: DataFrame, root: str) -> None:
    """Summarise the records of result pages per object and UTC day of their run.
    An object's day that is in ``pages`` is replaced, so pass all its runs."""
    day = utc_date(F.col("run_at"))
    records = pages.select(object_column(F.col("extract")).alias("object"), day.alias("date"), F.explode_outer(parse_records(F.col("records"), ["Id"])).alias("r"))
    summaries = records.groupBy("object", "date").agg(F.count("r").alias("records"), F.hll_sketch_agg("r.Id", REGISTERS).alias("ids"))
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("object", "date").parquet(root)


def distinct_records(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per object and summarised day, the ``records`` of the ``days`` days that
    end with it, and an estimate of the different ids among them."""
    saved = spark.read.schema(SUMMARY).parquet(root)
    # A day counts in its own window and in those of the days after it.
    ends = F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("day")
    merged = saved.select("object", ends, "records", "ids").groupBy("object", "day").agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("distinct_ids")
    )
    return merged.join(saved.select("object", F.col("date").alias("day")), ["object", "day"], "left_semi")


def weekly_distinct_records(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Summarise all exported runs and report each trailing week."""
    root = root or scratch_dir(spark, "summaries")
    columns = ("extract", "run_at", "records")
    save_summaries(reduce(DataFrame.union, (read_table(spark, tables_dir, t).select(*columns) for t in ("result_pages", "cursor_pages"))), root)
    return distinct_records(spark, root)
