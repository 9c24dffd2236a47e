"""Per-day change counts of a stream of task rows.

Rows arrive in any order and may come long after their day, so the
aggregation keeps a running count per UTC day in the state store with no
watermark: nothing is dropped. The state holds one row per calendar day,
however much data flows through, and every micro-batch writes the small
result table in full (complete mode) as its newest version, so a replayed
batch writes the same table again and readers never miss it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.clock import utc_date
from sluice.sinks.versions import write_version
from sluice.streaming import MAX_FILE_AGE


def changes_per_day(rows: DataFrame) -> DataFrame:
    """Changed and soft-deleted rows per UTC day of ``LastModifiedDate``."""
    return rows.groupBy(utc_date(F.col("LastModifiedDate")).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("IsDeleted").eqNullSafe(True)).alias("deleted"),
    )


def start_changes_stream(
    spark: SparkSession,
    source_glob: str,
    schema: T.StructType,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    rows = (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE)
        .parquet(source_glob)
        .select("LastModifiedDate", "IsDeleted")
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        write_version(batch, out_root)

    writer = (
        changes_per_day(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
