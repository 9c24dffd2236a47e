"""Keep a current snapshot of records up to date from a stream of result pages.

The newest version per (object, Id) -- greatest LastModifiedDate, ties to
the later run -- is kept by a streaming aggregation; in update mode each
micro-batch emits only the keys it changed. A batch appends those to the
snapshot's changes, in a folder of its own number that a replay overwrites;
it never rewrites what earlier batches stored. Readers take the newest version
of each key from all changes, so the order of batches does not matter, and
:func:`compact_snapshot` folds the changes into one table now and then.
Deleted versions are kept (flagged) so that an older copy arriving later
cannot bring a record back; readers filter them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.records import explode_records, newest_versions, object_column
from sluice.sinks.versions import read_version, write_version
from sluice.streaming import MAX_FILE_AGE

SNAPSHOT_OBJECTS = ("contact", "account", "survey_answer")
CHANGES_SCHEMA = "object string, Id string, LastModifiedDate timestamp, run_at timestamp, IsDeleted boolean, batch bigint"


def newest_per_key(pages: DataFrame) -> DataFrame:
    recs = explode_records(pages, ["Id", "IsDeleted", "LastModifiedDate"], keep=("extract", "run_at"))
    recs = recs.select(object_column(F.col("extract")).alias("object"), "Id", "LastModifiedDate", "run_at", "IsDeleted")
    return newest_versions(recs.where(F.col("object").isin(*SNAPSHOT_OBJECTS)))


def _all_versions(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The compacted snapshot, if any, and the changes of all batches."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{snapshot_root}/changes")
    base = read_version(spark, f"{snapshot_root}/compacted")
    if base is None:
        return changes
    # Changes up to the batch that was compacted last are in the table already.
    folded = base.agg(F.max("batch")).first()[0]
    return base.unionByName(changes.where(F.col("batch") > F.lit(folded)) if folded is not None else changes)


def compact_snapshot(spark: SparkSession, snapshot_root: str) -> None:
    """Fold all changes so far into one table, from which later reads start.
    The table is replaced as a whole: a run that breaks off changes nothing."""
    versions = _all_versions(spark, snapshot_root)
    last = versions.agg(F.max("batch")).first()[0]
    if last is not None:
        newest = newest_versions(versions.where(F.col("batch") <= last)).withColumn("batch", F.lit(last))
        write_version(newest, f"{snapshot_root}/compacted", partition_by=("object",))


def start_snapshot_stream(
    spark: SparkSession,
    source_glob: str,
    schema: T.StructType,
    snapshot_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    pages = (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE)
        .parquet(source_glob)
        .select("extract", "run_at", "records")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{snapshot_root}/changes/batch={batch_id}")

    writer = newest_per_key(pages).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_snapshot(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """Records whose current version is not deleted."""
    newest = newest_versions(_all_versions(spark, snapshot_root))
    return newest.where(~F.col("IsDeleted").eqNullSafe(True)).select("object", "Id", "LastModifiedDate", "run_at")
