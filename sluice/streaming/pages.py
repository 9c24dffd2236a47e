"""Stream exported result documents into a records table.

Documents (one JSON object per file: locator, extract, run_at, totalSize,
done, nextRecordsUrl, records) are read by the file source with a declared
schema. Two queries share the source, each with its own checkpoint:
parsed documents are exploded to one row per record and appended by
Spark's Parquet file sink, whose commit log makes every file count exactly
once across restarts; documents that do not parse go, with their file path
and text, to a quarantine table through the same kind of sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.clock import api_time
from sluice.sources.results import CORE_RECORD, page_schema
from sluice.streaming import MAX_FILE_AGE

CORRUPT = "_corrupt_record"


def document_schema(record: T.StructType = CORE_RECORD) -> T.StructType:
    return T.StructType(page_schema(record, with_run=True).fields + [T.StructField(CORRUPT, T.StringType())])


def read_document_stream(spark: SparkSession, docs_glob: str, max_files_per_trigger: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(document_schema())
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .options(maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE)
        .json(docs_glob)
        .select("*", F.col("_metadata.file_path").alias("file"))
    )


def start_document_streams(
    spark: SparkSession,
    docs_glob: str,
    records_root: str,
    quarantine_root: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the records query and the quarantine query."""
    docs = read_document_stream(spark, docs_glob)
    good = docs.where(F.col(CORRUPT).isNull() & F.col("locator").isNotNull())
    records = good.select("locator", "extract", F.explode("records").alias("r")).select(
        "locator",
        "extract",
        F.col("r.Id").alias("Id"),
        F.col("r.IsDeleted").alias("IsDeleted"),
        api_time(F.col("r.LastModifiedDate")).alias("LastModifiedDate"),
    )
    bad = docs.where(F.col(CORRUPT).isNotNull() | F.col("locator").isNull()).select(
        "file", F.coalesce(F.col(CORRUPT), F.lit("")).alias("text")
    )
    root = checkpoint_root.rstrip("/")
    queries = []
    for name, frame, path in (("records", records, records_root), ("quarantine", bad, quarantine_root)):
        writer = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{root}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_streamed_records(spark: SparkSession, records_root: str) -> DataFrame:
    """The records table as the file sink committed it (its log is the truth,
    so files of an interrupted batch are never read)."""
    return spark.read.parquet(records_root)
