"""Refine landed files continuously, each file exactly once.

The landing zone is watched by Spark's file source through a glob that
matches the month folders ``<root>/<extract>/YYYY/MM``; the source's checkpoint
records which files each micro-batch took, so a restart converts only new
files, and a file landing late in an old day folder is still picked up.

Each micro-batch reads its files in one scan, sets aside records whose field
count differs from their file's header (with the file path and raw text),
and writes the good records, typed, to
``<refined>/<extract>/year=YYYY/month=MM/day=DD/batch=N/`` with dynamic
partition overwrite. The batch number is part of the partition, so a batch
that is replayed after a failure overwrites its own output instead of
adding to it.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.paths import extract_from_path, folder_parts, in_zone
from sluice.operators.typing import cast_text, object_of_extract
from sluice.plans.refine import ordered_union
from sluice.sinks.parquet import PARTITION_COLUMNS, read_partitioned
from sluice.sources.landing import relative_path, with_folders
from sluice.sources.tsv_files import read_records, strip_scheme
from sluice.streaming import MAX_FILE_AGE

# Spark lists the files below each match. Matches of single files would take a task for each file, old ones too.
MONTH_FOLDER_GLOB = "*/[0-9][0-9][0-9][0-9]/[0-9][0-9]"

BATCHES = "_batches"

#: Extracts of a batch that are written side by side, as each is a small job.
PARALLEL_WRITES = 8

# The file listing schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def _specs(names: list[str], types: dict[str, T.DataType]) -> list[tuple[str, T.DataType, str]]:
    reserved = PARTITION_COLUMNS + ("batch",)
    return [
        (name, types.get(name, T.StringType()), f"{name}_value" if name.lower() in reserved else name) for name in names
    ]


def refine_batch(
    files: DataFrame,
    batch_id: int,
    landing_root: str,
    refined_root: str,
    quarantine_root: str,
    types: dict[str, dict[str, T.DataType]],
) -> None:
    """Refine one micro-batch of landed files (``binaryFile`` rows, of which only
    the paths are used)."""
    refined_root, quarantine_root = refined_root.rstrip("/"), quarantine_root.rstrip("/")
    spark = files.sparkSession
    relative = files.select(relative_path(F.col("path"), landing_root).alias("path"), F.col("path").alias("uri"))
    # files in deeper folders are listed too
    listed = with_folders(relative.where(in_zone(F.col("path")))).collect()
    places = {strip_scheme(r["uri"]): r for r in listed}
    # earlier batches have read the other files in these folders
    records = read_records(spark, [r["uri"] for r in listed], whole_folders=False)
    try:
        bad = records.malformed(spark, {file: r["path"] for file, r in places.items()})
        bad.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
        headers: dict[str, set] = {}
        counts: Counter[tuple] = Counter()
        for file, head in records.heads.items():
            if head.good:
                place = places[file]
                headers.setdefault(place["extract"], set()).add(head.header)
                counts[place["extract"], place["year"], place["month"], place["day_of_month"]] += head.good
        file = F.col("file")
        keep = {**dict(zip(PARTITION_COLUMNS, folder_parts(file))), "batch": F.lit(str(batch_id))}

        def write_extract(extract: str) -> None:
            specs = _specs(ordered_union(sorted(headers[extract], key=repr)), types.get(object_of_extract(extract), {}))
            rows = records.columns([name for name, _, _ in specs], keep, extract_from_path(file) == extract)
            typed = [cast_text(F.col(f"v{i}"), dtype).alias(out) for i, (_, dtype, out) in enumerate(specs)]
            (
                rows.select(*PARTITION_COLUMNS, "batch", *typed)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*PARTITION_COLUMNS, "batch")
                .parquet(f"{refined_root}/{extract}")
            )

        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            writes = [pool.submit(inheritable_thread_target(spark)(write_extract), extract) for extract in headers]
        for write in writes:
            write.result()
        written = [(*key, n) for key, n in sorted(counts.items())]
        spark.createDataFrame(written, "extract string, year string, month string, day string, row_count bigint").write.mode(
            "overwrite"
        ).parquet(f"{refined_root}/{BATCHES}/batch={batch_id}")
    finally:
        records.unpersist()


def start_refine_stream(
    spark: SparkSession,
    landing_root: str,
    refined_root: str,
    checkpoint: str,
    quarantine_root: str,
    types: dict[str, dict[str, T.DataType]] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start refining ``landing_root``; with ``available_now`` the query
    converts what is there and stops, which suits a scheduled job."""
    landing_root = landing_root.rstrip("/")
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
        .load(f"{landing_root}/{MONTH_FOLDER_GLOB}")
        .where(F.col("length") > 0)
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: refine_batch(df, batch_id, landing_root, refined_root, quarantine_root, types or {})
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refined_counts(spark: SparkSession, refined_root: str) -> DataFrame:
    """Rows per extract and folder day, counted from the refined data of
    every extract that a batch has written."""
    root = refined_root.rstrip("/")
    extracts = [r["extract"] for r in spark.read.parquet(f"{root}/{BATCHES}").select("extract").distinct().collect()]
    parts = [
        read_partitioned(spark, f"{root}/{e}", with_data=False)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(e).alias("extract"), *PARTITION_COLUMNS, "row_count")
        for e in sorted(extracts)
    ]
    if not parts:
        return spark.createDataFrame([], "extract string, year string, month string, day string, row_count bigint")
    return reduce(DataFrame.unionByName, parts)
