"""Publishing all extracts of a catalog run together.

A run lands its extracts in a folder of its own. Only when all have landed is a
small manifest moved to where readers look: one rename, before which they see
what they saw before, and after which they see the whole run. What a broken run
leaves behind has no manifest and is never read.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.extract import extract_entries
from sluice.session import scratch_dir
from sluice.sinks.files import hadoop_path, make_folder, replace_file, store_of
from sluice.sources.landing import typed_records

MANIFEST = "extract string, day date, path string, row_count bigint"


def land_run(spark: SparkSession, entries: list[tuple[str, DataFrame]], day: date, root: str, keyword: str = "YESTERDAY") -> list[tuple]:
    """Land the extracts of a run of ``day`` where no reader sees them, and return
    the rows of its manifest. One that fails is an error."""
    noon = datetime.combine(day, time(12), timezone.utc)
    report = extract_entries(spark, entries, keyword, noon, f"{root.rstrip('/')}/runs/{day:%Y%m%d}-{uuid.uuid4().hex[:12]}").collect()
    if failed := [r for r in report if r["status"] == "failed"]:
        raise RuntimeError(f"landing {failed[0]['extract']} failed: {failed[0]['error']}")
    return [(r["extract"], day, r["path"], r["row_count"]) for r in report if r["path"]]


def publish_run(spark: SparkSession, landed: list[tuple], day: date, root: str) -> None:
    """Let readers see the run of ``day``, in place of an earlier one of that day."""
    folder = scratch_dir(spark, "manifest")
    spark.createDataFrame(landed, MANIFEST).coalesce(1).write.mode("overwrite").json(folder)
    (part,) = store_of(spark, folder).globStatus(hadoop_path(spark, f"{folder}/part-*"))
    replace_file(spark, part.getPath().toString(), f"{root.rstrip('/')}/published/{day:%Y-%m-%d}.json")


def published(spark: SparkSession, root: str) -> DataFrame:
    """Extracts of all published runs: ``extract``, ``day``, ``path`` and
    ``row_count``."""
    folder = f"{root.rstrip('/')}/published"
    make_folder(spark, folder)
    return spark.read.schema(MANIFEST).json(folder)


def read_published(spark: SparkSession, root: str, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Records of all published runs: ``extract``, ``day`` and typed ``columns``."""
    paths = [r["path"] for r in published(spark, root).select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], T.StructType([T.StructField("extract", T.StringType()), T.StructField("day", T.DateType()), *(T.StructField(*c) for c in columns)]))
    files = spark.read.format("binaryFile").load(paths).select(F.col("path").alias("uri"), "length")
    return typed_records(files, columns, folders=True)
