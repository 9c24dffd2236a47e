"""The landing zone as a DataFrame of files.

A file listing has the columns ``path`` (relative to the landing root),
``modificationTime``, ``length`` and ``content`` -- the shape of Spark's
``binaryFile`` source. :func:`list_landing` lists a real folder tree;
a stored listing with the same columns (such as a table of landed files)
can be used in its place by every job in this package.
"""

from __future__ import annotations

from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.tsv_records import parse_files, select_typed
from sluice.functions.paths import extract_from_path, folder_day, folder_parts, in_zone, without_scheme
from sluice.operators.typing import cast_text
from sluice.sinks.files import hadoop_path, store_of
from sluice.sources.tsv_files import LandedRecords, read_records, strip_scheme

def relative_path(path: Column, root: str) -> Column:
    """A listed file's path relative to ``root`` (scheme and host ignored)."""
    prefix = strip_scheme(root.rstrip("/")) + "/"
    rel = without_scheme(path)
    return F.when(F.startswith(rel, F.lit(prefix)), F.substr(rel, F.lit(len(prefix) + 1))).otherwise(rel)


def list_landing(
    spark: SparkSession, root: str, pattern: str | None = None, with_content: bool = True, with_empty: bool = False
) -> DataFrame:
    """List files below ``root`` at any depth, with paths relative to it.

    ``pattern`` is a path glob relative to ``root`` such as
    ``*/2024/06/19/*``; Spark then lists only the matching folders, which is
    how one day is picked out of years of landed data. ``uri`` is the full path,
    by which jobs read the files themselves. Without ``with_content`` there is no
    column of their bytes. Spark's reader leaves out files of zero bytes;
    ``with_empty`` adds them, for jobs that must report every file.
    """
    root = root.rstrip("/")
    reader = spark.read.format("binaryFile")
    if pattern is None:
        reader = reader.option("recursiveFileLookup", "true")
        location = root
    else:
        location = f"{root}/{pattern.lstrip('/')}"
    files = reader.load(location)
    if not with_content:  # few tasks can tell the sizes of many files
        files = files.select("path", "modificationTime", "length").coalesce(4 * spark.sparkContext.defaultParallelism)
    if with_empty and not with_content:
        # Jobs that report every file go through the listing several times.
        found = files.collect()
        files = spark.createDataFrame(found + _empty_files(files, [r["path"] for r in found]), files.schema)
    elif with_empty:
        rows = _empty_files(files, [r["path"] for r in files.select("path").collect()])
        files = files.unionByName(spark.createDataFrame([(*r, bytearray()) for r in rows], files.schema))
    cols = [relative_path(F.col("path"), root).alias("path"), "modificationTime", "length", F.col("path").alias("uri")]
    if with_content:
        cols.append("content")
    return files.select(*cols)


def _empty_files(files: DataFrame, read: list[str]) -> list[tuple]:
    """Path, time and length of files that Spark found but does not read, as they
    hold nothing."""
    spark, known, rows = files.sparkSession, {strip_scheme(path) for path in read}, []
    for path in map(unquote, files.inputFiles()):
        if strip_scheme(path) not in known:
            status = store_of(spark, path).getFileStatus(hadoop_path(spark, path))
            changed = datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)
            rows.append((status.getPath().toString(), changed, status.getLen()))
    return rows


def with_folders(files: DataFrame) -> DataFrame:
    """Add ``extract``, ``day`` (DATE) and the padded ``year``/``month``/``day_of_month``
    strings taken from each file's folders."""
    y, m, d = folder_parts(F.col("path"))
    return files.select(
        "*",
        extract_from_path(F.col("path")).alias("extract"),
        folder_day(F.col("path")).alias("day"),
        y.alias("year"),
        m.alias("month"),
        d.alias("day_of_month"),
    )


def day_folder_files(files: DataFrame, zone: str = "") -> DataFrame:
    """Files directly in an ``<zone>/<extract>/YYYY/MM/DD/`` folder (not deeper)."""
    return with_folders(files.where(in_zone(F.col("path"), zone)))


def nonempty(files: DataFrame) -> DataFrame:
    """Skip zero-byte files; newline-only and header-only files are kept."""
    return files.where(F.col("length") > 0)


def typed_records(
    files: DataFrame, columns: list[tuple[str, T.DataType]], folders: bool = False, records: LandedRecords | None = None
) -> DataFrame:
    """Data records of landed files as typed columns, taken by header name
    whatever each file's column order. Records whose field count differs
    from their file's header are left out; empty fields are null. With
    ``folders``, the extract and day of each record's file come first. A job that
    has read the files already gives their ``records`` and holds them until it has
    used the rows."""
    keep = ("extract", "day") if folders else ()
    if "uri" not in files.columns:  # a stored listing with the files' bytes
        files = with_folders(files.select("path", "content")) if folders else files
        records = parse_files(files, keep=keep).where(F.col("n_fields") == F.col("n_expected"))
        return select_typed(records, [(name, dtype, name) for name, dtype in columns], keep=keep)
    spark = files.sparkSession
    if records is None:
        records = read_records(spark, [r["uri"] for r in nonempty(files).select("uri").collect()])
        if not records.blocks:  # small files are read again when rows are asked for
            records.unpersist()
    file = F.col("file")
    texts = records.columns([n for n, _ in columns], {"extract": extract_from_path(file), "day": folder_day(file)} if folders else {})
    typed = [cast_text(F.col(f"v{i}"), dtype).alias(name) for i, (name, dtype) in enumerate(columns)]
    if texts is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*keep, *(f"v{i}" for i in range(len(columns))))])
        texts = spark.createDataFrame([], schema)
        keep = (F.col("extract"), F.to_date("day").alias("day")) if folders else ()
    return texts.select(*keep, *typed)
