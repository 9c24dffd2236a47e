"""Files written as they are, and small moves between folders of one store."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterable
from itertools import accumulate

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def write_files(files: DataFrame, root: str) -> None:
    """Write each listed file's bytes (``content``) at ``root/<path>``, from the
    tasks that hold them. ``root`` may be in any store that Arrow knows; a
    local folder must be one that all executors share."""
    root = root.removeprefix("file://").removeprefix("file:").rstrip("/")

    def write(rows: Iterable[Row]) -> None:
        store, base = FileSystem.from_uri(root)
        for row in rows:
            path = f"{base}/{row['path']}"
            store.create_dir(path.rsplit("/", 1)[0], recursive=True)
            with store.open_output_stream(path) as out:
                out.write(bytes(row["content"] or b""))

    files.select("path", F.col("content").cast("binary")).foreachPartition(write)


def remove_files(spark: SparkSession, paths: list[str]) -> None:
    """Remove files that :func:`write_files` wrote in this run, from several tasks."""

    def remove(part: Iterable[str]) -> None:
        for path in part:
            store, place = FileSystem.from_uri(path.removeprefix("file://").removeprefix("file:"))
            store.delete_file(place)

    if paths:
        spark.sparkContext.parallelize(paths, min(len(paths), spark.sparkContext.defaultParallelism)).foreachPartition(remove)


def join_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Write the files ``parts`` one after the other as the new file ``target``.
    Each is copied to its place by a task of its own. All are local, in folders
    that the executors share."""
    places = list(zip(parts, accumulate(map(os.path.getsize, parts), initial=0)))
    open(target, "xb").close()

    def copy(some: Iterable[tuple[str, int]]) -> None:
        for part, start in some:
            with open(part, "rb") as source, open(target, "r+b") as out:
                out.seek(start)
                shutil.copyfileobj(source, out, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreachPartition(copy)


def store_of(spark: SparkSession, path: str) -> JavaObject:
    """Hadoop's file system for ``path``."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, if it is missing."""
    store_of(spark, path).mkdirs(hadoop_path(spark, path))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file to ``target``, in place of an earlier one there."""
    make_folder(spark, target.rsplit("/", 1)[0])
    store, conf = store_of(spark, target), spark._jsc.hadoopConfiguration()
    start, place = hadoop_path(spark, source), hadoop_path(spark, target)
    if store.getUri().getScheme() == "file" and store.exists(store.getChecksumFile(place)) and not store.exists(store.getChecksumFile(start)):
        # The earlier file's checksums would not fit the new one. Hadoop drops them when it writes the file without any.
        plain = spark._jvm.org.apache.hadoop.fs.FileSystem.newInstance(store.getUri(), conf)
        plain.setWriteChecksum(False)
        plain.create(place, True).close()
        plain.close()
    options = spark._jvm.org.apache.hadoop.fs.Options.Rename
    chosen = spark.sparkContext._gateway.new_array(options, 1)
    chosen[0] = options.OVERWRITE
    spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(store.getUri(), conf).rename(start, place, chosen)
