"""Landing many small part files as few larger ones.

Uploads arrive as one small file per pod and batch. This job takes such files,
lands them in a zone of its own at their paths, and merges the parts of each day
folder there, matching columns by header name. What it is given stays as it is:
the only files it removes are copies that it wrote itself, each after the merged
file that holds its records is complete, checked and in place. A merge that
fails leaves its folder with all parts.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.refine import ordered_union
from sluice.session import scratch_dir
from sluice.sinks.files import hadoop_path, remove_files, store_of, write_files
from sluice.sinks.tsv import WRITE_OPTIONS
from sluice.sources.landing import list_landing, nonempty, typed_records, with_folders
from sluice.sources.tables import read_table
from sluice.sources.tsv_files import LandedRecords, read_records, strip_scheme

REPORT = T.StructType(
    [
        T.StructField("extract", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("files_before", T.LongType()),
        T.StructField("damaged", T.LongType()),
        T.StructField("files_after", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


class Part(NamedTuple):
    uri: str
    length: int
    rows: int
    header: tuple[str | None, ...]  #: empty if the file has no text


@dataclass
class Folder:
    """A day folder: its sound parts, its damaged files and how merging went."""

    extract: str
    day: object
    parts: list[Part] = field(default_factory=list)
    damaged: list[str] = field(default_factory=list)
    after: int = 0
    merged: bool = False
    error: str | None = None

    @property
    def place(self) -> str:
        return self.parts[0].uri.rsplit("/", 1)[0]

    @property
    def names(self) -> tuple[str, ...]:
        """Columns of all parts, in the order of their first appearance."""
        return tuple(ordered_union(sorted({p.header for p in self.parts if p.rows}, key=repr)))


def bins(parts: list[Part], target_bytes: int) -> list[list[Part]]:
    """Pack parts, in the order of their paths, into groups of at most
    ``target_bytes``. A part above that size has a group of its own."""
    groups: list[list[Part]] = []
    size = 0
    for part in sorted(parts, key=lambda p: p.uri):
        if not groups or size + part.length > target_bytes:
            groups.append([])
            size = 0
        groups[-1].append(part)
        size += part.length
    return groups


def _survey(spark: SparkSession, root: str, records_of: dict[str, LandedRecords]) -> list[Folder]:
    """The zone's day folders. A file is damaged if it ends inside a quoted field
    or a record's field count differs from its header's."""
    files = with_folders(list_landing(spark, root, with_content=False, with_empty=True)).where(F.col("day").isNotNull())
    listed = files.select("uri", "length", "extract", "day").collect()
    records = records_of["all"] = read_records(spark, [r["uri"] for r in listed if r["length"]])
    folders: dict[tuple, Folder] = {}
    for r in listed:
        folder = folders.setdefault((r["extract"], r["day"]), Folder(r["extract"], r["day"]))
        head = records.heads.get(strip_scheme(r["uri"]))
        if head and (head.open_quote or head.bad):
            folder.damaged.append(r["uri"])
        else:
            folder.parts.append(Part(r["uri"], r["length"], head.good if head else 0, head.header if head else ()))
    return [folders[key] for key in sorted(folders)]


def _merge(spark: SparkSession, records: LandedRecords, folders: list[Folder], names: tuple[str, ...], target_bytes: int) -> None:
    """Merge the parts of folders that have the same columns ``names``, in one write."""
    packed = [(folder, group) for folder in folders for group in bins([p for p in folder.parts if p.rows], target_bytes)]
    place = [(strip_scheme(p.uri), n) for n, (_, group) in enumerate(packed) for p in group]
    inside = F.regexp_replace("file", "/[^/]*$", "").isin([strip_scheme(folder.place) for folder in folders])
    rows = records.columns(list(names), {"file": F.col("file")}, inside)
    rows = rows.join(spark.createDataFrame(place, "file string, bin int"), "file")
    # Each bin is written by one task, as one file.
    values = [F.col(f"v{i}").alias(name) for i, name in enumerate(names)]
    out = scratch_dir(spark, "merged")
    whole = rows.repartitionById(len(packed), "bin").select(F.col("bin").alias("_bin"), *values)
    whole.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy("_bin").csv(out)
    store = store_of(spark, out)
    merged: dict[int, list[str]] = defaultdict(list)
    for status in store.globStatus(hadoop_path(spark, f"{out}/_bin=*/part-*")):
        path = status.getPath().toString()
        merged[int(path.rsplit("/", 2)[1].removeprefix("_bin="))].append(path)
    written = read_records(spark, [p for paths in merged.values() for p in paths])
    kept = {file: head.good for file, head in written.heads.items()}
    written.unpersist()
    groups: dict[int, list[tuple[int, list[Part]]]] = defaultdict(list)
    for n, (folder, group) in enumerate(packed):
        groups[id(folder)].append((n, group))
    for folder in folders:
        for n, group in groups[id(folder)]:
            before, after = sum(p.rows for p in group), sum(kept.get(strip_scheme(p), 0) for p in merged[n])
            if before != after:
                folder.error = f"{before} records became {after}"
        if folder.error is None:
            _replace(spark, folder, [path for n, _ in groups[id(folder)] for path in merged[n]])


def _replace(spark: SparkSession, folder: Folder, merged: list[str]) -> None:
    """Put complete merged files in their folder, then remove its parts. Both are
    files of this run."""
    store, run = store_of(spark, folder.place), uuid.uuid4().hex[:12]
    for n, path in enumerate(merged):
        if not store.rename(hadoop_path(spark, path), hadoop_path(spark, f"{folder.place}/merged-{run}-{n:05d}.csv")):
            raise OSError(f"cannot move {path}")
    folder.after, folder.merged = len(merged), True
    remove_files(spark, [part.uri for part in folder.parts])


class Compacted(NamedTuple):
    root: str  #: the new zone
    report: DataFrame
    damaged: list[str]  #: full paths of damaged files


def land_compacted(files: DataFrame, target_bytes: int = 128 << 20, parallel: int = 4) -> Compacted:
    """Land ``files`` (``path`` and ``content``) in a new zone and merge each day
    folder's parts there.
    and day the files before and after, the damaged ones among them, and an
    ``error`` where merging failed.

    Damaged files stay as they are. Merged files have the columns of all their
    parts; a part that lacks one has it empty. They hold at most about
    ``target_bytes`` each, so a folder of any size is merged by many tasks. A
    folder whose parts are as few as they can be stays as it is. Of parts without
    records, one stays if the folder has nothing else. Files outside day folders
    are landed and not merged.
    """
    spark = files.sparkSession
    root = scratch_dir(spark, "compacted")
    write_files(files, root)
    held: dict[str, LandedRecords] = {}
    try:
        folders = _survey(spark, root, held)
        before = {id(f): len(f.parts) + len(f.damaged) for f in folders}
        same: dict[frozenset, list[Folder]] = defaultdict(list)  # by their columns, in whatever order
        for folder in folders:
            full = [p for p in folder.parts if p.rows]
            folder.after = len(folder.parts)
            if full and len(bins(full, target_bytes)) < len(folder.parts):
                same[frozenset(folder.names)].append(folder)
            elif not full and len(folder.parts) > 1:
                store = store_of(spark, root)
                for part in sorted(folder.parts, key=lambda p: (-p.length, p.uri))[1:]:
                    store.delete(hadoop_path(spark, part.uri), False)
                folder.after = 1

        def merge(alike: list[Folder]) -> None:
            try:
                _merge(spark, held["all"], alike, min(folder.names for folder in alike), target_bytes)
            except Exception:  # one folder may be the cause: each by itself
                for folder in alike:
                    if not folder.merged:
                        try:
                            folder.error = None
                            _merge(spark, held["all"], [folder], folder.names, target_bytes)
                        except Exception as exc:
                            folder.error = f"{type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(merge, same.values()))
    finally:
        for records in held.values():
            records.unpersist()
    report = [(f.extract, f.day, before[id(f)], len(f.damaged), f.after + len(f.damaged), f.error) for f in folders]
    return Compacted(root, spark.createDataFrame(report, REPORT), [uri for f in folders for uri in f.damaged])


def landing_compaction(spark: SparkSession, tables_dir: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Compact the stored part files and count, per extract and day, the records
    and different Ids that the merged files hold."""
    root, report, damaged = land_compacted(read_table(spark, tables_dir, "landing_parts"), target_bytes)
    sound = list_landing(spark, root, with_content=False).where(~F.col("uri").isin(damaged))
    records = read_records(spark, [r["uri"] for r in nonempty(sound).select("uri").collect()])
    try:
        held = typed_records(sound, [("Id", T.StringType())], folders=True, records=records).groupBy("extract", "day").agg(
            F.count(F.lit(1)).alias("row_count"), F.countDistinct("Id").alias("distinct_ids")
        )
        # Counted while the records are held, else the merged files would be read again.
        held = spark.createDataFrame(held.collect(), held.schema)
    finally:
        records.unpersist()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "distinct_ids")]
    return report.join(held, ["extract", "day"], "left").select("extract", "day", "files_before", "damaged", "files_after", *counts)
