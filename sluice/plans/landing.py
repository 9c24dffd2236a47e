"""Landing-zone reports and refine runs over a landing listing.

The functions with a ``(spark, tables_dir)`` signature read the stored
listing ``landing_files`` (path relative to the landing root,
modificationTime, length, content) from ``tables_dir``; the extract
folders of that zone sit under ``lake/landing/``. Jobs that read records take a
``landing_root`` too: the files below it, at the same relative paths, are then
read instead of the stored bytes.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import local_day, run_stamp as stamp_expr, utc_date
from sluice.functions.paths import (
    day_path as day_path_expr,
    extract_from_path,
    folder_day,
    partition_path_of,
    zoned_day_parts as zoned_parts_expr,
)
from sluice.operators.tsv_records import clean_values, parse_files
from sluice.operators.typing import declared_types
from sluice.plans import REPORT_AS_OF
from sluice.plans.refine import GROUP_REPORT_SCHEMA, read_refined, refine_by_day_batches, refine_day as refine_day_job
from sluice.session import scratch_dir
from sluice.sources.landing import day_folder_files, list_landing, nonempty, typed_records, with_folders
from sluice.sources.tables import read_table
from sluice.sources.tsv_files import read_records, strip_scheme

# Folder of the stored listing under which extract folders sit.
LANDING_ZONE = "lake/landing"

# Zone of the daily refine: run days are local dates there.
REFINE_TZ = "Europe/Amsterdam"


def landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def _zone_files(spark: SparkSession, tables_dir: str, landing_root: str | None) -> DataFrame:
    """Files in day folders: those below ``landing_root``, else the stored ones."""
    files = list_landing(spark, landing_root, with_content=False, with_empty=True) if landing_root else landing_table(spark, tables_dir)
    return day_folder_files(files, LANDING_ZONE)


# ---------------------------------------------------------------- listings


def landing_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts present in the landing zone: folders with at least one file
    holding data, found at any depth."""
    files = nonempty(landing_table(spark, tables_dir))
    return files.select(extract_from_path(F.col("path")).alias("extract")).where(F.col("extract").isNotNull()).distinct()


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file at any depth, zero-byte ones included, with its size,
    extract, folder date and modification time."""
    files = landing_table(spark, tables_dir)
    return files.select(
        "path",
        "length",
        extract_from_path(F.col("path")).alias("extract"),
        folder_day(F.col("path")).alias("day"),
        F.col("modificationTime").alias("modified"),
    )


def landing_day_filter(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = REFINE_TZ
) -> DataFrame:
    """Files directly under the run day's folder of each extract."""
    d = local_day(as_of, tz)
    files = day_folder_files(landing_table(spark, tables_dir), LANDING_ZONE)
    return files.where(F.col("day") == F.lit(d)).select("path", "extract", "length")


def landing_nonempty_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files longer than zero bytes."""
    return nonempty(landing_table(spark, tables_dir)).select("path", "length")


def day_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's UTC write date as a ``YYYY/MM/DD/`` folder path."""
    return landing_table(spark, tables_dir).select("path", day_path_expr(F.col("modificationTime")).alias("day_path"))


def zoned_day_parts(spark: SparkSession, tables_dir: str, tz: str = REFINE_TZ) -> DataFrame:
    """Year, month and day strings of each file's write time in ``tz``."""
    y, m, d = zoned_parts_expr(F.col("modificationTime"), tz)
    return landing_table(spark, tables_dir).select("path", y.alias("year"), m.alias("month"), d.alias("day"))


def partition_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined partition path each landed file belongs to."""
    return landing_table(spark, tables_dir).select("path", partition_path_of(F.col("path")).alias("refined_path"))


def extract_from_path_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's extract name, read from its folders at any depth."""
    return landing_table(spark, tables_dir).select("path", extract_from_path(F.col("path")).alias("extract"))


def run_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's write time as a ``HH:mm:ss dd-MM-yyyy`` run-log stamp (UTC)."""
    return landing_table(spark, tables_dir).select("path", stamp_expr(F.col("modificationTime")).alias("stamp"))


def late_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files written after the day their folder names had passed: a refine of
    the current day only never converts them."""
    files = with_folders(landing_table(spark, tables_dir)).where(F.col("day").isNotNull())
    written = utc_date(F.col("modificationTime"))
    return files.where(written > F.col("day")).select(
        "path",
        "extract",
        F.col("day").alias("path_day"),
        written.alias("written_day"),
        F.datediff(written, F.col("day")).alias("days_late"),
    )


def latest_landing_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently written file of each extract and day folder (ties to
    the greatest path), so a rerun replaces rather than adds. A max over a
    struct aggregates partially before the shuffle, so a folder with very
    many files costs no more than a small one."""
    files = with_folders(landing_table(spark, tables_dir)).where(F.col("day").isNotNull())
    best = files.groupBy("extract", "day").agg(F.max(F.struct("modificationTime", "path")).alias("b"))
    return best.select("extract", "day", "b.path", "b.modificationTime")


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract and folder date: files, bytes, and unusable files (zero
    bytes, only blanks, or a header and nothing else)."""
    files = with_folders(landing_table(spark, tables_dir)).where(F.col("day").isNotNull())
    text = F.col("content").cast("string")
    blank = (F.col("length") > 0) & text.rlike(r"^[ \t\r\n]*$")
    header_only = (F.col("length") > 0) & ~blank & text.rlike(r"^[ \t\r\n]*+[^\n]++[ \t\r\n]*+$")
    return files.groupBy("extract", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(F.col("length") == 0).alias("zero_byte"),
        F.count_if(blank).alias("blank"),
        F.count_if(header_only).alias("header_only"),
    )


def _header_names(header):
    return F.array_sort(F.split(header, "\t"))


def header_mismatch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose header differs from their extract's usual header (its most
    frequent one, ties to the smallest text): reordered or different."""
    files = nonempty(landing_table(spark, tables_dir))
    first_line = F.regexp_extract(F.col("content").cast("string"), r"^([^\r\n]*)", 1)
    heads = files.select("path", extract_from_path(F.col("path")).alias("extract"), first_line.alias("header"))
    counts = heads.groupBy("extract", "header").agg(F.count(F.lit(1)).alias("n"))
    rank = Window.partitionBy("extract").orderBy(F.col("n").desc(), F.col("header").asc())
    usual = counts.withColumn("r", F.row_number().over(rank)).where("r = 1").select(
        "extract", F.col("header").alias("usual")
    )
    return (
        heads.join(usual, ["extract"], "left")
        .where(~F.col("header").eqNullSafe(F.col("usual")))
        .select(
            "path",
            "extract",
            "header",
            F.when(_header_names(F.col("header")) == _header_names(F.col("usual")), F.lit("reordered")).otherwise(F.lit("different")).alias("status"),
        )
    )


# ---------------------------------------------------------------- records


def tsv_quarantine(
    spark: SparkSession,
    tables_dir: str,
    quarantine_root: str | None = None,
    refined_root: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Records whose field count differs from their file's header. They are
    written with their raw text, and the good records of day folders are refined;
    the returned frame reads the bad ones back (path, record number, fields
    found and expected)."""
    refine_by_day_batches(
        spark,
        nonempty(_zone_files(spark, tables_dir, landing_root)),
        refined_root or scratch_dir(spark, "refined"),
        _refine_types(spark, tables_dir),
        clash="rename",
        skip_bad=True,
    )
    root = quarantine_root or scratch_dir(spark, "quarantine")
    if landing_root:
        paths = {r["uri"]: r["path"] for r in nonempty(list_landing(spark, landing_root, with_content=False)).select("uri", "path").collect()}
        records = read_records(spark, list(paths))
        bad = records.malformed(spark, {strip_scheme(uri): path for uri, path in paths.items()})
        bad.write.mode("overwrite").parquet(root)
        records.unpersist()
    else:
        parsed = parse_files(nonempty(landing_table(spark, tables_dir)))
        parsed.where(F.col("n_fields") != F.col("n_expected")).select(
            "path",
            "record_number",
            F.col("n_fields").alias("fields"),
            F.col("n_expected").alias("expected"),
            F.col("record").alias("raw_record"),
        ).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root).select("path", "record_number", "fields", "expected")


_BOOL = r"^(True|False)\z"
_BIGINT = r"^-?(0|[1-9][0-9]*)(\.0)?\z"
_DOUBLE = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[+-][0-9]{4}\z"


def inferred_types(records: DataFrame, keys: list[str]) -> DataFrame:
    """The type that the values of each landed column show, per ``keys``, and
    ``n``, its number of values. Codes with leading zeros are not numbers, so
    they stay text.

    Records are unpivoted to one row per value and reduced with boolean
    aggregates that combine map-side, so the shuffle carries one row per column
    and task rather than one per value."""
    cell = F.arrays_zip(F.col("header").alias("column"), clean_values(F.col("values")).alias("value"))
    cells = records.select(*keys, F.inline(cell))
    filled = F.col("value").isNotNull() & (F.col("value") != "")
    forms = {"BOOLEAN": _BOOL, "BIGINT": _BIGINT, "DOUBLE": _DOUBLE, "DATE": _DATE, "TIMESTAMP": _TIME}
    seen = cells.groupBy(*keys, "column").agg(
        F.count_if(filled).alias("n"), *(F.bool_and(F.when(filled, F.col("value").rlike(p))).alias(t) for t, p in forms.items())
    )
    kind = F.coalesce(*(F.when(F.col(t), t) for t in forms), F.lit("STRING"))
    return seen.select(*keys, "column", kind.alias("type"), "n")


def type_inference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each landed column's type per extract from its text."""
    files = nonempty(landing_table(spark, tables_dir)).select("path", "content", extract_from_path(F.col("path")).alias("extract"))
    records = parse_files(files, keep=("extract",)).where(F.col("n_fields") == F.col("n_expected"))
    return inferred_types(records, ["extract"]).drop("n")


def union_files(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """All day-folder files of every extract as one table, columns matched by
    header name whatever their order; malformed records left out."""
    files = nonempty(_zone_files(spark, tables_dir, landing_root)).drop("extract", "day", "year", "month", "day_of_month")
    return typed_records(files, [("Id", T.StringType()), ("LastModifiedDate", T.TimestampType())], folders=True)


# ---------------------------------------------------------------- refine


def _refine_types(spark, tables_dir):
    return declared_types(spark, tables_dir)


def refine_day(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    tz: str = REFINE_TZ,
    refined_root: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """Refine the run day's landed files of every extract into typed Parquet
    and report each extract."""
    d = local_day(as_of, tz)
    files = _zone_files(spark, tables_dir, landing_root).where(F.col("day") == F.lit(d))
    root = refined_root or scratch_dir(spark, "refined")
    return refine_day_job(spark, files, root, d, _refine_types(spark, tables_dir))


def _backfill_groups(spark, tables_dir, refined_root, landing_root, nonempty_only=False):
    files = _zone_files(spark, tables_dir, landing_root)
    if nonempty_only:
        files = nonempty(files)
    return refine_by_day_batches(spark, files, refined_root, _refine_types(spark, tables_dir), clash="rename")


def refine_backfill(
    spark: SparkSession, tables_dir: str, refined_root: str | None = None, landing_root: str | None = None
) -> DataFrame:
    """Refine every day folder of the landing zone, each extract and day on its
    own; a rerun replaces each day it refines."""
    root = refined_root or scratch_dir(spark, "refined")
    groups = _backfill_groups(spark, tables_dir, root, landing_root)
    report = spark.createDataFrame(groups, GROUP_REPORT_SCHEMA)
    return report.select("extract", "year", "month", "day", "status", "row_count")


def refine_skips_failed(
    spark: SparkSession, tables_dir: str, refined_root: str | None = None, landing_root: str | None = None
) -> DataFrame:
    """Refine every extract and day separately; an unreadable one is reported
    failed and the others still convert in full."""
    root = refined_root or scratch_dir(spark, "refined")
    groups = _backfill_groups(spark, tables_dir, root, landing_root, nonempty_only=True)
    report = spark.createDataFrame(groups, GROUP_REPORT_SCHEMA)
    return report.select(
        "extract",
        F.to_date(F.concat_ws("-", "year", "month", "day")).alias("day"),
        "status",
        "row_count",
        "error",
    )


def refine_skips_empty(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = REFINE_TZ) -> DataFrame:
    """Known extracts (any file with data, at any depth) that have no data file
    for the run day: reported ``empty`` and never written."""
    d = local_day(as_of, tz)
    files = nonempty(landing_table(spark, tables_dir))
    known = files.select(extract_from_path(F.col("path")).alias("extract")).where(F.col("extract").isNotNull()).distinct()
    today = nonempty(day_folder_files(landing_table(spark, tables_dir), LANDING_ZONE)).where(F.col("day") == F.lit(d))
    return known.join(today.select("extract").distinct(), ["extract"], "left_anti").select("extract", F.lit("empty").alias("status"))


def read_refined_range(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = "query_survey_task",
    first: date = date(2024, 6, 10),
    last: date = date(2024, 6, 16),
    refined_root: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    """After a backfill, read the refined partitions of the extracts starting
    with ``prefix`` for folder days ``first``..``last`` back as one table and
    count rows per partition. Only partitions in the range are read."""
    root = refined_root or scratch_dir(spark, "refined")
    groups = _backfill_groups(spark, tables_dir, root, landing_root)
    extracts = sorted({g[0] for g in groups if g[0].startswith(prefix) and g[4] == "written"})
    lo, hi = first.strftime("%Y%m%d"), last.strftime("%Y%m%d")
    parts = []
    for e in extracts:
        df = read_refined(spark, f"{root}/{e}")
        ymd = F.concat("year", "month", "day")
        parts.append(
            df.where((ymd >= lo) & (ymd <= hi)).groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(e).alias("extract"), "year", "month", "day", "row_count"
            )
        )
    if not parts:
        return spark.createDataFrame([], "extract string, year string, month string, day string, row_count bigint")
    return reduce(DataFrame.unionByName, parts)




# Reference SQL (DuckDB, tables as views under their own names) stating
# what the queries above return; tests compare the queries with it.

LANDED_EXTRACTS_SQL = r"""
SELECT DISTINCT regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) AS extract FROM landing_files WHERE length > 0 AND regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) <> ''
"""

LANDING_MANIFEST_SQL = r"""
SELECT path, length, nullif(regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1), '') AS extract, try_strptime(regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 4), '%Y-%m-%d')::DATE AS day, modificationTime AS modified FROM landing_files
"""

RUN_DAY_FILES_SQL = r"""
SELECT path, regexp_extract(path, '^lake/landing/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) AS extract, length FROM landing_files WHERE regexp_matches(path, '^lake/landing/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$') AND regexp_extract(path, '^lake/landing/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || regexp_extract(path, '^lake/landing/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) || regexp_extract(path, '^lake/landing/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 4) = '20240619'
"""

NONEMPTY_FILES_SQL = r"""
SELECT path, length FROM landing_files WHERE length > 0
"""

WRITE_DAY_PATHS_SQL = r"""
SELECT path, strftime(timezone('UTC', modificationTime), '%Y/%m/%d/') AS day_path FROM landing_files
"""

AMSTERDAM_WRITE_DAY_PARTS_SQL = r"""
SELECT path, strftime(timezone('Europe/Amsterdam', modificationTime), '%Y') AS year, strftime(timezone('Europe/Amsterdam', modificationTime), '%m') AS month, strftime(timezone('Europe/Amsterdam', modificationTime), '%d') AS day FROM landing_files
"""

REFINED_PARTITION_PATHS_SQL = r"""
SELECT path, regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) || '/year=' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || '/month=' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) || '/day=' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 4) || '/' AS refined_path FROM landing_files
"""

FILE_EXTRACTS_SQL = r"""
SELECT path, regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) AS extract FROM landing_files
"""

WRITE_STAMPS_SQL = r"""
SELECT path, strftime(timezone('UTC', modificationTime), '%H:%M:%S %d-%m-%Y') AS stamp FROM landing_files
"""

LATE_FILES_SQL = r"""
SELECT path, extract, path_day, written_day, (written_day - path_day)::INT AS days_late FROM (SELECT path, regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) AS extract,
    strptime(regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 4), '%Y-%m-%d')::DATE AS path_day,
    timezone('UTC', modificationTime)::DATE AS written_day FROM landing_files WHERE regexp_matches(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$')) late WHERE written_day > path_day
"""

LATEST_FILE_PER_DAY_SQL = r"""
SELECT extract, day, arg_max(path, (modificationTime, path)) AS path, max(modificationTime) AS modificationTime FROM (
    SELECT path, modificationTime, regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) AS extract,
    strptime(regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 4), '%Y-%m-%d')::DATE AS day
    FROM landing_files WHERE regexp_matches(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$')) GROUP BY extract, day
"""

LANDING_INVENTORY_SQL = r"""
SELECT extract, day, count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS zero_byte,
    count(*) FILTER (WHERE length > 0 AND regexp_matches(txt, '^[ \t\r\n]*$')) AS blank,
    count(*) FILTER (WHERE length > 0 AND len(list_filter(string_split(txt, chr(10)), lambda l: NOT regexp_matches(l, '^[ \t\r]*$'))) = 1) AS header_only
    FROM (SELECT length, decode(content) AS txt, regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 1) AS extract,
    strptime(regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 2) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 3) || '-' || regexp_extract(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$', 4), '%Y-%m-%d')::DATE AS day
    FROM landing_files WHERE regexp_matches(path, '(?:^|/)([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$')) GROUP BY extract, day
"""
