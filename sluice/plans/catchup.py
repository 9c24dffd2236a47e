"""Extracts beyond the daily run: replaying missed days, catching up since the
last complete run, landing a user's own joined query, and splitting one large
object into time ranges that are checked against the source."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import instant_lit, local_midnight, utc_date
from sluice.functions.periods import Range, apply_period, extract_name, range_condition
from sluice.operators.chains import chain_status, walk_chains
from sluice.operators.records import object_column
from sluice.plans import REPORT_AS_OF
from sluice.plans.extract import extract_entries, landing_path
from sluice.session import scratch_dir
from sluice.sinks.parquet import PARTITION_COLUMNS, read_days, write_partitions
from sluice.sinks.tsv import landable, read_tsv, tsv_schema, write_tsv
from sluice.sources.tables import base_query, catalog_frames, read_table


def _noon(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)


def replay_daily_runs(
    spark: SparkSession,
    tables_dir: str,
    first: date = date(2024, 5, 21),
    last: date = date(2024, 6, 20),
    lake_root: str | None = None,
    parallel: int = 8,
) -> DataFrame:
    """Repeat the YESTERDAY run of every day from ``first`` to ``last``: land
    each object's changes in the date-first layout, refine them from there into
    the partitions of their run days, and report each extract and day.

    Each table is read once, and its changes of all days are held while they land.
    An object is refined by one read of all its landed days and one write, which
    replaces exactly those days when the replay runs again.
    """
    root = (lake_root or scratch_dir(spark, "replay")).rstrip("/")
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    entries = [(extract_name(obj, "YESTERDAY"), df) for obj, _, df in catalog_frames(spark, tables_dir)]
    path = lambda name, day: landing_path(f"{root}/landing", name, _noon(day), layout="date_first")
    period = Range(first - timedelta(days=1), last)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for name, df in entries:
            in_period = range_condition(F.col("LastModifiedDate"), df.schema["LastModifiedDate"].dataType, period)
            changed = landable(df.where(in_period)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                changed.count()  # else days that land side by side would each read the table
                land = lambda day: write_tsv(apply_period(changed, "YESTERDAY", _noon(day)), path(name, day))
                list(pool.map(land, days))
            finally:
                changed.unpersist()

    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    reports = []
    for name, df in entries:
        landed = read_tsv(spark, [path(name, day) for day in days], tsv_schema(df))
        folder = F.regexp_extract_all(F.col("_metadata.file_path"), F.lit("/([0-9]{4})/([0-9]{2})/([0-9]{2})/query_"), 0)
        parts = F.split(F.element_at(folder, -1), "/")
        write_partitions(
            landed.select("*", *(parts[i].alias(c) for i, c in enumerate(PARTITION_COLUMNS, 1))), f"{root}/refined/{name}"
        )
        refined = read_days(spark, f"{root}/refined/{name}", landed.schema)
        counts = refined.groupBy(F.to_date(F.concat_ws("-", *PARTITION_COLUMNS)).alias("day")).agg(
            F.count("*").alias("n"), F.min("LastModifiedDate").alias("lo"), F.max("LastModifiedDate").alias("hi")
        )
        reports.append(
            calendar.join(counts, "day", "left").select(
                F.lit(name).alias("extract"),
                "day",
                F.concat(F.date_format("day", "yyyy/MM/dd/"), F.lit(f"{name}.csv")).alias("landing_path"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"),
                F.col("lo").alias("first_modified"),
                F.col("hi").alias("last_modified"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def last_complete_days(spark: SparkSession, pages: DataFrame) -> dict[str, date]:
    """The UTC day of each object's latest run that reached a done page; runs
    of deleted records do not count."""
    walk, nodes = walk_chains(pages)
    runs = pages.select(F.col("locator").alias("run"), "extract", "run_at").dropDuplicates(["run"])
    complete = chain_status(walk, nodes).where("status = 'complete'").join(runs, ["run"])
    days = complete.where(~F.endswith(F.col("extract"), F.lit("_DELETED"))).groupBy(object_column(F.col("extract")).alias("object"))
    return {r["object"]: r["day"] for r in days.agg(utc_date(F.max("run_at")).alias("day")).collect()}


def extract_since_last_run(
    spark: SparkSession, tables_dir: str, until: date = date(2024, 6, 21), landing_root: str | None = None
) -> DataFrame:
    """Land every record changed since the day of its object's last complete
    run, and before ``until``; all records of an object without such a run.
    Returns the landed records' ids with the start of their period."""
    root = landing_root or scratch_dir(spark, "landing")
    since = last_complete_days(spark, read_table(spark, tables_dir, "result_pages"))
    parts = []
    for obj, _, df in catalog_frames(spark, tables_dir):
        changed = F.col("LastModifiedDate") < instant_lit(local_midnight(until))
        start = F.lit(None).cast("timestamp")
        if obj in since:
            start = instant_lit(local_midnight(since[obj]))
            changed = changed & (F.col("LastModifiedDate") >= start)
        path = landing_path(root, f"query_{obj}_SINCE_LAST_RUN", _noon(until - timedelta(days=1)))
        write_tsv(df.where(changed), path)
        landed = read_tsv(spark, path, tsv_schema(df))
        parts.append(landed.select(F.lit(obj).alias("object"), "Id", "LastModifiedDate", start.alias("since")))
    return reduce(DataFrame.unionByName, parts)


#: Survey answers with the task they belong to and the people behind it.
SURVEY_RESULTS = """
SELECT a.Id, a.QuestionCode, a.Score, a.AnswerText, a.LastModifiedDate, t.Subject AS TaskSubject,
       c.LastName AS ContactLastName, o.Name AS AccountName, u.Username AS OwnerUsername
FROM crm_answers a
LEFT JOIN crm_tasks t ON a.TaskId = t.Id
LEFT JOIN crm_contacts c ON t.WhoId = c.Id
LEFT JOIN crm_accounts o ON c.AccountId = o.Id
LEFT JOIN crm_users u ON t.OwnerId = u.Id
"""


#: The same selection in DuckDB's SQL, empty text as null, for tests.
RECENT_SURVEY_RESULTS_SQL = """
SELECT a.Id, nullif(a.QuestionCode, '') AS QuestionCode, a.Score, nullif(a.AnswerText, '') AS AnswerText, a.LastModifiedDate,
       nullif(t.Subject, '') AS TaskSubject, nullif(c.LastName, '') AS ContactLastName, nullif(o.Name, '') AS AccountName,
       nullif(u.Username, '') AS OwnerUsername
FROM crm_answers a
LEFT JOIN crm_tasks t ON a.TaskId = t.Id
LEFT JOIN crm_contacts c ON t.WhoId = c.Id
LEFT JOIN crm_accounts o ON c.AccountId = o.Id
LEFT JOIN crm_users u ON t.OwnerId = u.Id
WHERE a.LastModifiedDate >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND a.LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00'
"""


def survey_result_extract(
    spark: SparkSession,
    tables_dir: str,
    query: str = SURVEY_RESULTS,
    days: int = 30,
    as_of: datetime = REPORT_AS_OF,
    landing_root: str | None = None,
) -> DataFrame:
    """Land the last ``days`` days of a base query that joins several objects,
    and read the landed rows back."""
    root = landing_root or scratch_dir(spark, "landing")
    base = base_query(spark, tables_dir, query)
    report = extract_entries(spark, [("survey_result", base)], "LAST_N_DAYS", as_of, root, n=days).first()
    if report["status"] == "failed":
        raise RuntimeError(f"landing {report['extract']} failed: {report['error']}")
    return read_tsv(spark, report["path"], tsv_schema(base))


def _digest(df: DataFrame) -> Column:
    """A digest of all of a row's values but ``attributes``; null and empty
    text count as equal, as they do in landed files."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    values = [F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in sorted(df.columns)]
    return F.sha2(F.to_json(F.struct(*values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def land_by_months(df: DataFrame, root: str, column: str = "CreatedDate") -> DataFrame:
    """Land ``df`` as one extract with a folder ``month=...`` for each UTC
    month of ``column``, all in one parallel write, and compare it with what
    reads back: one row per Id that either side has, with its ``month``, how
    often it was ``selected`` and ``landed``, and whether both are ``equal``."""
    spark = df.sparkSession
    month = F.date_format(F.trunc(utc_date(F.col(column)), "month"), "yyyy-MM-dd")
    rows = landable(df)
    write_tsv(rows.withColumn("month", month), root, partition_by=("month",))
    landed = read_tsv(spark, root, T.StructType([*rows.schema.fields, T.StructField("month", T.StringType())]))
    sides = rows.select("Id", month.alias("month"), _digest(rows).alias("digest"), F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        landed.select("Id", "month", _digest(landed.drop("month")).alias("digest"), F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    return sides.groupBy("Id", "month").agg(
        F.sum("s").alias("selected"),
        F.sum("l").alias("landed"),
        (F.min("digest") == F.max("digest")).alias("equal"),
    )


def extract_by_key_ranges(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land all tasks in monthly ranges of their creation and count, for each,
    the rows selected, landed and equal on both sides. Ids that are missing,
    doubled or changed are written beside the extract, which is complete only
    if there are none."""
    root = (landing_root or scratch_dir(spark, "landing")).rstrip("/")
    compared = land_by_months(read_table(spark, tables_dir, "crm_tasks"), f"{root}/query_survey_task")
    good = F.col("equal") & (F.col("selected") == 1) & (F.col("landed") == 1)
    compared.where(~good).write.mode("overwrite").parquet(f"{root}/differences")
    start = F.to_date("month")
    return compared.groupBy(start.alias("range_start")).agg(
        F.sum("selected").alias("selected"),
        F.sum("landed").alias("landed"),
        F.sum(F.when(F.col("equal") & (F.col("selected") > 0), F.col("landed")).otherwise(0)).alias("matching"),
    ).select("range_start", F.add_months("range_start", 1).alias("range_end"), "selected", "landed", "matching")
