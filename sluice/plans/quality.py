"""Checks on object records before they are loaded, and activity monitoring.

``validate_records`` tests every task against the service's rules in one
pass over the task table: foreign-key checks are left outer joins
on the key, with null keys spread over distinct never-matching values
so that the 20-30% of tasks without a contact or account do not all land in
one shuffle partition. The user table is small and does not grow with the
data, so Spark's own size check (``autoBroadcastJoinThreshold``, and AQE at
run time) broadcasts it; the owner with a tenth of all tasks then needs no
shuffle at all. Should it ever outgrow the threshold, the join falls back
to a sort-merge join whose hot partition AQE splits.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clock import instant_lit, local_midnight, utc_date
from sluice.plans import REPORT_AS_OF
from sluice.session import scratch_dir
from sluice.sources.tables import CATALOG, catalog_frames, read_table

# Service record ids: 18 letters or digits.
ID_PATTERN = r"\A[A-Za-z0-9]{18}\z"


def _spread_nulls(ref: Column, row_id: Column) -> Column:
    """A join key equal to ``ref``, or, where ``ref`` is null, a key unique to
    the row that no record id can equal (ids never start with a NUL)."""
    return F.coalesce(ref, F.concat(F.lit("\u0000"), row_id))


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("Id").alias(name), F.lit(True).alias(f"{name}_found")).dropDuplicates([name])


def task_rule_flags(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Every task with ``broken``: the array of rule names it breaks."""
    tasks = read_table(spark, tables_dir, "crm_tasks")
    users = _ids(read_table(spark, tables_dir, "crm_users"), "owner")
    contacts = _ids(read_table(spark, tables_dir, "crm_contacts"), "who")
    accounts = _ids(read_table(spark, tables_dir, "crm_accounts"), "what")
    joined = (
        tasks.join(users, tasks["OwnerId"] == users["owner"], "left")
        .join(contacts, _spread_nulls(tasks["WhoId"], tasks["Id"]) == contacts["who"], "left")
        .join(accounts, _spread_nulls(tasks["WhatId"], tasks["Id"]) == accounts["what"], "left")
    )
    lmd = F.col("LastModifiedDate")
    rules = [
        ("bad_id", ~F.col("Id").rlike(ID_PATTERN)),
        ("modified_before_created", lmd < F.col("CreatedDate")),
        ("stamp_before_modified", F.col("SystemModstamp") < lmd),
        ("future", lmd > instant_lit(as_of)),
        ("unknown_owner", F.col("owner_found").isNull()),
        ("unknown_who", F.col("WhoId").isNotNull() & F.col("who_found").isNull()),
        ("unknown_what", F.col("WhatId").isNotNull() & F.col("what_found").isNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return joined.select(*(tasks[c] for c in tasks.columns), broken.alias("broken"))


def validate_records(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, quarantine_root: str | None = None
) -> DataFrame:
    """One row per task and broken rule. Whole tasks are written: failing ones
    with their rules below ``passed=false``, the others below ``passed=true``
    for the load; the rule rows are read back from the failing ones."""
    flags = task_rule_flags(spark, tables_dir, as_of)
    root = (quarantine_root or scratch_dir(spark, "validated")).rstrip("/")
    flags.withColumn("passed", F.size("broken") == 0).write.mode("overwrite").partitionBy(
        "passed"
    ).parquet(root)
    checked = spark.read.parquet(root)
    return checked.where(~F.col("passed")).select("Id", F.explode("broken").alias("rule"))


def daily_change_volume(
    spark: SparkSession, tables_dir: str, first: date = date(2024, 5, 20), last: date = date(2024, 6, 18)
) -> DataFrame:
    """Per catalog object and UTC day in ``first``..``last``: records created,
    modified after creation, and soft-deleted (last change that day).

    Each table is scanned once; each row contributes at most one created and
    one modified-or-deleted event, counted with a map-side combining
    aggregate. Days without activity are filled in from a small calendar of
    the requested days, joined on (object, day).
    """
    parts = []
    start, end = instant_lit(local_midnight(first)), instant_lit(local_midnight(last + timedelta(days=1)))
    recent = lambda c: (F.col(c) >= start) & (F.col(c) < end)
    for obj, _table, df in catalog_frames(spark, tables_dir, CATALOG):
        df = df.where(recent("CreatedDate") | recent("LastModifiedDate"))  # reaches the scan
        created_day = utc_date(F.col("CreatedDate"))
        modified_day = utc_date(F.col("LastModifiedDate"))
        deleted = F.col("IsDeleted").eqNullSafe(True) if "IsDeleted" in df.columns else F.lit(False)
        events = df.select(
            F.explode(
                F.array(
                    F.struct(created_day.alias("day"), F.lit(1).alias("c"), F.lit(0).alias("m"), F.lit(0).alias("d")),
                    F.struct(
                        modified_day.alias("day"),
                        F.lit(0).alias("c"),
                        (F.col("LastModifiedDate") > F.col("CreatedDate")).cast("int").alias("m"),
                        deleted.cast("int").alias("d"),
                    ),
                )
            ).alias("e")
        ).where(F.col("e.day").between(F.lit(first), F.lit(last)))
        parts.append(
            events.groupBy(F.col("e.day").alias("day")).agg(
                F.sum("e.c").cast("bigint").alias("created"),
                F.sum(F.coalesce("e.m", F.lit(0))).cast("bigint").alias("modified"),
                F.sum(F.coalesce("e.d", F.lit(0))).cast("bigint").alias("deleted"),
            ).select(F.lit(obj).alias("object"), "*")
        )
    counts = reduce(DataFrame.unionByName, parts)
    objects = [obj for obj, _ in CATALOG]
    calendar = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(o) for o in objects])).alias("object"))
        .select("object", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    )
    return calendar.join(counts, ["object", "day"], "left").select(
        "object",
        "day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("created", "modified", "deleted")],
    )


# Reference SQL (DuckDB, tables as views under their own names) stating
# what the queries above return; tests compare the queries with it.

BROKEN_TASK_RULES_SQL = r"""
SELECT Id, rule FROM (
    SELECT Id, 'bad_id' AS rule FROM crm_tasks WHERE NOT regexp_matches(Id, '^[A-Za-z0-9]{18}$')
    UNION ALL SELECT Id, 'modified_before_created' FROM crm_tasks WHERE LastModifiedDate < CreatedDate
    UNION ALL SELECT Id, 'stamp_before_modified' FROM crm_tasks WHERE SystemModstamp < LastModifiedDate
    UNION ALL SELECT Id, 'future' FROM crm_tasks WHERE LastModifiedDate > TIMESTAMPTZ '2024-06-19 12:00:00+00'
    UNION ALL SELECT Id, 'unknown_owner' FROM crm_tasks t WHERE NOT EXISTS (SELECT 1 FROM crm_users u WHERE u.Id = t.OwnerId)
    UNION ALL SELECT Id, 'unknown_who' FROM crm_tasks t WHERE WhoId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_contacts c WHERE c.Id = t.WhoId)
    UNION ALL SELECT Id, 'unknown_what' FROM crm_tasks t WHERE WhatId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_accounts a WHERE a.Id = t.WhatId))
"""

DAILY_VOLUME_SQL = r"""
SELECT 'survey_task' AS object, d.day,
  (SELECT count(*) FROM crm_tasks WHERE timezone('UTC', CreatedDate)::DATE = d.day) AS created,
  (SELECT count(*) FROM crm_tasks WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND LastModifiedDate > CreatedDate) AS modified,
  (SELECT count(*) FROM crm_tasks WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND IsDeleted) AS deleted
FROM (SELECT unnest(range(DATE '2024-05-20', DATE '2024-06-19', INTERVAL 1 DAY))::DATE AS day) d
UNION ALL SELECT 'survey_answer' AS object, d.day,
  (SELECT count(*) FROM crm_answers WHERE timezone('UTC', CreatedDate)::DATE = d.day) AS created,
  (SELECT count(*) FROM crm_answers WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND LastModifiedDate > CreatedDate) AS modified,
  (SELECT count(*) FROM crm_answers WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND IsDeleted) AS deleted
FROM (SELECT unnest(range(DATE '2024-05-20', DATE '2024-06-19', INTERVAL 1 DAY))::DATE AS day) d
UNION ALL SELECT 'user' AS object, d.day,
  (SELECT count(*) FROM crm_users WHERE timezone('UTC', CreatedDate)::DATE = d.day) AS created,
  (SELECT count(*) FROM crm_users WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND LastModifiedDate > CreatedDate) AS modified,
  (SELECT count(*) FROM crm_users WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND false) AS deleted
FROM (SELECT unnest(range(DATE '2024-05-20', DATE '2024-06-19', INTERVAL 1 DAY))::DATE AS day) d
UNION ALL SELECT 'contact' AS object, d.day,
  (SELECT count(*) FROM crm_contacts WHERE timezone('UTC', CreatedDate)::DATE = d.day) AS created,
  (SELECT count(*) FROM crm_contacts WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND LastModifiedDate > CreatedDate) AS modified,
  (SELECT count(*) FROM crm_contacts WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND IsDeleted) AS deleted
FROM (SELECT unnest(range(DATE '2024-05-20', DATE '2024-06-19', INTERVAL 1 DAY))::DATE AS day) d
UNION ALL SELECT 'account' AS object, d.day,
  (SELECT count(*) FROM crm_accounts WHERE timezone('UTC', CreatedDate)::DATE = d.day) AS created,
  (SELECT count(*) FROM crm_accounts WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND LastModifiedDate > CreatedDate) AS modified,
  (SELECT count(*) FROM crm_accounts WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND IsDeleted) AS deleted
FROM (SELECT unnest(range(DATE '2024-05-20', DATE '2024-06-19', INTERVAL 1 DAY))::DATE AS day) d
UNION ALL SELECT 'order' AS object, d.day,
  (SELECT count(*) FROM crm_orders WHERE timezone('UTC', CreatedDate)::DATE = d.day) AS created,
  (SELECT count(*) FROM crm_orders WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND LastModifiedDate > CreatedDate) AS modified,
  (SELECT count(*) FROM crm_orders WHERE timezone('UTC', LastModifiedDate)::DATE = d.day AND IsDeleted) AS deleted
FROM (SELECT unnest(range(DATE '2024-05-20', DATE '2024-06-19', INTERVAL 1 DAY))::DATE AS day) d
"""
