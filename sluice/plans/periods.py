"""Ready-made period selections over the object tables.

Each function reads one table from ``tables_dir`` and returns the rows a
run at ``as_of`` would select, with the columns needed to check that
period. The predicates come from :mod:`sluice.functions.periods`.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.periods import KEYWORDS, apply_period, extract_name_of, has_column, period_condition
from sluice.plans import REPORT_AS_OF
from sluice.sinks.tsv import drop_attributes
from sluice.sources.tables import base_query, catalog_frames, read_table

TASK_COLUMNS = ("Id", "IsDeleted", "LastModifiedDate")


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crm_tasks")


def _task_period(spark, tables_dir, keyword, as_of, **options) -> DataFrame:
    return apply_period(_tasks(spark, tables_dir), keyword, as_of, **options).select(*TASK_COLUMNS)


def period_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task, soft-deleted ones included: a full dump adds no condition."""
    return _task_period(spark, tables_dir, "FULL", REPORT_AS_OF)


def period_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft-deleted tasks, with no time bound."""
    return _task_period(spark, tables_dir, "DELETED", REPORT_AS_OF)


def period_yesterday(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Tasks last modified yesterday (local midnights of ``tz``)."""
    return _task_period(spark, tables_dir, "YESTERDAY", as_of, tz=tz)


def period_today(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Tasks modified from today's midnight on, later rows included."""
    return _task_period(spark, tables_dir, "TODAY", as_of, tz=tz)


def period_last_n_days(
    spark: SparkSession, tables_dir: str, n: int = 2, as_of: datetime = REPORT_AS_OF, tz: str = "UTC"
) -> DataFrame:
    """Tasks modified in the last ``n`` days plus today."""
    return _task_period(spark, tables_dir, "LAST_N_DAYS", as_of, n=n, tz=tz)


def period_this_week(
    spark: SparkSession, tables_dir: str, week_start: str = "MON", as_of: datetime = REPORT_AS_OF, tz: str = "UTC"
) -> DataFrame:
    """Tasks modified before this week began (the coded THIS_WEEK)."""
    return _task_period(spark, tables_dir, "THIS_WEEK", as_of, week_start=week_start, tz=tz)


def period_last_week(
    spark: SparkSession, tables_dir: str, week_start: str = "MON", as_of: datetime = REPORT_AS_OF, tz: str = "UTC"
) -> DataFrame:
    """Tasks modified from the start of this week on (the coded LAST_WEEK)."""
    return _task_period(spark, tables_dir, "LAST_WEEK", as_of, week_start=week_start, tz=tz)


def period_this_month(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Tasks modified before this month began (the coded THIS_MONTH)."""
    return _task_period(spark, tables_dir, "THIS_MONTH", as_of, tz=tz)


def period_last_month(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Orders whose close date is on or after this month's first day."""
    orders = read_table(spark, tables_dir, "crm_orders")
    return apply_period(orders, "LAST_MONTH", as_of, tz=tz).select("Id", "CloseDate", "LastModifiedDate")


def period_documented(
    spark: SparkSession,
    tables_dir: str,
    keyword: str = "TODAY",
    as_of: datetime = REPORT_AS_OF,
    tz: str = "UTC",
    week_start: str = "MON",
) -> DataFrame:
    """Orders inside the documented, bounded range of ``keyword``."""
    orders = read_table(spark, tables_dir, "crm_orders")
    selected = apply_period(orders, keyword, as_of, tz=tz, week_start=week_start, bounds="documented")
    return selected.select("Id", "LastModifiedDate", "CloseDate")


def period_by_created(
    spark: SparkSession, tables_dir: str, keyword: str = "YESTERDAY", as_of: datetime = REPORT_AS_OF, tz: str = "UTC"
) -> DataFrame:
    """New contacts rather than changed ones: the period applies to CreatedDate."""
    contacts = read_table(spark, tables_dir, "crm_contacts")
    n = 2 if keyword.upper() == "LAST_N_DAYS" else None
    selected = apply_period(contacts, keyword, as_of, column="CreatedDate", close_column="CreatedDate", n=n, tz=tz)
    return selected.select("Id", "CreatedDate", "LastModifiedDate")


# Base query with a condition of its own; the period is ANDed onto it whole.
COMPLETED_OR_HIGH_SQL = "SELECT * FROM crm_tasks WHERE Status = 'Completed' OR Priority = 'High'"


def period_with_base_filter(
    spark: SparkSession, tables_dir: str, base_sql: str = COMPLETED_OR_HIGH_SQL, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """A YESTERDAY period ANDed onto a base query that has its own OR condition."""
    base = base_query(spark, tables_dir, base_sql)
    return apply_period(base, "YESTERDAY", as_of).select("Id", "Status", "Priority", "LastModifiedDate")


def catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalog entry: its name, source table and the row count of
    its base query (the whole table for the shipped, empty base queries)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"query_{obj}").alias("name"), F.lit(table).alias("source"), "row_count"
        )
        for obj, table, df in catalog_frames(spark, tables_dir)
    ]
    return reduce(DataFrame.unionByName, parts)


def deleted_skips_object(spark: SparkSession, tables_dir: str, keyword: str = "DELETED", as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Which catalog entries a run includes. In a DELETED run the entry with no
    deletion flag is left out; ``row_count`` is what an included entry selects."""
    key = keyword.upper()
    parts = []
    for obj, _table, df in catalog_frames(spark, tables_dir):
        name = f"query_{obj}_{key}" if key != "FULL" else f"query_{obj}"
        included = key != "DELETED" or has_column(df, "IsDeleted")
        if included:
            n = 2 if key == "LAST_N_DAYS" else None
            cond = period_condition(df, key, as_of, n=n)
            agg = df.agg(F.count_if(cond if cond is not None else F.lit(True)).cast("bigint").alias("row_count"))
        else:
            agg = df.limit(0).agg(F.lit(None).cast("bigint").alias("row_count"))
        parts.append(agg.select(F.lit(name).alias("extract"), F.lit(included).alias("included"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def period_counts_matrix(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, n: int = 2, tz: str = "UTC", week_start: str = "MON"
) -> DataFrame:
    """Rows each catalog object would give for every keyword, counted in one
    scan per table with one conditional count per keyword."""
    parts = []
    for obj, _table, df in catalog_frames(spark, tables_dir):
        counts, names = [], []
        for key in KEYWORDS:
            try:
                cond = period_condition(df, key, as_of, n=n if key == "LAST_N_DAYS" else None, tz=tz, week_start=week_start)
            except LookupError:
                if key == "DELETED":
                    continue  # an object without a deletion flag has no DELETED run
                cond = F.lit(False)
            counts.append(F.count_if(cond if cond is not None else F.lit(True)).cast("bigint").alias(key))
            names.append(key)
        wide = df.agg(*counts)
        stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("period"), F.col(k).alias("row_count")) for k in names]))
        parts.append(wide.select(stacked.alias("s")).select(F.lit(obj).alias("object"), "s.period", "s.row_count"))
    return reduce(DataFrame.unionByName, parts)


def extract_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract that each catalog object and keyword lands as, and the rows it
    would hold now."""
    counts = period_counts_matrix(spark, tables_dir)
    return counts.select("object", "period", extract_name_of(F.col("object"), F.col("period")).alias("extract"), "row_count")


def drop_attributes_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts without the service's ``attributes`` metadata column."""
    return drop_attributes(read_table(spark, tables_dir, "crm_accounts"))




# Reference SQL (DuckDB, tables as views under their own names) stating
# what the queries above return; tests compare the queries with it.

ALL_TASKS_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks
"""

DELETED_TASKS_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks WHERE IsDeleted
"""

TASKS_CHANGED_YESTERDAY_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00'
"""

TASKS_CHANGED_FROM_TODAY_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00'
"""

TASKS_CHANGED_LAST_2_DAYS_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00'
"""

TASKS_CHANGED_BEFORE_THIS_WEEK_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-17 00:00:00+00'
"""

TASKS_CHANGED_FROM_THIS_WEEK_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00'
"""

TASKS_CHANGED_BEFORE_THIS_MONTH_SQL = r"""
SELECT Id, IsDeleted, LastModifiedDate FROM crm_tasks WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""

ORDERS_CLOSING_FROM_THIS_MONTH_SQL = r"""
SELECT Id, CloseDate, LastModifiedDate FROM crm_orders WHERE CloseDate >= DATE '2024-06-01'
"""

ORDERS_CHANGED_TODAY_SQL = r"""
SELECT Id, LastModifiedDate, CloseDate FROM crm_orders WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00'
"""

CONTACTS_CREATED_YESTERDAY_SQL = r"""
SELECT Id, CreatedDate, LastModifiedDate FROM crm_contacts WHERE CreatedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND CreatedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00'
"""

COMPLETED_OR_HIGH_TASKS_YESTERDAY_SQL = r"""
SELECT Id, Status, Priority, LastModifiedDate FROM crm_tasks WHERE (Status = 'Completed' OR Priority = 'High') AND LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00'
"""

ACCOUNTS_WITHOUT_ATTRIBUTES_SQL = r"""
SELECT * EXCLUDE (attributes) FROM crm_accounts
"""

CATALOG_ROW_COUNTS_SQL = r"""
SELECT 'query_survey_task' AS name, 'crm_tasks' AS source, count(*) AS row_count FROM crm_tasks
  UNION ALL SELECT 'query_survey_answer', 'crm_answers', count(*) FROM crm_answers
  UNION ALL SELECT 'query_user', 'crm_users', count(*) FROM crm_users
  UNION ALL SELECT 'query_contact', 'crm_contacts', count(*) FROM crm_contacts
  UNION ALL SELECT 'query_account', 'crm_accounts', count(*) FROM crm_accounts
  UNION ALL SELECT 'query_order', 'crm_orders', count(*) FROM crm_orders
"""

DELETED_RUN_ENTRIES_SQL = r"""
SELECT 'query_survey_task_DELETED' AS extract, true AS included, count(*) FILTER (WHERE IsDeleted) AS row_count FROM crm_tasks
  UNION ALL SELECT 'query_survey_answer_DELETED', true, count(*) FILTER (WHERE IsDeleted) FROM crm_answers
  UNION ALL SELECT 'query_user_DELETED', false, NULL FROM (SELECT 1)
  UNION ALL SELECT 'query_contact_DELETED', true, count(*) FILTER (WHERE IsDeleted) FROM crm_contacts
  UNION ALL SELECT 'query_account_DELETED', true, count(*) FILTER (WHERE IsDeleted) FROM crm_accounts
  UNION ALL SELECT 'query_order_DELETED', true, count(*) FILTER (WHERE IsDeleted) FROM crm_orders
"""

PERIOD_COUNTS_SQL = r"""
SELECT 'survey_task' AS object, 'FULL' AS period, count(*) FILTER (WHERE true) AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'DELETED' AS period, count(*) FILTER (WHERE IsDeleted) AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'YESTERDAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'TODAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'LAST_N_DAYS' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00') AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'THIS_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'LAST_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'THIS_MONTH' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_task' AS object, 'LAST_MONTH' AS period, count(*) FILTER (WHERE false) AS row_count FROM crm_tasks
UNION ALL SELECT 'survey_answer' AS object, 'FULL' AS period, count(*) FILTER (WHERE true) AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'DELETED' AS period, count(*) FILTER (WHERE IsDeleted) AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'YESTERDAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'TODAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'LAST_N_DAYS' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00') AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'THIS_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'LAST_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'THIS_MONTH' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS row_count FROM crm_answers
UNION ALL SELECT 'survey_answer' AS object, 'LAST_MONTH' AS period, count(*) FILTER (WHERE false) AS row_count FROM crm_answers
UNION ALL SELECT 'user' AS object, 'FULL' AS period, count(*) FILTER (WHERE true) AS row_count FROM crm_users
UNION ALL SELECT 'user' AS object, 'YESTERDAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_users
UNION ALL SELECT 'user' AS object, 'TODAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_users
UNION ALL SELECT 'user' AS object, 'LAST_N_DAYS' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00') AS row_count FROM crm_users
UNION ALL SELECT 'user' AS object, 'THIS_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_users
UNION ALL SELECT 'user' AS object, 'LAST_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_users
UNION ALL SELECT 'user' AS object, 'THIS_MONTH' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS row_count FROM crm_users
UNION ALL SELECT 'user' AS object, 'LAST_MONTH' AS period, count(*) FILTER (WHERE false) AS row_count FROM crm_users
UNION ALL SELECT 'contact' AS object, 'FULL' AS period, count(*) FILTER (WHERE true) AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'DELETED' AS period, count(*) FILTER (WHERE IsDeleted) AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'YESTERDAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'TODAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'LAST_N_DAYS' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00') AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'THIS_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'LAST_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'THIS_MONTH' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS row_count FROM crm_contacts
UNION ALL SELECT 'contact' AS object, 'LAST_MONTH' AS period, count(*) FILTER (WHERE false) AS row_count FROM crm_contacts
UNION ALL SELECT 'account' AS object, 'FULL' AS period, count(*) FILTER (WHERE true) AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'DELETED' AS period, count(*) FILTER (WHERE IsDeleted) AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'YESTERDAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'TODAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'LAST_N_DAYS' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00') AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'THIS_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'LAST_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'THIS_MONTH' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS row_count FROM crm_accounts
UNION ALL SELECT 'account' AS object, 'LAST_MONTH' AS period, count(*) FILTER (WHERE false) AS row_count FROM crm_accounts
UNION ALL SELECT 'order' AS object, 'FULL' AS period, count(*) FILTER (WHERE true) AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'DELETED' AS period, count(*) FILTER (WHERE IsDeleted) AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'YESTERDAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-18 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'TODAY' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-19 00:00:00+00') AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'LAST_N_DAYS' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00' AND LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00') AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'THIS_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'LAST_WEEK' AS period, count(*) FILTER (WHERE LastModifiedDate >= TIMESTAMPTZ '2024-06-17 00:00:00+00') AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'THIS_MONTH' AS period, count(*) FILTER (WHERE LastModifiedDate < TIMESTAMPTZ '2024-06-01 00:00:00+00') AS row_count FROM crm_orders
UNION ALL SELECT 'order' AS object, 'LAST_MONTH' AS period, count(*) FILTER (WHERE CloseDate >= DATE '2024-06-01') AS row_count FROM crm_orders
"""
