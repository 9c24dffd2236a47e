"""Landing the result of a user's own SQL text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.sql_periods import register_periods
from sluice.plans import REPORT_AS_OF
from sluice.plans.extract import landing_path
from sluice.session import scratch_dir
from sluice.sinks.tsv import read_tsv, tsv_schema, write_tsv
from sluice.sources.tables import CATALOG, read_table

ORDER_ACTIVITY = """
SELECT o.Id, o.OrderNumber, o.CloseDate, a.Name AS AccountName, coalesce(t.tasks, 0) AS tasks
FROM `order` o
LEFT JOIN account a ON a.Id = o.AccountId
LEFT JOIN (
  SELECT WhatId, count(*) AS tasks FROM survey_task WHERE in_last_n_days(LastModifiedDate, 30) GROUP BY WhatId
) t ON t.WhatId = o.AccountId
WHERE date_in_last_month(o.CloseDate)
"""


def land_query(
    spark: SparkSession, tables_dir: str, name: str, sql: str, as_of: datetime = REPORT_AS_OF, tz: str = "UTC", landing_root: str | None = None
) -> DataFrame:
    """Land the result of ``sql`` as ``<name>/YYYY/MM/DD/`` and read it back.

    The text is Spark SQL over the catalog's objects by their names and may use
    the period functions of :mod:`sluice.functions.sql_periods`. Errors in it,
    such as an unknown keyword, are raised before anything lands."""
    for obj, table in CATALOG:
        read_table(spark, tables_dir, table).createOrReplaceTempView(obj)
    register_periods(spark, as_of, tz)
    rows = spark.sql(sql)
    path = landing_path(landing_root or scratch_dir(spark, "landing"), name, as_of, tz)
    write_tsv(rows, path)
    return read_tsv(spark, path, tsv_schema(rows))


def user_sql_periods(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Orders that closed last month, with their account and its recent tasks."""
    return land_query(spark, tables_dir, "query_order_activity", ORDER_ACTIVITY, landing_root=landing_root)


# Reference SQL (DuckDB, tables as views under their own names) stating what the
# query above returns; tests compare the query with it.

ORDER_ACTIVITY_SQL = r"""
SELECT o.Id, nullif(o.OrderNumber, '') AS OrderNumber, o.CloseDate, nullif(a.Name, '') AS AccountName,
    (SELECT count(*) FROM crm_tasks t WHERE t.WhatId = o.AccountId
        AND t.LastModifiedDate >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND t.LastModifiedDate < TIMESTAMPTZ '2024-06-20 00:00:00+00') AS tasks
FROM crm_orders o LEFT JOIN crm_accounts a ON a.Id = o.AccountId
WHERE o.CloseDate >= DATE '2024-05-01' AND o.CloseDate < DATE '2024-06-01'
"""
