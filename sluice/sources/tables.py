"""The object catalog and its tables.

The catalog is an ordered list of ``(object name, table name)`` pairs. Each
entry's base query is a DataFrame over the table; the shipped base queries
select every column of every row, and any DataFrame or Spark SQL text can be
used instead (joins, filters and projections are then Catalyst's business).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Catalog of the scheduled extract, in run order: object name, table.
CATALOG = (
    ("survey_task", "crm_tasks"),
    ("survey_answer", "crm_answers"),
    ("user", "crm_users"),
    ("contact", "crm_contacts"),
    ("account", "crm_accounts"),
    ("order", "crm_orders"),
)

# Catalog of the creation-time variant, in run order.
CREATED_CATALOG = (
    ("contact", "crm_contacts"),
    ("user", "crm_users"),
    ("account", "crm_accounts"),
)

# Objects whose records arrive in exported result pages.
PAGED_OBJECTS = ("contact", "account", "survey_answer")


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def base_query(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """A base query in Spark SQL, which can join all tables of the catalog by
    their names."""
    for _, table in CATALOG:
        read_table(spark, tables_dir, table).createOrReplaceTempView(table)
    return spark.sql(sql)


def catalog_frames(
    spark: SparkSession,
    tables_dir: str,
    catalog: Iterable[tuple[str, str]] = CATALOG,
) -> list[tuple[str, str, DataFrame]]:
    """``(object, table, DataFrame of the whole table)`` for each catalog entry, in order."""
    return [(obj, table, read_table(spark, tables_dir, table)) for obj, table in catalog]
