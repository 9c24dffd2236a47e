"""Exported result documents: one JSON document per result page,
``{totalSize, done, nextRecordsUrl, records: [...]}``.

Documents are read with a declared schema, so nothing is inferred and a
key a document or record lacks is null. Files are read in parallel, one
task per group of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import api_time

# Record fields every object shares; times arrive as service text.
CORE_RECORD = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("IsDeleted", T.BooleanType()),
        T.StructField("LastModifiedDate", T.StringType()),
        T.StructField("CreatedDate", T.StringType()),
    ]
)


def page_schema(record: T.StructType = CORE_RECORD, with_run: bool = False) -> T.StructType:
    """Schema of one result document; ``with_run`` adds the run columns that
    exported documents may carry (locator, extract, run_at)."""
    fields = [
        T.StructField("totalSize", T.LongType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("nextRecordsUrl", T.StringType()),
        T.StructField("records", T.ArrayType(record)),
    ]
    if with_run:
        fields = [
            T.StructField("locator", T.StringType()),
            T.StructField("extract", T.StringType()),
            T.StructField("run_at", T.StringType()),
        ] + fields
    return T.StructType(fields)


def read_result_documents(
    spark: SparkSession, paths, record: T.StructType = CORE_RECORD, one_per_file: bool = True
) -> DataFrame:
    """Result documents as rows of ``page_schema(record)``; an empty or
    missing records array is simply no records. With ``one_per_file`` each
    file is one document (of at most one page of records) and may span
    lines; otherwise files hold one document per line and are split."""
    reader = spark.read.schema(page_schema(record)).option("mode", "PERMISSIVE")
    return reader.option("multiLine", str(one_per_file).lower()).json(paths)


def document_records(pages: DataFrame, keep=("totalSize", "done"), record: T.StructType = CORE_RECORD) -> DataFrame:
    """One row per record occurrence with the ``keep`` document columns;
    record times become instants."""
    rows = pages.select(*keep, F.explode("records").alias("r"))
    cols = []
    for f in record.fields:
        c = F.col(f"r.`{f.name}`")
        if f.name in ("LastModifiedDate", "CreatedDate", "SystemModstamp") and isinstance(f.dataType, T.StringType):
            c = api_time(c)
        cols.append(c.alias(f.name))
    return rows.select(*keep, *cols)


def scan_result_all(spark: SparkSession, paths) -> DataFrame:
    """Every record of every document at ``paths``: totalSize, done and the
    core record fields."""
    return document_records(read_result_documents(spark, paths))
