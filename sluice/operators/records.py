"""Records of exported result pages.

A result page carries ``totalSize``, ``done``, ``nextRecordsUrl`` and a
JSON array of records. Records are parsed with ``from_json`` against a
declared schema -- fields a record lacks come back null, nested objects
come back as their JSON text -- and exploded to one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import api_time

TIME_FIELDS = ("LastModifiedDate", "CreatedDate", "SystemModstamp")

# Declared types of record fields seen in exported pages; any other field is
# read as text. Times are parsed from service text after extraction.
RECORD_TYPES: dict[str, T.DataType] = {
    "Id": T.StringType(),
    "IsDeleted": T.BooleanType(),
    "LastModifiedDate": T.StringType(),
    "CreatedDate": T.StringType(),
    "LastName": T.StringType(),
    "FirstName": T.StringType(),
    "Email": T.StringType(),
    "MailingPostalCode": T.StringType(),
    "Name": T.StringType(),
    "NumberOfEmployees": T.LongType(),
    "Owner": T.StringType(),
    "TaskId": T.StringType(),
    "Score": T.DoubleType(),
    "AnswerText": T.StringType(),
}

ANY_RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def record_schema(fields, types: dict[str, T.DataType] = RECORD_TYPES) -> T.StructType:
    return T.StructType([T.StructField(f, types.get(f, T.StringType())) for f in fields])


def parse_records(records: Column, fields, types: dict[str, T.DataType] = RECORD_TYPES) -> Column:
    """The JSON record array as ``array<struct>`` of the named fields."""
    return F.from_json(records, T.ArrayType(record_schema(fields, types)))


def record_count(records: Column) -> Column:
    """Number of records in a page's JSON array."""
    return F.json_array_length(records)


def page_fields(records: Column) -> Column:
    """Sorted distinct top-level field names over a page's records."""
    maps = F.from_json(records, ANY_RECORDS)
    return F.array_sort(F.array_distinct(F.flatten(F.transform(maps, lambda m: F.map_keys(m)))))


def explode_records(pages: DataFrame, fields, keep=(), types: dict[str, T.DataType] = RECORD_TYPES) -> DataFrame:
    """One row per record occurrence with the ``keep`` page columns and the
    named fields; record times are returned as instants."""
    rows = pages.select(*keep, F.explode(parse_records(F.col("records"), fields, types)).alias("r"))
    cols = [F.col(c) for c in keep]
    for f in fields:
        c = F.col(f"r.`{f}`")
        cols.append((api_time(c) if f in TIME_FIELDS and isinstance(types.get(f), T.StringType) else c).alias(f))
    return rows.select(*cols)


def object_column(extract: Column) -> Column:
    """The catalog object of a run from its extract name ``query_<object>...``."""
    stripped = F.regexp_replace(extract, r"^query_", "")
    return F.regexp_replace(stripped, r"_(FULL|DELETED|YESTERDAY|TODAY|LAST_N_DAYS|THIS_WEEK|LAST_WEEK|THIS_MONTH|LAST_MONTH)$", "")


def run_cursor(locator: Column) -> Column:
    """The run a page belongs to, by its cursor: the text after
    ``/data/query/`` up to any ``-``."""
    return F.regexp_extract(locator, r"/data/query/([^-/]*)", 1)


def object_records(pages: DataFrame, fields=("Id", "IsDeleted", "LastModifiedDate")) -> DataFrame:
    """Records with their run's object and ``run_at``."""
    recs = explode_records(pages, list(fields), keep=("extract", "run_at"))
    return recs.withColumn("object", object_column(F.col("extract")))


def newest_versions(records: DataFrame, keys=("object", "Id"), extra=("IsDeleted",)) -> DataFrame:
    """Per key, the version with the greatest LastModifiedDate, ties to the later
    ``run_at``. The max over a struct combines map-side, so an Id repeated
    across many runs shuffles one partial row per task."""
    best = records.groupBy(*keys).agg(
        F.max(F.struct("LastModifiedDate", "run_at", *extra)).alias("v")
    )
    return best.select(*keys, "v.*")

