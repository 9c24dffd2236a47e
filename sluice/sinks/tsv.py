"""UTF-8 tab-separated text with a header line.

Fields holding a tab, quote or line break are quoted and quotes doubled;
nothing is trimmed; timestamps keep microseconds and are written in UTC.
Nulls and empty strings both land as an empty field, so empty strings read
back as null. Nested values are landed as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import TSV_TIME_FORMAT

ATTRIBUTES = "attributes"

_COMMON = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TSV_TIME_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {**_COMMON, "header": "true", "lineSep": "\n", "emptyValue": ""}

READ_OPTIONS = {**_COMMON, "multiLine": "true", "mode": "PERMISSIVE"}


def drop_attributes(df: DataFrame) -> DataFrame:
    """Drop the service's metadata column spelled exactly ``attributes``;
    a frame without it is returned as it is."""
    if ATTRIBUTES not in df.columns:
        return df
    return df.select([F.col(f"`{c}`") for c in df.columns if c != ATTRIBUTES])


def landable(df: DataFrame) -> DataFrame:
    """Drop ``attributes`` and turn nested columns into JSON text."""
    df = drop_attributes(df)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType, T.VariantType)):
            c = F.to_json(c).alias(field.name)
        cols.append(c)
    return df.select(cols)


def write_tsv(df: DataFrame, path: str, max_records_per_file: int = 100_000, partition_by: tuple[str, ...] = (), header: bool = True) -> int:
    """Write ``df`` as tab-separated part files under ``path``, replacing what
    was there, and return the number of rows written.

    The count is taken by an observation while the rows are written -- there
    is no second pass over the data. Each part file carries the header, unless
    ``header`` is false, so any one of them reads back on its own; ``max_records_per_file`` bounds
    file size (a few tens of MB of text) so that downstream multi-line
    reads, which take a whole file per task, stay parallel and small.
    Columns of ``partition_by`` become folders instead of fields.
    """
    obs = Observation("landed")
    observed = landable(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .options(**WRITE_OPTIONS | {"header": str(header).lower()})
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_by)
        .csv(path)
    )
    return int(obs.get["rows"])


def tsv_schema(df: DataFrame) -> T.StructType:
    """The schema the landed text of ``df`` reads back with."""
    return landable(df).schema


def read_tsv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | None = None,
    header: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read tab-separated text written by :func:`write_tsv` or the landing
    job. Without a schema every column is a string named by the header (or
    ``_c0``, ``_c1``, ... when ``header`` is false)."""
    reader = spark.read.options(**READ_OPTIONS).option("header", str(header).lower()).option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def drop_blank_records(df: DataFrame) -> DataFrame:
    """Leave out rows without any text. Spark's reader turns a blank line into a
    row of nulls, which cannot be told from a line of empty fields; jobs that
    must keep the latter parse files with ``sluice.operators.tsv_records``."""
    blank = F.lit(True)
    for c in df.columns:
        blank = blank & F.coalesce(F.col(f"`{c}`").rlike(r"^[ \t\r]*$"), F.lit(True))
    return df.where(~blank)
