"""Typing landed text: declared types per object, and text-to-type casts."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.clock import api_time
from sluice.functions.periods import KEYWORDS
from sluice.sources.tables import CATALOG, read_table

_WHOLE = r"^-?(0|[1-9][0-9]*)(\.0+)?$"


def object_of_extract(extract: str) -> str:
    """``query_survey_task_YESTERDAY`` -> ``survey_task``; ``query_order`` -> ``order``."""
    name = extract[len("query_"):] if extract.startswith("query_") else extract
    for key in sorted(KEYWORDS, key=len, reverse=True):
        if name.endswith("_" + key):
            return name[: -len(key) - 1]
    return name


def declared_types(spark: SparkSession, tables_dir: str, catalog=CATALOG) -> dict[str, dict[str, T.DataType]]:
    """Column types per catalog object, taken from the object tables' schemas
    (only file footers are read)."""
    out = {}
    for obj, table in catalog:
        schema = read_table(spark, tables_dir, table).schema
        out[obj] = {f.name: f.dataType for f in schema.fields}
    return out


def cast_text(text: Column, dtype: T.DataType) -> Column:
    """Landed text to ``dtype``; text that does not fit gives null.

    Booleans accept any case of true/false; whole numbers may carry a
    ``.0`` tail (how a data-frame library writes integers next to nulls);
    times are service text such as ``2024-06-16T07:22:51.364+0000``. Nested
    types are read from JSON text.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low.isin("true", "false"), low == F.lit("true"))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(_WHOLE), text.try_cast("decimal(38,6)").try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return text.try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return api_time(text)
    if isinstance(dtype, T.TimestampNTZType):
        return text.try_cast(T.TimestampNTZType())
    if isinstance(dtype, T.VariantType):
        return F.try_parse_json(text)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.from_json(text, dtype)
    return text
