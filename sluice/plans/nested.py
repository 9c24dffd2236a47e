"""Records with related objects inside, from page to typed Parquet.

One pass over an object's records finds every field at any depth and the type
its values have. With that schema related objects become structs: they land as
JSON text in their column and are refined back to structs, whose fields can be
selected by name. A field whose values differ in type becomes a variant, which
keeps each value's own.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.records import object_column
from sluice.plans import REPORT_AS_OF
from sluice.plans.refine import read_refined, refine_files
from sluice.session import scratch_dir
from sluice.sinks.tsv import ATTRIBUTES, write_tsv
from sluice.sources.landing import day_folder_files, list_landing
from sluice.sources.tables import read_table


def _known(dtype: T.DataType) -> T.DataType | None:
    """A found type as columns can have it: fields that are always null count as
    text, objects that are always empty are left out."""
    if isinstance(dtype, T.NullType):
        return T.StringType()
    if isinstance(dtype, T.ArrayType):
        inner = _known(dtype.elementType)
        return T.ArrayType(inner) if inner else None
    if isinstance(dtype, T.StructType):
        fields = [(f.name, _known(f.dataType)) for f in dtype.fields]
        return T.StructType([T.StructField(n, t) for n, t in fields if t]) if any(t for _, t in fields) else None
    return dtype


def record_schemas(pages: DataFrame) -> dict[str, T.StructType]:
    """All fields of each object's records, nested ones included, by object.
    ``attributes`` is dropped at the top level only."""
    each = F.explode(F.from_json("records", "array<variant>")).alias("r")
    found = pages.select(object_column(F.col("extract")).alias("object"), each).groupBy("object").agg(F.schema_of_variant_agg("r").alias("s"))
    schemas = {}
    for name, text in found.collect():
        dtype = _known(T.DataType.fromDDL(text.replace("OBJECT<", "STRUCT<")))
        if isinstance(dtype, T.StructType):
            schemas[name] = T.StructType([f for f in dtype.fields if f.name != ATTRIBUTES])
    return schemas


def land_records(pages: DataFrame, root: str, day: date) -> dict[str, dict[str, T.DataType]]:
    """Land the records of all pages, per extract below ``root``, and return the
    types of their fields by object, as refining takes them."""
    schemas = record_schemas(pages)
    extracts = pages.select("extract", object_column(F.col("extract")).alias("object")).distinct().collect()
    for extract, name in sorted(extracts):
        if name in schemas:
            each = F.explode(F.from_json("records", T.ArrayType(schemas[name]))).alias("r")
            write_tsv(pages.where(F.col("extract") == extract).select(each).select("r.*"), f"{root}/{extract}/{day:%Y/%m/%d}")
    return {name: {f.name: f.dataType for f in schema.fields} for name, schema in schemas.items()}


def _leaves(value: Column, dtype: T.DataType, path: str) -> list[Column]:
    """A struct of path, type and text for each value below a column."""
    if isinstance(dtype, T.StructType):
        return [leaf for f in dtype.fields for leaf in _leaves(value[f.name], f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(dtype, T.ArrayType):
        return []
    if isinstance(dtype, T.VariantType):
        found = F.schema_of_variant(value)
        kind = F.when(found.isin("STRING", "BOOLEAN"), F.lower(found)).otherwise("number")
        value = F.when(kind == "number", F.try_variant_get(value, "$", "decimal(38,9)").cast("string")).otherwise(F.try_variant_get(value, "$", "string"))
    else:
        kind = F.lit("string" if isinstance(dtype, T.StringType) else "boolean" if isinstance(dtype, T.BooleanType) else "number")
    return [F.struct(F.lit(path).alias("path"), kind.alias("type"), value.cast("string").alias("value"))]


def field_values(rows: DataFrame) -> DataFrame:
    """``path``, ``type``, the number of ``filled`` values and of different ones
    among them, for every field of ``rows`` at any depth. Lists are left out."""
    leaves = [leaf for f in rows.schema.fields for leaf in _leaves(F.col(f"`{f.name}`"), f.dataType, f.name)]
    values = rows.select(F.inline(F.array(*leaves))).where("value <> ''")
    # Equal values meet before they are counted, so a frequent one costs little.
    counts = values.groupBy("path", "type", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("path", "type").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"))


def refine_nested_records(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land and refine the records of all exported runs and report what each
    field of the refined rows holds."""
    root = (lake_root or scratch_dir(spark, "lake")).rstrip("/")
    tables = (read_table(spark, tables_dir, t).select("extract", "records") for t in ("result_pages", "cursor_pages"))
    types = land_records(reduce(DataFrame.union, tables), f"{root}/landing", REPORT_AS_OF.date())
    report = refine_files(spark, day_folder_files(list_landing(spark, f"{root}/landing", with_content=False)), f"{root}/refined", types, clash="rename")
    if failed := [r for r in report if r[4] == "failed"]:
        raise RuntimeError(f"refining {failed[0][0]} failed: {failed[0][7]}")
    parts = [
        field_values(read_refined(spark, f"{root}/refined/{r[0]}").drop("year", "month", "day")).select(F.lit(r[0]).alias("extract"), "*")
        for r in report
        if r[4] == "written"
    ]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], "extract string, path string, type string, filled bigint, distinct_values bigint")
