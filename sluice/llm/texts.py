"""Reading whole texts inside Arrow-batched tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Everything but ASCII letters and digits separates words; bytes of
#: multi-byte characters belong to words. ASCII letters become lower case.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def per_text(
    docs: DataFrame,
    schema: str,
    make: Callable[[], Callable[[Iterable[bytes]], Iterable[tuple]]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One output row per input row: its id and what a function returns for
    its text.

    ``make`` runs once per task and returns the function, which gets texts as
    UTF-8 bytes (a null text is empty) and yields for each, in the same order,
    the values of ``schema``. Rows stream through in Arrow batches, so a task
    holds one batch however large its partition is.
    """
    slim = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    out = StructType([slim.schema[id_col], *StructType.fromDDL(schema).fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            rows = list(convert(text.as_py() for text in batch.column(1)))
            columns = list(zip(*rows)) if rows else [()] * (len(arrow) - 1)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow[0].type), *arrays], schema=arrow)

    return slim.mapInArrow(run, out)
