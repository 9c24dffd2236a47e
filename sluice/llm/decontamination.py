"""Benchmark decontamination: test items that stand inside documents.

An item of a few dozen words may stand anywhere in a document of thousands, so
the similarity of the two says little; what counts is the share of the item's
shingles (runs of words) that the document holds. Items are partitioned by
size, and each gets a MinHash sketch: its shingles with the smallest hashes,
as many as its partition needs so that no document holding enough of the item
can miss them all. Documents probe an index of the sketches, and hits are
verified against the item's shingles word for word. All of it is SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents

#: Rows of the sketch index up to which it is sent to every executor (16 bytes each).
BROADCAST_ROWS = 1_000_000


def _normal(text: str | Column) -> Column:
    """Lower-case words set apart by single spaces."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def _shingle_hashes(words: str, size: int) -> Column:
    """Distinct hashes of all runs of ``size`` words, from hashes of the words."""
    run = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
    return F.when(
        F.size(words) >= size, F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - size), run))
    )


def _word_hashes(normal: str) -> Column:
    return F.transform(F.split(normal, " "), lambda w: F.xxhash64(w))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least
    ``threshold`` of the distinct shingles: both ids and ``containment``.

    Items of fewer than ``shingle`` words, null ones included, are too short to
    tell from chance and match nothing, nor do null and empty documents. Items
    with the same text are reported each; repeated rows give one pair; an
    empty table on either side gives an empty result.
    """
    parts = (
        items.select(F.col(item_id_col).alias("item"), _normal(item_text_col).alias("normal"))
        .distinct()
        .select("item", "normal", _word_hashes("normal").alias("words"))
        .select("item", "normal", _shingle_hashes("words", shingle).alias("hashes"))
        .where(F.col("item").isNotNull() & F.col("hashes").isNotNull())
    )
    # Partition p holds items of up to 2^p shingles. Of n shingles a match may
    # lack (1 - threshold) * n; with one more in the sketch, one must be found.
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    sketch = F.slice(F.array_sort("hashes"), 1, F.floor((1 - threshold) * largest + 1e-9).cast("int") + 1)
    index = parts.select("item", F.explode(sketch).alias("hash"))
    if index.count() <= BROADCAST_ROWS:
        index = F.broadcast(index)

    texts = docs.select(F.col(id_col).alias("id"), _normal(text_col).alias("normal"))
    probes = (
        texts.select("id", _word_hashes("normal").alias("words"))
        .select("id", F.explode(_shingle_hashes("words", shingle)).alias("hash"))
    )
    candidates = probes.join(index, "hash").select("id", "item").distinct()

    shingles = F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.size(F.split("normal", " ")) - shingle + 1),
            lambda i: F.concat(F.lit(" "), F.array_join(F.slice(F.split("normal", " "), i, shingle), " "), F.lit(" ")),
        )
    )
    wanted = parts.select("item", shingles.alias("shingles"))
    held = F.filter("shingles", lambda s: F.contains("padded", s))
    return (
        candidates.join(wanted, "item")
        .join(texts.select("id", F.concat(F.lit(" "), "normal", F.lit(" ")).alias("padded")), "id")
        .select(
            F.col("id").alias(id_col),
            F.col("item").alias(item_id_col),
            (F.size(held) / F.size("shingles")).alias("containment"),
        )
        .where(F.col("containment") >= threshold)
        .distinct()
    )


def without_contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold an item."""
    found = contained_items(docs, items, id_col=id_col, **options).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each that they hold."""
    return contained_items(documents(spark, tables_dir), benchmark(spark, tables_dir))
