"""Mixing sources to target weights.

Each source gets a share of the words by its weight, but at most so many
repetitions of what it has; what a full source cannot take is shared among the
others by weight, until no source is above its limit (capped water-filling).
A source's share then becomes whole repetitions of all its documents and a
fraction, for which some documents are repeated once more.

Those documents are chosen in cells: documents of one source, of similar size
and with the same seeded hash. Going from large to small cells, a cell is taken
when the source is at least half of it behind its share. Every size is thus
sampled alike, and small cells make good what large ones miss. Cells are few
however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.texts import documents
from sluice.session import checkpoint_root, scratch_dir

#: Hash values per size class of a source. A source has at most this many cells
#: for each doubling of document size.
BUCKETS = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source_col: str = "source") -> DataFrame:
    """Weights from ``cycle``, repeating along the sources in code-point order,
    null last: ``source`` and ``weight``. Sources are ranked by ranges, so they
    need not fit one task."""
    checkpoint_root(docs.sparkSession)
    order = F.col("source").asc_nulls_last()
    names = docs.select(F.col(source_col).alias("source")).distinct().repartitionByRange(order)
    # Spark numbers rows by partition in the upper bits and by place in it below.
    placed = names.sortWithinPartitions(order).select("source", F.monotonically_increasing_id().alias("place"))
    placed = placed.select("source", F.shiftright("place", 33).alias("part"), F.expr("place % (1L << 33)").alias("place")).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    turn = ((F.col("first") + F.col("place")) % len(cycle)).cast("int")
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return placed.join(parts, "part").select("source", F.get(weights, turn).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: float) -> DataFrame:
    """Words that each source gives: ``source``, ``source_size`` and ``target``.

    ``sizes`` has one row per source. One level per unit of weight holds for all
    sources below their limit. It rises as sources reach theirs, and each round
    brings only three sums to the driver."""
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    wanted = weights.groupBy(F.col("source").alias("name")).agg(F.sum("weight").alias("weight"))
    shares = sizes.join(wanted, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * max_epochs).cast("double").alias("most")
    ).checkpoint()
    total, free = shares.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total / free if free else 0.0), -1
    while True:
        is_full = F.col("most") <= F.col("weight") * level
        n, taken, free = shares.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("most"))), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if n == full or not free:
            break
        level, full = (total - (taken or 0.0)) / free, n
    if not free:  # every weighted source is at its limit
        level = float("inf")
    target = F.when(F.col("weight") > 0, F.least("most", F.col("weight") * level)).otherwise(0.0)
    return shares.select("source", "source_size", target.alias("target"))


def _cell(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, *keep: Column) -> DataFrame:
    sized = docs.select(*keep, F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(BUCKETS)).cast("int")
    return sized.select("*", F.length(F.bin("size")).alias("size_class"), bucket.alias("bucket"))


_PLAN = "source string, size_class int, bucket int, source_size long, target double, copies int"


def _choose(cells: pa.Table) -> pa.Table:
    """Copies of each cell of one source."""
    cells = cells.sort_by([("size_class", "descending"), ("bucket", "ascending")])
    size, target = cells["source_size"][0].as_py(), cells["target"][0].as_py()
    whole, part = divmod(target / size, 1) if size else (0, 0.0)
    copies, due, taken, rest = [], 0.0, 0, size
    for words in cells["words"].to_pylist():
        due, rest = due + part * words, rest - words
        # What the rest cannot make good decides; else whether the source is behind.
        over, short = max(0.0, taken + words - part * size), max(0.0, part * size - taken - rest)
        more = words > 0 and (over < short or (over == short and due - taken >= words / 2))
        taken += words * more
        copies.append(int(whole) + more)
    kept = cells.select(["source", "size_class", "bucket", "source_size", "target"])
    return kept.append_column("copies", pa.array(copies, pa.int32()))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each cell of documents is repeated, for :func:`document_copies`
    and :func:`mixed`.

    ``weights`` has ``source`` and ``weight``. The sources share as many words
    as the documents have; none gives more than ``max_epochs`` times its own. If
    all reach that limit, the mix is smaller. Sources without a weight, or with
    one of zero or less, give nothing; a source named twice has the sum. Null is
    a source of its own. Documents without words have no size and cost nothing.
    Rows with equal id and size share their fate. The same rows and ``seed``
    give the same mix, however they are partitioned. An empty table has an
    empty plan.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    cells = _cell(docs, id_col, text_col, source_col, seed).groupBy("source", "size_class", "bucket").agg(F.sum("size").alias("words")).checkpoint()
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "name")
    due = cells.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    folder = scratch_dir(spark, "mix")
    due.groupBy("source").applyInArrow(_choose, _PLAN).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _with_plan(cells: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "name")
    return cells.join(plan.withColumnRenamed("size_class", "c").withColumnRenamed("bucket", "b"), (
        F.col("source").eqNullSafe(F.col("name")) & (F.col("size_class") == F.col("c")) & (F.col("bucket") == F.col("b"))
    ))


def document_copies(
    docs: DataFrame, plan: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Per document its id, ``size``, its source's ``source_size`` and
    ``target``, and ``copies``, its repetitions in the mix."""
    found = _with_plan(_cell(docs, id_col, text_col, source_col, seed), plan)
    return found.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies")


def mixed(
    docs: DataFrame, plan: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mix itself: each document's row, unchanged, as often as planned."""
    found = _with_plan(_cell(docs, id_col, text_col, source_col, seed, F.struct("*").alias("row")), plan).where("copies > 0")
    return found.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2, 3 in turn and repeated at
    most three times, takes of each document."""
    docs = documents(spark, tables_dir)
    copies = document_copies(docs, plan_mix(docs, repeating_weights(docs)))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
