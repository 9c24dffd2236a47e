"""Hard negatives: rows of another label that score nearly as well with an
anchor as its positives do.

Vectors are stored by column in blocks. For each anchor, a block's columns are
read in the order of the anchor's largest components, so that scores are nearly
settled early. What the unread columns can still add lies between bounds that
follow from each column's least and greatest value. Rows that cannot reach the
result within these bounds drop out, and only the last ones are scored in full
(a vertical scan with branch and bound). Scores are whole numbers, so windows
of scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import scratch_dir

#: Vector components in a block of rows and in a block of anchors.
BLOCK, ANCHORS = 1 << 18, 1 << 14
#: Blocks of anchors that a task meets, about.
PACKS = 1 << 8
#: Columns read between two rounds of dropping rows.
STEP = 8


class VerticalBlock:
    """Rows of a block by column, with each column's bounds."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray) -> None:
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(axis=1), columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows that ``keep`` leaves, and their scores with ``anchor``. Between
        steps it gets the least and greatest score each row can still have."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        left = ends.sum(axis=1)
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            some = order[at : at + STEP]
            scores += anchor[some] @ self.columns[some[:, None], rows]
            left = left - ends[:, at : at + STEP].sum(axis=1)
            kept = keep(scores + left[0], scores + left[1])
            rows, scores = rows[kept], scores[kept]
        return rows, scores


def _kth_best(scores: np.ndarray, k: int) -> int | None:
    return np.partition(scores, -k)[-k] if len(scores) >= k else None


def best_of_label(block: VerticalBlock, own_id: int, label: int, anchor: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best rows of the anchor's label: score and id."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        bound = _kth_best(least, k)
        return most >= bound if bound is not None else np.ones(len(most), bool)

    rows, scores = block.scan(anchor, np.flatnonzero((block.labels == label) & (block.ids != own_id)), keep)
    best = np.lexsort((block.ids[rows], -scores))[:k]
    return [(int(scores[i]), int(block.ids[rows[i]])) for i in best]


def best_in_windows(
    block: VerticalBlock, own_id: int, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], k: int
) -> list[list[tuple]]:
    """The ``k`` best rows of other labels in each window of scores."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        needed = np.zeros(len(most), bool)
        for low, high in windows:
            bound = _kth_best(least[(least >= low) & (most <= high)], k)
            needed |= (most >= (low if bound is None else bound)) & (least <= high)
        return needed

    rows, scores = block.scan(anchor, np.flatnonzero((block.labels != label) & (block.ids != own_id)), keep)
    order = np.lexsort((block.ids[rows], -scores))
    rows, scores = block.ids[rows[order]], scores[order]
    out = []
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
        out.append([(int(scores[i]), int(rows[i])) for i in inside])
    return out


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < np.diff(vectors.offsets.to_numpy())[:, None]] = vectors.flatten().to_numpy()
    return out


def _by_column(rows: DataFrame, blocks: int, width: int) -> DataFrame:
    """Rows in ``blocks`` blocks by hash of their id, each with its ids, labels
    and columns as bytes. Of rows that share an id, the first stays."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(*batch.columns):
                ids, labels, vectors = (packed.values.field(i) for i in range(3))
                ids, first = np.unique(ids.to_numpy(), return_index=True)
                arrays = (ids, labels.to_numpy()[first], _matrix(vectors, width)[first].T)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                    names=["block", "ids", "labels", "columns"],
                )

    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("rows")
    )
    return packed.mapInArrow(run, "block int, ids binary, labels binary, columns binary")


def _meet(
    base: DataFrame, blocks: int, anchors: DataFrame, per_block: int, width: int, names: tuple[str, ...], find: Callable
) -> DataFrame:
    """What ``find(block, id, label, vector, scores)`` returns for every anchor
    in every block of rows. ``anchors`` has those four columns. They are sent
    from task to task, not copied for each block or broadcast."""
    n = anchors.count() // per_block + 1
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n))).agg(F.collect_list(F.struct("id", "label", "vector", "scores")).alias("anchors"))
    packed = packed.select("anchors").coalesce(n // PACKS + 1).hint("shuffle_replicate_nl")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, columns, asked in zip(*batch.columns):
                ids, labels, columns = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, labels, columns))
                block = VerticalBlock(ids, labels, columns.reshape(width, -1))
                own, label, vectors, scores = (asked.values.field(i) for i in range(4))
                each = zip(own.to_pylist(), label.to_pylist(), _matrix(vectors, width), scores.to_pylist())
                found = [(anchor[0], *hit) for anchor in each for hit in find(block, *anchor)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found)) or [()] * len(names)], names=names)

    return base.repartition(blocks, "block").crossJoin(packed).select("ids", "labels", "columns", "anchors").mapInArrow(run, ", ".join(f"{c} long" for c in names))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of every anchor row and each of its positives.

    A score is the inner product of two vectors whose components ``x`` became
    ``floor(scale * x)``. An anchor's positives are its ``positives`` best other
    rows of the same label. For each, the result lists the best ``negatives``
    rows of other labels whose score is between the percentages ``window`` of
    the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the
    smaller id; a positive without such rows has none in the result.

    Ids and labels are whole numbers. Rows take no part if id, label, vector or
    a component is null, if a component is not finite, or if one is so large
    that scores might leave 64 bits. Shorter vectors count as filled up with
    zeros. Of rows that share an id, only the one of the smallest label, then
    vector, takes part. An empty table gives an empty result.

    Anchors meet all rows, block by block; a task holds one block of each.
    """
    folder = scratch_dir(vectors.sparkSession, "negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null")
    n_rows, width = rows.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    largest = 2**31 / width**0.5 / scale
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest)))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))

    blocks = n_rows * width // BLOCK + 1
    base = stored(_by_column(rows, blocks, width), "rows")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stored(anchors.select("id", "row.*"), "anchors")
    meet = lambda asked, names, find: _meet(base, blocks, asked, ANCHORS // width + 1, width, names, find)

    found = meet(
        anchors.withColumn("scores", F.array().cast("array<long>")),
        ("anchor_id", "positive_score", "positive_id"),
        lambda block, own, label, vector, _: best_of_label(block, own, label, vector, positives),
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank")
    chosen = stored(chosen, "positives")

    # Positives of equal score have the same negatives.
    scores = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    low, high = window

    def near(block: VerticalBlock, own: int, label: int, vector: np.ndarray, scores: list[int]) -> Iterator[tuple]:
        windows = [(-(-low * s // 100), high * s // 100) for s in scores]
        for score, hits in zip(scores, best_in_windows(block, own, label, vector, windows, negatives)):
            yield from ((score, *hit) for hit in hits)

    found = meet(anchors.join(scores, "id"), ("anchor_id", "positive_score", "negative_score", "negative_id"), near)
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return best.join(chosen, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
