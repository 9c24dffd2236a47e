"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after a rotation that is learned to
lose least by it. A code is split into substrings with an index each. If two
codes differ in at most R bits, one of M substrings differs in at most R / M,
so looking up all near substrings finds every code within R; what is found is
ranked by the original vectors.

Queries and vectors are packed into blocks of bounded size and meet block by
block, so no bucket, however many vectors are alike, lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_root

#: Most vectors that the rotation is learned from.
MAX_SAMPLE = 20_000
#: Vectors and queries in a block, on average.
BLOCK, QUERIES = 8_192, 512
#: Bits of a substring of a code.
SUBSTRING = 16

_BITS = np.array([bin(i).count("1") for i in range(1 << SUBSTRING)], np.uint8)


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs keep the most of unit vectors: their
    principal axes, rotated in turns to fit the signs and by them."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]
    reduced = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Binary codes of unit vectors: a row of 16-bit substrings each."""
    bits = np.packbits((vectors - mean) @ projection > 0, axis=1)
    if bits.shape[1] % 2:
        bits = np.pad(bits, ((0, 0), (0, 1)))
    return np.ascontiguousarray(bits).view(np.uint16)


class SubstringIndex:
    """For each substring place, the distinct values and the rows of each."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self.places = []
        for column in table.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.places.append((values, np.append(starts, len(order)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ in at most ``radius`` bits."""
        found = np.zeros(len(self.table), bool)
        near = radius // len(self.places)
        for (values, starts, order), part in zip(self.places, code):
            hit = np.repeat(_BITS[values ^ part] <= near, np.diff(starts))
            found[order[hit]] = True
        rows = np.flatnonzero(found)
        return rows[_BITS[self.table[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    radius: float = 0.47,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id``, ``rank``
    (from 1), the neighbour's id and ``score``, the cosine.

    Codes may differ in ``radius`` of their bits. Where a block holds fewer
    than ``k`` such rows, its radius grows until there are ``k`` or none is
    left, so a query lacks neighbours only if the table does. Ties go to the
    smaller id. The rotation is learned from at most ``MAX_SAMPLE`` rows; all
    rows are indexed.

    Vectors that are null or zero, hold null or non-finite components, or are
    not as long as the longest take no part, nor do rows without an id. Rows
    that share an id are not each other's neighbours and count once in a
    ranking. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")
    ).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    n_rows, n_queries, longest = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    rows = rows.where(F.size("vector") == (longest or 0))
    sample = rows.orderBy(F.xxhash64("id")).select("vector").limit(MAX_SAMPLE).toArrow()["vector"].combine_chunks()
    unit = _matrix(sample) if len(sample) else np.ones((1, 1))
    shared = spark.sparkContext.broadcast(learn_rotation(unit / np.linalg.norm(unit, axis=1, keepdims=True)))

    def packed(df: DataFrame, blocks: int, name: str) -> DataFrame:
        return df.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(name)).agg(
            F.collect_list(F.struct("id", "vector")).alias(f"{name}_rows")
        )

    query_blocks = n_queries // QUERIES + 1
    queries = packed(rows.where("is_query"), query_blocks, "q")
    # Every block of vectors goes to every block of queries.
    meetings = (
        packed(rows, n_rows // BLOCK + 1, "v")
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        .join(queries, "q")
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = shared.value
        bits = projection.shape[1]
        for batch in batches:
            for theirs, ours in zip(batch.column(0), batch.column(1)):
                ids, base = theirs.values.field(0), _matrix(theirs.values.field(1))
                asked, wanted = ours.values.field(0), _matrix(ours.values.field(1))
                norms, lengths = (np.sqrt((x * x).sum(axis=1)) for x in (base, wanted))
                index = SubstringIndex(codes(base / norms[:, None], mean, projection))
                keys, numbers = codes(wanted / lengths[:, None], mean, projection), ids.to_numpy(zero_copy_only=False)
                out: list[tuple] = []
                for own, query, length, key in zip(asked.to_pylist(), wanted, lengths, keys):
                    reach = int(radius * bits)
                    while True:
                        near = index.within(key, reach)
                        near = near[numbers[near] != own]
                        if len(near) >= k or reach >= bits:
                            break
                        reach = min(bits, reach + max(1, bits // 8))
                    score = (base[near] * query).sum(axis=1) / (norms[near] * length)
                    best = np.lexsort((numbers[near], -score))[: k]
                    out += [(own, numbers[near[i]], float(score[i])) for i in best]
                columns = list(zip(*out)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], asked.type), pa.array(columns[1], ids.type), pa.array(columns[2], pa.float64())],
                    names=["query_id", "id", "score"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    found = meetings.select("v_rows", "q_rows").mapInArrow(search, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
