"""Substring deduplication by content-defined chunks.

A gear hash rolls over every text, and a chunk ends where the hash is larger
than all others nearby. Where chunks end thus depends only on the bytes
around, so a passage copied into another document is cut at the same places
however much text stands before it. Chunks are compared by digest.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents, per_text

#: A random number for each byte value.
GEAR = np.random.Generator(np.random.PCG64(2024)).integers(0, 1 << 64, 256, np.uint64)
#: Bytes that the rolling hash covers, and least distance of two cuts.
WINDOW = 32
#: Longest chunk; constant or periodic text has no other cuts.
LONGEST = 1024
#: Least number of bytes in a row that count as a repeated passage.
PASSAGE = 96


def gear_hashes(data: bytes) -> np.ndarray:
    """At each byte, a hash of the ``WINDOW`` bytes that end there."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:
        longer = h.copy()
        longer[width:] += h[:-width] << np.uint64(width)
        h, width = longer, 2 * width
    return h


def cut(data: bytes) -> list[int]:
    """Ends of the chunks of a text, in order; the last is its length."""
    n = len(data)
    if n <= WINDOW:
        return [n] if n else []
    h = gear_hashes(data)
    most, width = h.copy(), 1  # the largest of the WINDOW hashes that begin here
    while width < WINDOW:
        most[:-width] = np.maximum(most[:-width], most[width:])
        width *= 2
    inner = np.arange(WINDOW, n - WINDOW)
    peaks = inner[(h[inner] > most[inner - WINDOW]) & (h[inner] >= most[inner + 1])] + 1
    ends, last = [], 0
    for end in (*peaks.tolist(), n):
        ends += range(last + LONGEST, end, LONGEST)
        ends.append(end)
        last = end
    return ends


def _chunk(texts: Iterable[bytes]):
    for data in texts:
        chunks, start = {}, 0
        for end in cut(data):
            key = struct.unpack("<qq", hashlib.blake2b(data[start:end], digest_size=16).digest())
            chunks.setdefault(key, []).append((start, end))
            start = end
        yield ([{"a": a, "b": b, "places": [{"start": s, "end": e} for s, e in places]} for (a, b), places in chunks.items()],)


def repeated_passages(
    docs: DataFrame, least: int = PASSAGE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages that stand earlier in the table: id and ``spans`` (start and
    end in bytes), for the ids that have any.

    A chunk counts as repeated where it also stands in a text with a smaller
    id or further up in the same text, and a passage is a run of repeated
    chunks of ``least`` bytes or more. Ids tell texts apart: rows that share
    one are not compared with each other, and their spans come together. Rows
    without an id are left out; null and empty texts have no chunks; an empty
    table gives an empty result.
    """
    chunks = (
        per_text(
            docs.where(F.col(id_col).isNotNull()),
            "chunks array<struct<a long, b long, places array<struct<start long, end long>>>>",
            lambda: _chunk,
            id_col,
            text_col,
        )
        .select(F.col(id_col).alias("id"), F.explode("chunks").alias("c"))
        .select("id", "c.a", "c.b", "c.places")
    )
    # One row per digest and task leaves for the shuffle, however frequent a chunk is.
    first = chunks.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    elsewhere = chunks.join(first.drop("last"), ["a", "b"]).where("id > first").select("id", "places")
    within = chunks.where(F.size("places") > 1).select("id", F.filter("places", lambda _, i: i > 0).alias("places"))
    spans = elsewhere.unionByName(within).select("id", F.inline("places")).distinct()
    # Chunks do not overlap, so where two of a run meet, one's end is the other's start.
    starts, ends = F.collect_set("start"), F.collect_set("end")
    runs = spans.groupBy("id").agg(starts.alias("starts"), ends.alias("ends"))
    runs = runs.select(
        F.col("id").alias(id_col),
        F.filter(
            F.arrays_zip(
                F.array_sort(F.array_except("starts", "ends")).alias("start"),
                F.array_sort(F.array_except("ends", "starts")).alias("end"),
            ),
            lambda s: s["end"] - s["start"] >= least,
        ).alias("spans"),
    )
    return runs.where(F.size("spans") > 0)


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and where."""
    docs = documents(spark, tables_dir)
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    spans = F.col("spans")
    return sizes.join(repeated_passages(docs), "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0)).alias("n_removed"),
        F.coalesce(F.when(spans.isNotNull(), F.size(spans)), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce(spans, F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")).alias("spans"),
    )
