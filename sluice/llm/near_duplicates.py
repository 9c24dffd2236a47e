"""Near-duplicate documents by BagMinHash.

A text is a bag of shingles (runs of words) with their numbers of occurrences.
BagMinHash signs it so that two signatures agree in each place with the
probability of the bags' weighted Jaccard similarity: every shingle owns
Poisson processes over a hierarchy of weight intervals, each point falls on
one place of the signature, and the earliest point within the shingle's weight
wins. Bands of equal places give candidates, whose bags are then compared.
"""

from __future__ import annotations

import hashlib
import struct
from collections import Counter
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.grouping import shared_buckets, similar_classes
from sluice.llm.texts import documents, per_text, words_of
from sluice.session import checkpoint_root, checkpointed

SHINGLE = 5
SIMILARITY = 0.8
#: Places of a signature in each band, and bands. Two texts of similarity 0.8
#: share a band with probability 1 - (1 - 0.8^5)^25 = 0.99995.
BAND, BANDS = 5, 25

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that neighbours become unrelated."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from random integers."""
    return ((x >> _U(12)).astype(np.float64) + 0.5) / (1 << 52)


def signature(items: np.ndarray, weights: np.ndarray, places: int = BAND * BANDS) -> np.ndarray:
    """BagMinHash signature of items (64-bit hashes) with positive weights.

    Weight intervals are (0, 1], (1, 2], (2, 4], (4, 8] and so on. An item has
    a process in every interval that its weight reaches, at a rate of the
    interval's width; where the weight ends inside, a point counts if its
    place in the interval lies below.
    """
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    share = (weights[item] - low) / width
    seed = _mix(items[item] + level.astype(_U) * _U(0x9E3779B97F4A7C15))
    time = np.zeros(len(item))
    least = np.full(places, np.inf)
    point = 0
    while len(seed):
        # A few points of every process at a time; points after the last that matters change nothing.
        count = 1 + 2 * places // len(seed)
        draws = _mix(seed[:, None] + np.arange(point + 1, point + count + 1, dtype=_U) * _U(0xD1B54A32D192ED03))
        steps = -np.log(_unit(draws)) / width[:, None]
        steps[:, 0] += time
        times = np.cumsum(steps, axis=1)
        where = ((draws & _U(0xFFF)) % _U(places)).astype(np.int64)  # bits that the steps leave out
        if (share < 1).any():
            counts = _unit(_mix(draws + _U(2))) <= share[:, None]
            np.minimum.at(least, where[counts], times[counts])
        else:
            np.minimum.at(least, where.ravel(), times.ravel())
        time, point = times[:, -1], point + count
        going = time < least.max()
        seed, time, width, share = seed[going], time[going], width[going], share[going]
    return least


#: Words whose hashes a task remembers, at about 150 bytes each.
KNOWN_WORDS = 100_000


class Shingler:
    """Hashes of the word shingles of texts; a text with fewer words than a
    shingle has one of all its words."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.words: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        known = self.words
        if len(known) > KNOWN_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(known.__getitem__, words), _U, len(words))
        size = min(self.size, len(h))
        if not size:
            return h
        runs = np.zeros(len(h) - size + 1, _U)
        for k in range(size):
            runs = _mix(runs + h[k : k + len(runs)])
        return runs


def _signer(size: int):
    shingles = Shingler(size)

    def sign(texts: Iterable[bytes]):
        for text in texts:
            words = words_of(text)
            if not words:
                yield None, None, None, None
                continue
            items, weights = np.unique(shingles(words), return_counts=True)
            places = signature(items, weights)
            bands = [
                struct.unpack("<q", xxhash.xxh3_64_digest(places[k * BAND : (k + 1) * BAND].tobytes(), seed=k))[0]
                for k in range(BANDS)
            ]
            marks = _mix(places.view(_U)).astype(np.uint8).tobytes()
            yield *struct.unpack("<qq", hashlib.blake2b(b" ".join(words), digest_size=16).digest()), bands, marks

    return sign


def _comparer(size: int, similarity: float):
    shingles = Shingler(size)

    def bag(text: bytes) -> tuple[Counter, int]:
        items = shingles(words_of(text)).tolist()
        return Counter(items), len(items)

    def similar(left: tuple[Counter, int], right: tuple[Counter, int]) -> bool:
        (left, size), (right, other) = left, right
        if min(size, other) < similarity * max(size, other):
            return False
        common = sum(min(left[item], right[item]) for item in left.keys() & right.keys())
        return common >= similarity * (size + other - common)

    return bag, similar


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle: int = SHINGLE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Id and ``class_id`` of every document: the smallest id among those that
    it is similar to, directly or through others.

    Two texts are similar if the weighted Jaccard similarity of their shingle
    bags is ``similarity`` or more. Null texts and texts without words are
    similar to nothing. Rows that share an id share a class; rows without an
    id have none; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    signed = per_text(docs, "a long, b long, bands array<long>, mark binary", lambda: _signer(shingle), id_col, text_col)
    signed = checkpointed(signed.withColumnRenamed(id_col, "id"))
    # Texts with the same words count once from here on.
    same = signed.where("a is not null and id is not null").groupBy("a", "b").agg(F.min("id").alias("first"))
    firsts = signed.join(same, ["a", "b"]).where("id = first").select("id", "bands", "mark").dropDuplicates(["id"])
    buckets = firsts.select("id", F.posexplode("bands").alias("number", "key"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # The share of equal places estimates the similarity, with a deviation of less than 0.04:
    # the bound misses one pair in ten million at 0.8, so with the bands 0.005% are missed.
    classes = similar_classes(
        shared_buckets(buckets),
        texts,
        firsts.select("id", "mark", F.col("bands").alias("keys")),
        lambda marks, one: (marks == one).mean(axis=1),
        similarity - 0.2,
        lambda: _comparer(shingle, similarity),
    )
    return (
        signed.select("id", "a", "b")
        .join(same, ["a", "b"], "left")
        .join(classes.select(F.col("id").alias("first"), "class"), "first", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class", "first", "id").alias("class_id"))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id, and
    one of several equal rows. Rows without an id stay."""
    others = near_duplicate_classes(docs, id_col=id_col, text_col=text_col, **options).where(F.col("class_id") != F.col(id_col))
    return docs.join(others.select(id_col).distinct(), id_col, "left_anti").select(docs.columns).dropDuplicates([id_col, text_col])


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(documents(spark, tables_dir))
