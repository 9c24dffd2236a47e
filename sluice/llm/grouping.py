"""Classes of similar items from buckets of candidates.

Items that share a bucket may be similar; comparing the texts of all pairs of a
bucket would cost the square of its size. Instead, short marks of fixed length
are compared within the bucket, and each item is paired with the few earlier
ones most like it. In a group of near copies every item but the first thus has
a partner before it, so the group hangs together with a few pairs per member.
Where an item had more candidates than that, the texts of those that are still
in another class are brought together and compared until no two
classes are left that a similar pair would join: the classes are those of a
comparison of all candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.texts import per_text
from sluice.session import checkpoint_root, checkpointed

#: Partners of an item in each of its buckets to begin with.
PARTNERS = 4
#: Members of a bucket that are compared in one task; twice as many for larger buckets.
CELL = 2_000
#: Bytes of text that are compared in one task; twice as many where there are more.
CELL_BYTES = 4_000_000
#: Ids up to which those that share a bucket are sent to every executor (8 bytes each).
BROADCAST_IDS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (``a``, ``b``): every item
    that has a link to another one, with the smallest item of its component
    as ``class``.

    Each step links all neighbours of an item to the smallest one, first those
    above it, then those below; after a few steps only stars are left. The
    links are checkpointed after each, and nothing is collected.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = checkpointed(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("class")).distinct()
            )
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            links.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("link"))
            .select("link.a", F.col("link.least").alias("b"))
            .where("a > b")
            .distinct()
        )


#: Makes two functions: what is compared of a text, and whether two such values are similar.
Comparer = Callable[[], tuple[Callable[[bytes], Any], Callable[[Any, Any], bool]]]


def _similar_pairs(pairs: DataFrame, texts: DataFrame, comparer: Comparer) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of ids whose texts are similar."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare, similar = comparer()
        for batch in batches:
            same = [similar(prepare(x.as_py()), prepare(y.as_py())) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    a, b = (texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(keep, both.select("a", "b").schema)


#: What tells the cells of all buckets apart.
_CELL = ["key", "number", "i", "j"]


def _cells(members: DataFrame) -> DataFrame:
    """Members of buckets (``key``, ``number``, ``id``) by cell.

    Buckets of more than ``CELL`` members are dealt out in cells, one for each
    two of their parts, so that no task holds a whole one.
    """
    parts = F.ceil(F.col("n") / CELL).cast("int")
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    dealt = members.join(sizes, "key").select("key", "number", "id", F.pmod(F.xxhash64("id"), parts).cast("int").alias("own"), parts.alias("parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("key", "number", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id")


#: Pairs that a task scores at a time, and pairs it holds before it drops all but the best.
SCORED, PAIRS = 50_000, 1_000_000


def _most_alike(
    cell: np.ndarray, classes: np.ndarray, marks: np.ndarray, score: Callable, least: float, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of items in order of their cells, pairs of each with the ``most`` earlier
    ones of its cell and another class that are most alike, the first of equals
    before others; then the items that have more such candidates."""
    low, high, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    more = np.zeros(len(cell), bool)
    found, held = [], 0
    first, ahead = np.arange(len(cell)), 0
    while True:
        ahead += 1
        first = first[: np.searchsorted(first, len(cell) - ahead)]
        first = first[cell[first] == cell[first + ahead]]
        other = first[classes[first] != classes[first + ahead]]
        for k in range(0, len(other), SCORED):
            a = other[k : k + SCORED]
            values = score(marks[a], marks[a + ahead])
            near = values >= least
            found.append((a[near], a[near] + ahead, values[near]))
            held += np.count_nonzero(near)
        if found and (held > PAIRS or not len(first)):
            low, high, scores = (np.concatenate(c) for c in zip((low, high, scores), *found))
            order = np.lexsort((low, -scores, high))
            low, high, scores = low[order], high[order], scores[order]
            rank = np.arange(len(high)) - np.searchsorted(high, high)
            more[high[rank >= most]] = True
            low, high, scores = low[rank < most], high[rank < most], scores[rank < most]
            found, held = [], 0
        if not len(first):
            return low, high, np.flatnonzero(more)


def _candidate_pairs(
    cells: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], least: float, most: int
) -> DataFrame:
    """Pairs (``a``, ``b``) worth a comparison among the members of each cell
    (with ``class``, ``mark`` and ``keys``): each item with the ``most`` items of
    smaller id and another class whose marks are most alike. Pairs that share an
    earlier bucket, by its key, are left to that one. A cell in which an item
    has more candidates also gives a row with its name and no pair.
    """
    grouped = cells.groupBy(_CELL).agg(F.collect_list(F.struct("id", "class", "mark", F.expr("slice(keys, 1, number)"))).alias("items"))

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column("items")
            sizes, items = lists.value_lengths().to_numpy(), lists.flatten()
            ids, classes, marks, keys = items.flatten()
            cell = np.repeat(np.arange(len(batch)), sizes)
            order = np.lexsort((ids.to_numpy(), cell))
            ids, classes = ids.to_numpy()[order], classes.to_numpy()[order]
            marks = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(ids), -1)[order]
            low, high, more = _most_alike(cell, classes, marks, score, least, most)
            # All members of a cell have as many earlier keys.
            earlier, values = batch.column("number").to_numpy()[cell], keys.flatten().to_numpy()
            earlier_keys = np.zeros((len(ids), earlier.max()), np.int64)
            filled = np.arange(earlier_keys.shape[1]) < earlier[:, None]
            earlier_keys[filled] = values
            earlier_keys = earlier_keys[order]
            apart = ~((earlier_keys[low] == earlier_keys[high]) & filled[low]).any(axis=1)
            low, high, cut = ids[low[apart]], ids[high[apart]], np.unique(cell[more])
            none = pa.nulls(len(cut), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([pa.array(low, pa.int64()), none]),
                    pa.concat_arrays([pa.array(high, pa.int64()), none]),
                    *(pa.concat_arrays([pa.nulls(len(low), c.type), c.take(pa.array(cut, pa.int64()))]) for c in batch.columns[:4]),
                ],
                names=["a", "b", *_CELL],
            )

    return grouped.mapInArrow(pair, "a long, b long, key long, number int, i int, j int")


#: What tells the groups of texts apart that are compared together.
_GROUP = ["group", "first", "second"]


def _open(i: int, classes: np.ndarray, marks: np.ndarray, keys: np.ndarray, score: Callable, least: float) -> np.ndarray:
    """Items before item ``i`` that may be similar to it, are in another class
    and share no earlier bucket with it; the most alike first."""
    near = np.flatnonzero(classes[:i] != classes[i])
    if len(near) and keys.shape[1]:
        near = near[~(keys[near] == keys[i]).any(axis=1)]
    if not len(near):
        return near
    scores = score(marks[near], marks[i])
    return near[np.argsort(-scores, kind="stable")[: np.count_nonzero(scores >= least)]]


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, classes and marks of a group's items."""
    ids, classes = (table.column(c).to_numpy() for c in ("id", "class"))
    return ids, classes, np.frombuffer(b"".join(table.column("mark").to_pylist()), np.uint8).reshape(len(ids), -1)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """One row of ``texts`` for each of the ids."""
    ids = checkpointed(ids.distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return checkpointed(texts.join(ids, "id", "left_semi").dropDuplicates(["id"]))


def _remaining_links(cells: DataFrame, marks: DataFrame, texts: DataFrame, score: Callable, least: float, comparer: Comparer) -> DataFrame:
    """Links (``a``, ``b``) that join the classes of similar items within cells.

    Only items with a candidate in another class have their text sent. Items
    that candidates connect, in whatever buckets, form one group, so that a text
    is sent once and not for each bucket; large groups are dealt out like large buckets.
    """

    def with_candidates(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids, classes, marks = _columns(cell)
        keys = cell.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), cell["number"][0].as_py())
        group, chosen = np.arange(len(ids)), np.zeros(len(ids), bool)
        for ahead in range(1, len(ids)):
            near = np.flatnonzero(classes[ahead:] != classes[:-ahead])
            if keys.shape[1]:
                near = near[~(keys[near] == keys[near + ahead]).any(axis=1)]
            if not len(near):
                continue
            near = near[score(marks[near], marks[near + ahead]) >= least]
            chosen[near] = chosen[near + ahead] = True
            for i in near[group[near] != group[near + ahead]]:
                low, high = sorted((group[i], group[i + ahead]))
                if low < high:
                    group[group == high] = low
        return pa.table({"id": ids[chosen], "class": classes[chosen], "peer": ids[group[chosen]]})

    def links(group: pa.Table) -> pa.Table:
        prepare, similar = comparer()
        group = group.sort_by("id")
        ids, classes, marks = _columns(group)
        keys = np.zeros((len(ids), 0))
        classes, values, found = classes.copy(), [prepare(t.as_py()) for t in group.column("text")], []
        for i in range(1, len(ids)):
            for j in _open(i, classes, marks, keys, score, least):
                if classes[i] != classes[j] and similar(values[j], values[i]):
                    found.append((ids[j], ids[i]))
                    classes[classes == classes[i]] = classes[j]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    cell = Window.partitionBy(_CELL)
    several = cells.withColumn("several", F.min("class").over(cell) < F.max("class").over(cell)).where("several").drop("several")
    marked = several.join(marks, "id").withColumn("keys", F.expr("slice(keys, 1, number)"))
    open_items = checkpointed(marked.groupBy(_CELL).applyInArrow(with_candidates, "id long, class long, peer long"))
    groups = components(open_items.select(F.col("id").alias("a"), F.col("peer").alias("b"))).withColumnRenamed("class", "group")
    members = open_items.select("id", "class").distinct().join(groups, "id")
    texts = _texts_of(members.select("id"), texts)
    sizes = members.join(texts.select("id", F.octet_length("text").alias("bytes")), "id").groupBy("group")
    parts = sizes.agg(F.ceil(F.greatest((F.sum("bytes") + 1) / CELL_BYTES, F.count("*") / CELL)).cast("int").alias("parts"))
    dealt = members.join(parts, "group").withColumn("own", F.pmod(F.xxhash64("id", F.lit(1)), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("group", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "id", "class")
    return dealt.join(marks.select("id", "mark"), "id").join(texts, "id").groupBy(_GROUP).applyInArrow(links, "a long, b long")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Rows of those buckets (``key``, ``id``) that have several items."""
    shared = buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return buckets.join(shared.select("key"), "key").distinct()


def similar_classes(
    buckets: DataFrame,
    texts: DataFrame,
    marks: DataFrame | Callable[[bytes], bytes],
    score: Callable[[np.ndarray, np.ndarray], np.ndarray],
    least: float,
    comparer: Comparer,
) -> DataFrame:
    """Classes of items that are linked by similar pairs: ``id`` and ``class``
    (its smallest id) of every item that is similar to another one.

    ``buckets`` has a row (``key``, ``number``, ``id``) for each bucket of an
    item, and ``texts`` every item's ``id`` (an integer) and ``text`` (binary).
    ``marks`` has the ``mark`` of every id (binary, of the same length for all)
    and the ``keys`` of its buckets by number. Where all numbers are 0, it may
    have repeated rows without keys, or make the mark from a text. ``texts`` may
    have repeated rows. ``score`` tells how alike several marks are to one, or
    each to its own; from ``least`` on, two texts may be similar. ``comparer`` makes the functions that decide it from the texts.
    """
    checkpoint_root(buckets.sparkSession)
    members = checkpointed(buckets)
    if callable(marks):
        marks = per_text(texts, "mark binary", lambda make=marks: lambda batch: ((make(t),) for t in batch), "id")
    if "keys" not in marks.columns:
        ids = members.select("id").distinct()
        if ids.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        marks = checkpointed(marks.join(ids, "id", "left_semi").dropDuplicates(["id"]).withColumn("keys", F.expr("cast(array() as array<long>)")))
    cells = _cells(members)
    found = checkpointed(_candidate_pairs(cells.withColumn("class", F.col("id")).join(marks, "id"), score, least, PARTNERS))
    pairs = found.where("a is not null").select("a", "b").distinct()
    held = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts)
    links = _similar_pairs(pairs, held, comparer)
    classes = components(links)
    cut = found.where("a is null").select(_CELL)
    if cut.isEmpty():
        return classes
    cells = cells.join(cut, _CELL, "left_semi").join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    more = _remaining_links(cells, marks, texts, score, least, comparer)
    return components(classes.select(F.col("id").alias("a"), F.col("class").alias("b")).unionByName(more))
