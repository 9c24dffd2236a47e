"""Removal of long substrings that stand earlier in the corpus, by a distributed
merge sort of suffixes.

Two equal strings of ``LENGTH`` bytes are found without comparing all
suffixes. In every string of that length the place with the smallest rolling
hash is its anchor; equal strings have the same anchor hash at the same
offset. Anchors whose hash occurs once in the corpus are done with. Around the
others, tasks cut out suffixes that cover all strings with that anchor, sort
them and send them on front-coded: each as the number of bytes that it shares
with the one before, and the rest. The sorted runs of all tasks are merged by a
loser tree that knows the common prefixes and never compares them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chunks import WINDOW, gear_hashes
from sluice.llm.texts import documents, per_text

#: Bytes that must be equal.
LENGTH = 100
#: Occurrences from which the strings around an anchor are dealt out one by one.
FREQUENT = 10_000
#: Bytes of text for each bucket of suffixes.
BUCKET = 4 << 20
#: Suffixes that a task sorts at a time.
RUN = 200_000

_PLACE = np.uint64((1 << 31) - 1)


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of all strings of ``length`` bytes in a text, with the
    first and last start of the strings that have each."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = gear_hashes(data)[WINDOW - 1 :]
    # Equal hashes go to the first place, whatever stands around.
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - WINDOW + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    at = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return hashes[at[first]].view(np.int64), first, np.append(first[1:], len(at)) - 1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    step = 8
    while a[low : low + step] == b[low : low + step]:
        low, step = low + step, 2 * step
    high = min(high, low + step)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merged(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings: yields the run, the place in it and the
    length of the prefix shared with the string before.

    A run comes with the common prefix of each string and the one before it.
    Every loser in the tree keeps the prefix that it shares with the string
    that beat it. Of two strings that share different lengths with the last
    one put out, the longer shared is smaller; only equal lengths need a look
    at the bytes after them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    places, shared = [0] * size, [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        prefix = common_prefix(x, y, shared[a])
        if x[prefix : prefix + 1] > y[prefix : prefix + 1]:
            a, b = b, a
        shared[b] = prefix
        return a, b

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield best, places[best], shared[best]
        strings, prefixes = runs[best]
        places[best] = at = places[best] + 1
        heads[best] = strings[at] if at < len(strings) else None
        shared[best] = prefixes[at] if at < len(strings) else 0
        node = (size + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def joined(places: np.ndarray) -> np.ndarray:
    """Places (id, first and last start) in order, with those that touch as one."""
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    doc, first, last = places.T
    begins = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (first[1:] > last[:-1] + 1)))
    return np.column_stack([doc[begins], first[begins], np.maximum.reduceat(last, begins)]) if len(places) else places


_RUN_SCHEMA = "bucket long, prefixes binary, sizes binary, rests binary, places binary, repeated binary"


def _sorted_runs(found: list[tuple[bytes, int, int, int]], buckets: int) -> Iterator[dict]:
    """Front-coded runs of suffixes (text after an eight-byte key, id, first
    and last start), one for each bucket of keys. Of equal suffixes the
    earliest stays; the strings of the others are repeated."""
    runs: dict[int, tuple[list, ...]] = {}
    before: dict[int, bytes] = {}
    last, kept, copies = None, None, []
    for suffix, *place in sorted(found):
        bucket = int.from_bytes(suffix[:8], "little") % buckets
        if suffix == last:
            if place != kept:
                copies.append(place)
            continue
        prefixes, sizes, rests, places = runs.setdefault(bucket, ([], [], [], []))
        prefix = common_prefix(before.get(bucket, b""), suffix)
        prefixes.append(prefix)
        sizes.append(len(suffix) - prefix)
        rests.append(suffix[prefix:])
        places += place
        before[bucket] = last = suffix
        kept = place
    repeated = joined(np.array(copies, np.int64).reshape(-1, 3))
    share = repeated[:, 0] % max(1, len(runs))
    for k, (bucket, (prefixes, sizes, rests, places)) in enumerate(runs.items()):
        yield {
            "bucket": bucket,
            "prefixes": np.array(prefixes, np.uint32).tobytes(),
            "sizes": np.array(sizes, np.uint32).tobytes(),
            "rests": zstandard.compress(b"".join(rests)),
            "places": np.array(places, np.int64).tobytes(),
            "repeated": repeated[share == k].tobytes(),
        }


def _merge_bucket(rows: pa.Table, length: int) -> np.ndarray:
    """Repeated strings among the runs of a bucket: id, first and last start."""
    runs, where, known, out = [], [], [], []
    for row in rows.to_pylist():
        prefixes = np.frombuffer(row["prefixes"], np.uint32).tolist()
        ends = np.cumsum(np.frombuffer(row["sizes"], np.uint32), dtype=np.int64).tolist()
        strings, rests, text, start = [], zstandard.decompress(row["rests"]), b"", 0
        for prefix, end in zip(prefixes, ends):
            text = text[:prefix] + rests[start:end]
            strings.append(text)
            start = end
        runs.append((strings, prefixes))
        where.append(np.frombuffer(row["places"], np.int64).reshape(-1, 3).tolist())
        known.append(np.frombuffer(row["repeated"], np.int64).reshape(-1, 3))

    def settle(group: list[tuple[bytes, list[int]]]) -> None:
        """Suffixes with the same anchor, all different: compare their strings."""
        if len(group) < 2:
            return
        first: dict[bytes, tuple[int, int]] = {}
        for text, (doc, start, end) in sorted(group, key=lambda g: g[1]):
            for at in range(start, end + 1):
                string = text[8 + at - start : 8 + at - start + length]
                if first.setdefault(string, (doc, at)) != (doc, at):
                    out.append((doc, at, at))

    group: list[tuple[bytes, list[int]]] = []
    for run, at, prefix in merged(runs):
        text, place = runs[run][0][at], where[run][at]
        if group and prefix == len(text) == len(group[-1][0]):
            early, late = sorted((group[-1][1], place))
            group[-1] = (text, early)
            if early != late:
                out.append(late)
            continue
        if prefix < 8:
            settle(group)
            group = []
        group.append((text, place))
    settle(group)
    return joined(np.concatenate([*known, np.array(out, np.int64).reshape(-1, 3)]))


def repeated_strings(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Strings of ``length`` bytes that also start earlier, in a text with a
    smaller id or further up in the same text: id, ``first`` and ``last`` start
    of strings in a row. Ids are integers.

    Null texts and texts shorter than ``length`` have none. Rows that share an
    id count as one text where they are equal. Rows without an id are left
    out; an empty table gives an empty result.
    """
    if length < 2 * WINDOW:
        raise ValueError(f"length must be {2 * WINDOW} or more")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET + 1

    places = per_text(
        docs, "anchors array<long>", lambda: lambda texts: ((anchors(t, length)[0],) for t in texts), "id"
    ).select("id", F.explode("anchors").alias("anchor"))
    counts = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    frequent = F.col("n") >= FREQUENT
    wanted = (
        places.join(counts, "anchor")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(~frequent, F.col("anchor"))).alias("some"),
            F.collect_set(F.when(frequent, F.col("anchor"))).alias("many"),
        )
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), *((n, pa.binary()) for n in ("prefixes", "sizes", "rests", "places", "repeated"))])
        found: list[tuple[bytes, int, int, int]] = []
        for batch in batches:
            for doc, text, some, many in zip(*(batch.column(i) for i in range(4))):
                doc, text = doc.as_py(), text.as_py()
                hashes, first, last = anchors(text, length)
                for i in np.flatnonzero(np.isin(hashes, some.values.to_numpy())).tolist():
                    a, b = int(first[i]), int(last[i])
                    found.append((hashes[i].tobytes() + text[a : b + length], doc, a, b))
                for i in np.flatnonzero(np.isin(hashes, many.values.to_numpy())).tolist():
                    for a in range(int(first[i]), int(last[i]) + 1):
                        string = text[a : a + length]
                        found.append((hashlib.blake2b(string, digest_size=8).digest() + string, doc, a, a))
                        if len(found) >= RUN:  # one text may hold very many
                            yield pa.RecordBatch.from_pylist(list(_sorted_runs(found, buckets)), schema)
                            found = []
                if len(found) >= RUN:
                    yield pa.RecordBatch.from_pylist(list(_sorted_runs(found, buckets)), schema)
                    found = []
        yield pa.RecordBatch.from_pylist(list(_sorted_runs(found, buckets)), schema)

    def merge(rows: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("id", "first", "last"), map(pa.array, _merge_bucket(rows, length).T))))

    # Of equal texts only the first needs a look: all strings of the others are repeated.
    sizes = docs.select("id", F.octet_length("text").alias("size"), F.md5("text").alias("digest")).where(F.col("size") >= length)
    firsts = sizes.groupBy("digest").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    copies = sizes.join(firsts, "digest").where("id > low").select("id", F.lit(0).cast("long").alias("first"), (F.col("size") - length).cast("long").alias("last"))

    wanted = wanted.join(copies, "id", "left_anti")
    runs = docs.join(wanted, "id").select("id", "text", "some", "many").mapInArrow(cut, _RUN_SCHEMA)
    found = runs.groupBy("bucket").applyInArrow(merge, "id long, first long, last long")
    return found.unionByName(copies).withColumnRenamed("id", id_col)


def without_repeated_strings(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row its id, ``n_bytes``, the ``spans`` of bytes that repeated
    strings cover (start and end) and ``kept``, the other bytes in a row."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    strings = repeated_strings(docs, length, "id").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("strings"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, strings in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or b""
                runs: list[dict[str, int]] = []
                for s in sorted(strings.as_py() or (), key=lambda s: s["first"]):
                    if runs and s["first"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], s["last"] + length)
                    else:
                        runs.append({"start": s["first"], "end": s["last"] + length})
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
                sizes.append(len(text))
                spans.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "spans", "kept"],
            )

    # Rows without an id join nothing. Kept apart, they let Spark use one shuffle
    # of the texts both for finding strings and for removing them.
    joined = docs.where("id is not null").join(strings, "id", "left").select("id", "text", "strings")
    return (
        joined.unionByName(docs.where("id is null"), allowMissingColumns=True)
        .mapInArrow(remove, "id long, n_bytes long, spans array<struct<start long, end long>>, kept binary")
        .withColumnRenamed("id", id_col)
    )


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document stand earlier in strings of 100 bytes,
    in how many places, and a digest of the bytes that are left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeated_strings(documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
