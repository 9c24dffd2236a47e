"""Grouping spelling variants of words.

Letters are reduced to a few symbols, so words of a length share a small set of
reduced forms. The forms one edit away from a word's reduced form can then be
listed, and looked up among the reduced forms of the vocabulary: words that
differ by one letter always meet there. What meets is compared in full.

Reduced words are known by a hash that is a sum over positions. The hash after
an edit follows from sums over what stands before and after it, so listing a
word's neighbourhood takes time in proportion to its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import scratch_dir

#: Symbols that letters are reduced to. More make neighbourhoods longer and
#: chance meetings rarer.
SYMBOLS = 8
#: Letters of distinct words that a task counts before it hands them on.
HELD_LETTERS = 16_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def reduced(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words as symbols from 1, and the words' lengths."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1), np.array([len(w) for w in words], np.int64)


def neighbourhoods(words: list[str], full: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' reduced forms and, if ``full``, of forms one edit
    away: positions in ``words`` and hashes, each pair once.

    Of two forms one edit apart, one lists the other: the longer one, or that of
    the smaller symbol where they differ. So all pairs meet, at less than a third
    of the entries."""
    symbols, lengths = reduced(words)
    n, ends = len(words), np.cumsum(lengths)
    starts = ends - lengths
    word = np.repeat(np.arange(n), lengths)
    weight = _powers(int(lengths.max(initial=0)))[np.arange(len(symbols)) - starts[word]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * weight, dtype=np.uint64)])
    whole = sums[ends] - sums[starts]
    if not full:
        return np.arange(n), whole
    before, after = sums[:-1] - sums[starts][word], sums[ends][word] - sums[1:]
    # Any letter of a run of equal symbols leaves the same form: take the last.
    last = np.append((symbols[1:] != symbols[:-1]) | (word[1:] != word[:-1]), np.ones(min(len(symbols), 1), bool))
    owners, hashes = [np.arange(n), word[last]], [whole, (before + after * np.uint64(_INVERSE))[last]]
    for symbol in np.arange(2, SYMBOLS + 1, dtype=np.uint64):
        smaller = symbols < symbol
        owners.append(word[smaller])
        hashes.append((whole[word] + (symbol - symbols) * weight)[smaller])
    return np.concatenate(owners), np.concatenate(hashes)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point makes ``a`` from
    ``b``. Time grows with the length, also for very long words."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _keyed(words: DataFrame, full: bool) -> DataFrame:
    """``id`` and ``key``, a row for each hash of :func:`neighbourhoods`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, first = batch.column(0).to_numpy(), batch.column(1).to_pylist(), 0
            sizes = np.cumsum([len(w) for w in texts])
            while first < len(texts):  # so many letters at a time, or one word
                done = sizes[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(sizes, done + 100_000)))
                owners, hashes = neighbourhoods(texts[first:end], full)
                yield pa.RecordBatch.from_arrays([pa.array(ids[first:end][owners]), pa.array(hashes.view(np.int64))], names=["id", "key"])
                first = end

    return words.select("id", "word").mapInArrow(run, "id long, key long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ by exactly one inserted, deleted or
    replaced code point, in both directions: ``id``, ``near_id``, and the other
    word and its count, ``near`` and ``near_n``. ``words`` has ``id``, ``word``
    and ``n``, all stored: ids must not change between reads. Words travel by
    id, so long ones cost no more than others until they are compared."""
    index = _keyed(words, full=False).withColumnRenamed("id", "near_id")
    met = _keyed(words, full=True).join(index, "key").where("id <> near_id").select("id", "near_id")
    near = words.toDF("near_id", "near", "near_n")
    pairs = met.join(words, "id").join(near, "near_id").select("id", "word", "n", "near_id", "near", "near_n")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "near_id", "near", "near_n"]
        for batch in batches:
            both = zip(batch.column(1).to_pylist(), batch.column(4).to_pylist())
            ids, words, counts, near_ids, nears, near_counts = batch.filter(pa.array([one_edit_apart(*pair) for pair in both], pa.bool_())).columns
            yield pa.RecordBatch.from_arrays([ids, near_ids, nears, near_counts], names=names)
            yield pa.RecordBatch.from_arrays([near_ids, ids, words, counts], names=names)

    # Words of equal reduced form meet twice.
    return pairs.mapInArrow(run, "id long, near_id long, near string, near_n long").dropDuplicates(["id", "near_id"])


def variant_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """The usual form of each word: its near word of largest ``n`` (ties: the
    smallest in code-point order), if that is at least ``factor`` times the
    word's own.

    ``words`` has ``word`` and ``n``, each word once. The result adds
    ``n_near`` (near words), ``form`` and ``form_n`` (null if none) and
    ``root``, where following forms ends: the word itself if it has none. Since
    each form is ``factor`` times as frequent (two at least), few steps lead
    there. Null words and words without a positive ``n`` take no part; other
    columns are ignored. Words may have any length.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more")
    spark = words.sparkSession
    folder = scratch_dir(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = words.select("word", "n").where("word is not null and n > 0")
    known = stored(known.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    rank = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))
    best = near_words(known).groupBy("id").agg(F.count("*").alias("n_near"), F.min(rank).alias("best"))
    usual = -F.col("best.less") >= factor * F.col("n")
    forms = known.join(best, "id", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    links = forms.where("form is not null").select(F.col("word").alias("from"), F.col("form").alias("to"))
    roots, step = links.select(F.col("from").alias("word"), F.col("to").alias("root")), 0
    while True:
        moved = roots.join(links, F.col("root") == F.col("from"), "left")
        moved = moved.select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved"))
        moved = stored(moved, f"roots{step}")
        roots, step = moved.select("word", "root"), step + 1
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


_RUN = re.compile("[a-zÀ-ÿ]+")


def count_words(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text"
) -> DataFrame:
    """Words of whole texts and their occurrences: ``word`` and ``n``.

    A word is a run of Latin letters, basic and of the Latin-1 block, of which
    only A-Z become lower case. Words shorter than ``min_length`` code points
    or rarer than ``min_count`` are left out. Null texts have no words.

    Tasks count before the shuffle and hold a bounded number of letters.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = Counter(), 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                runs = Counter(_RUN.findall(text.as_py().lower().decode("utf-8", "replace")))
                for word, n in runs.items():
                    if len(word) >= min_length:
                        held += len(word) if word not in counts else 0
                        counts[word] += n
                if held > HELD_LETTERS:
                    yield packed()
                    counts, held = Counter(), 0
        yield packed()

    texts = docs.select(F.col(text_col).cast("binary").alias("text")).where("text is not null")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Usual forms of all words of seven letters or more that occur twice."""
    return variant_forms(count_words(docs))
