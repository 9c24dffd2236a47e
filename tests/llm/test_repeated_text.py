"""Deduplication, decontamination and neighbours against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from sluice.llm import chunks, grouping, near_duplicates, suffixes
from sluice.llm.chunks import cut, repeated_passages
from sluice.llm.decontamination import contained_items
from sluice.llm.grouping import components
from sluice.llm.near_duplicates import near_duplicate_classes, signature
from sluice.llm.neighbours import nearest_neighbours
from sluice.llm.suffixes import common_prefix, merged, without_repeated_strings
from pyspark.sql import functions as F

DOCS = "doc_id long, text string"


def prose(n, seed):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(n)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def edited(words, edits, rng):
    words = list(words)
    for k in range(edits if words else 0):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.randint(0, 1)] = [f"new{k}"] * rng.randint(0, 1)
    return words


def classes_of(pairs, items):
    parent = {i: i for i in items}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in items}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(i, 200 + (i - 199) % 9) for i in range(200, 209)]
    pairs += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    got = {r["id"]: r["class"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    linked = {i for p in pairs for i in p if p[0] != p[1]}
    want = classes_of(pairs, {i for p in pairs for i in p})
    assert got == {i: want[i] for i in linked}


def test_signatures_agree_as_often_as_bags_overlap():
    rng = np.random.default_rng(3)
    agree, true = [], []
    for _ in range(60):
        items = rng.integers(0, 1 << 63, 80).astype(np.uint64)
        left, right = rng.integers(1, 7, 80), rng.integers(1, 7, 80)
        agree.append((signature(items, left) == signature(items, right)).mean())
        true.append(np.minimum(left, right).sum() / np.maximum(left, right).sum())
    assert abs(np.mean(agree) - np.mean(true)) < 0.02


def test_near_duplicates_are_the_classes_of_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(grouping, "CELL", 10)  # a bucket of copies is dealt out in several cells
    rng = random.Random(2)
    texts = {}
    for base in range(25):
        words = prose(rng.choice([3, 60, 200]), base)
        for copy in range(rng.choice([1, 2, 5])):
            texts[len(texts) * 3] = " ".join(edited(words, copy, rng)) if len(words) > 50 else " ".join(words)
    hot = prose(150, 99)
    for copy in range(60):
        texts[1000 + copy] = " ".join(edited(hot, copy % 3, rng))
    texts |= {2000: "", 2001: None, 2002: "?!", 2003: " ".join(hot).upper()}

    def bag(text):
        words = (text or "").lower().replace("?!", "").split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags = {i: bag(t) for i, t in texts.items()}
    pairs = [
        (a, b)
        for a, b in itertools.combinations(bags, 2)
        if bags[a] and bags[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()
    ]
    rows = near_duplicate_classes(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == classes_of(pairs, texts)


def test_bands_that_only_seem_equal_hide_no_pair(spark):
    """Marks of one byte agree by chance in a band before the first that two texts share."""
    sign = near_duplicates._signer(near_duplicates.SHINGLE)
    for seed in itertools.count():
        words = prose(100, seed)
        texts = [" ".join(words), " ".join(words[:-10] + prose(10, -seed - 1))]
        (*_, keys, marks), (*_, other_keys, other_marks) = sign(t.encode() for t in texts)
        seem = [marks[k : k + 5] == other_marks[k : k + 5] for k in range(0, len(marks), 5)]
        shared = [a == b for a, b in zip(keys, other_keys)]
        if any(shared) and seem.index(True) < shared.index(True):
            break
    rows = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r["class_id"] for r in rows} == {0}


def test_similar_texts_whose_signatures_agree_less_are_found(spark):
    words = prose(94, 2331)  # similarity 0.8, but fewer than 0.68 of the places agree
    texts = [" ".join(words), " ".join(words[:-10] + prose(10, -2332))]
    rows = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r["class_id"] for r in rows} == {0}


@pytest.mark.parametrize("most", [grouping.CELL_BYTES, 20])
def test_classes_do_not_depend_on_the_number_of_candidates(spark, monkeypatch, most):
    """The last item is like the first only, and many others look more alike."""
    monkeypatch.setattr(grouping, "CELL_BYTES", most)
    ids = range(40)
    frame = spark.createDataFrame([(i, b"%d" % i) for i in ids], "id long, text binary")
    buckets = frame.select(F.lit(7).cast("long").alias("key"), F.lit(0).alias("number"), "id")
    similar = lambda a, b: {a, b} == {0, 39}
    rows = grouping.similar_classes(buckets, frame, lambda t: bytes([int(t)]), lambda marks, one: marks[:, 0].astype(int), 0, lambda: (int, similar))
    assert {r["id"]: r["class"] for r in rows.collect()} == {0: 0, 39: 0}


def test_chunks_cover_the_text_and_resist_shifts():
    passage = " ".join(prose(60, 5)).encode()
    for data in (b"", b"x", b"a" * 5000, passage, b"ab" * 900):
        ends = cut(data)
        assert ends == sorted(set(ends)) and (ends or [0])[-1] == len(data)
    pieces = lambda data: {data[a:b] for a, b in zip([0, *cut(data)], cut(data))}
    assert len(pieces(passage) & pieces(b"some words before " + passage)) >= 2


def test_copied_passages_are_found_in_the_later_document(spark):
    passage = " ".join(prose(60, 6))
    texts = [f"{' '.join(prose(100, 50 + i))} {passage if i % 2 else ''} {' '.join(prose(40, 90 + i))}" for i in range(12)]
    rows = repeated_passages(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r["doc_id"] for r in rows} == {3, 5, 7, 9, 11}
    for r in rows:
        start = texts[r["doc_id"]].index(passage)
        assert all(start <= s["start"] and s["end"] <= start + len(passage) for s in r["spans"])


def test_runs_merge_in_order_with_their_common_prefixes():
    rng = random.Random(7)
    for _ in range(300):
        runs = []
        for _ in range(rng.randint(1, 6)):
            run = sorted({bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(rng.randint(0, 8))})
            runs.append((run, [common_prefix(a, b) for a, b in zip([b"", *run], run)]))
        out = [(runs[r][0][i], prefix) for r, i, prefix in merged(runs)]
        assert [text for text, _ in out] == sorted(text for run, _ in runs for text in run)
        assert all(prefix == common_prefix(a, b) for (a, _), (b, prefix) in zip(out, out[1:]))


def test_repeated_strings_equal_a_look_at_every_string(spark, monkeypatch):
    rng = random.Random(8)
    parts = [" ".join(prose(60, seed)) for seed in range(5)] + ["z" * 400, "xy" * 150, "é" * 130]
    texts = {
        3 * d: "".join(p[rng.randrange(len(p) // 2) :][: rng.randrange(300)] for p in rng.choices(parts, k=rng.randint(0, 4)))
        for d in range(40)
    }
    seen, want = set(), {}
    for doc, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[doc] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    for frequent in (suffixes.FREQUENT, 2):  # the second deals strings out one by one
        monkeypatch.setattr(suffixes, "FREQUENT", frequent)
        rows = without_repeated_strings(docs).collect()
        got = {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), bytes(r["kept"])) for r in rows}
        assert got == want


def test_items_are_found_inside_long_documents(spark):
    items = {i: prose(n, 70 + i) for i, n in enumerate((4, 5, 9, 30, 80))}
    texts = {}
    for i, words in items.items():
        for k, inside in enumerate((words, words[: len(words) // 2], [*words[:-1], "other"])):
            texts[10 * i + k] = [*prose(3000 * (k == 0), 5), *inside, *prose(20, 6)]
    runs = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    want = {
        (d, i): len(runs(words) & runs(text)) / len(runs(words))
        for d, text in texts.items()
        for i, words in items.items()
        if runs(words) and len(runs(words) & runs(text)) >= 0.8 * len(runs(words))
    }
    docs = spark.createDataFrame([(d, ", ".join(t)) for d, t in texts.items()], DOCS)
    bench = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in items.items()] + [(99, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]): r["containment"] for r in contained_items(docs, bench).collect()} == want
    assert {d for d, _ in want} >= {10, 20, 30, 40}


def test_neighbours_are_nearly_all_found_with_exact_scores(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 32))
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [1.0, None]), (1004, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert [f[0] for f in found] == [1, 2, 3, 4, 5]
        assert np.allclose([f[2] for f in found], [cosine[f[1]] for f in found])
        hits += len({f[1] for f in found} & set(np.lexsort((range(600), -cosine.round(12)))[:5]))
        if query == 0:
            assert [f[1] for f in found] == [50, 51, 52, 53, 54]
    assert hits >= 0.9 * 60


def test_few_vectors_are_all_neighbours(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 2), (2, 1)]
