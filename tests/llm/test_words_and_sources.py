"""Spelling variants, mixing of sources and hard negatives against plain
versions of the same rules."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.mixing import document_copies, mix_report, mixed, plan_mix, repeating_weights, word_count
from sluice.llm.negatives import hard_negatives
from sluice.llm.spelling import count_words, neighbourhoods, one_edit_apart, spelling_variants, variant_forms


def near(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    letters = set(a + b)
    edits |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for k in (0, 1) for c in letters}
    return a != b and b in edits


def test_words_one_edit_apart():
    words = ["", "a", "b", "ab", "ba", "aab", "aba", "é", "éa", "aaaa", "aaa", "abab", "baba"]
    for a in words:
        for b in words:
            assert one_edit_apart(a, b) == near(a, b), (a, b)


def test_neighbourhoods_list_each_form_once():
    random.seed(1)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 9))) for _ in range(300)] + ["aaaaaaa"]
    owners, hashes = neighbourhoods(words)
    assert len(set(zip(owners.tolist(), hashes.tolist()))) == len(owners)
    found = defaultdict(set)
    for i, h in zip(owners.tolist(), hashes.tolist()):
        found[i].add(h)
    own = neighbourhoods(words, full=False)[1].tolist()
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            if a == b or near(a, b):
                assert own[j] in found[i] or own[i] in found[j]


def plain_variants(counts, factor=10):
    rows = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        rows[word] = [best if best is not None and counts[best] >= factor * n else None, n, len(others)]
    for word, row in rows.items():
        root = word
        while rows[root][0] is not None:
            root = rows[root][0]
        row.append(root)
    return {w: tuple(r) for w, r in rows.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    random.seed(2)
    counts = {}
    for _ in range(25):
        word = "".join(random.choices("abcdefghé", k=random.randint(7, 9)))
        counts[word] = random.choice([1000, 5000, 5000])
        for _ in range(12):
            at, kind = random.randrange(len(word)), random.randrange(3)
            word2 = word[:at] + ["", "x", "y" + word[at]][kind] + word[at + 1 :]
            counts.setdefault(word2, random.choice([1, 5, 50, 100, 1000]))
    counts |= {"chainab": 1, "chainabc": 20, "chainabcd": 300}
    counts |= {"z" * 100_000: 1, "z" * 100_001: 20}
    short = {w: n for w, n in counts.items() if len(w) < 100}
    rows = [(w, n, 1, "x") for w, n in counts.items()] + [(None, 5, 1, "x"), ("nocount", None, 1, "x")]
    got = {r["word"]: r for r in variant_forms(spark.createDataFrame(rows, "word string, n long, id long, form string")).collect()}
    assert len(got) == len(counts)
    for word, want in plain_variants(short).items():
        row = got[word]
        assert (row["form"], row["n"], row["n_near"], row["root"]) == want
        assert row["form_n"] == (counts[want[0]] if want[0] else None)
    assert got["z" * 100_000]["root"] == "z" * 100_001 and got["z" * 100_001]["form"] is None
    assert got["chainab"]["root"] == "chainabcd"


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Übermut, übermut ÜBERMUT; letters", None, "", "a " * 50_000 + "lastword", "LASTWORD x1letters2 short"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert got == {"letters": 2, "lastword": 2, "Übermut": 2}
    assert spelling_variants(docs.limit(0)).collect() == []


def plain_targets(sizes, weights, most):
    """Levels found by trying every number of full sources."""
    total = sum(sizes.values())
    low, high = 0.0, float(most * total + 1)
    for _ in range(200):
        level = (low + high) / 2
        given = sum(min(most * sizes[s], weights[s] * level) for s in sizes)
        low, high = (level, high) if given < total else (low, level)
    return {s: min(most * sizes[s], weights[s] * high) for s in sizes}


def test_mix_fills_sources_up_to_their_limit(spark, scratch):
    random.seed(3)
    names = [None, "", "a", "B", "é", "z", "news", "web", "tiny"]
    rows = []
    for i in range(3000):
        source = random.choices(names, [1, 2, 3, 1, 2, 1, 4, 30, 0.05])[0]
        rows.append((i, random.choice(["w ", "word\t", "x y\n"]) * int(random.paretovariate(1.4)), source))
    rows += [(5000, None, "web"), (5001, "", None), (5002, " \n", "void")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in mix_report(spark, scratch).collect()}
    assert len(got) == len(rows)
    sizes, taken, order = Counter(), Counter(), sorted({s for _, _, s in rows}, key=lambda s: (s is None, s or ""))
    for i, text, source in rows:
        size = len([w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w])
        assert got[i]["size"] == size and got[i]["taken"] in {size * k for k in range(4)}
        sizes[source] += size
        taken[source] += got[i]["taken"]
    want = plain_targets(sizes, {s: 1 + k % 3 for k, s in enumerate(order)}, 3)
    for i, _, source in rows:
        assert got[i]["source_size"] == sizes[source]
        assert got[i]["target"] == pytest.approx(want[source], rel=1e-9, abs=1e-6)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 2 + 0.01 * want[source]
    assert {r["doc_id"]: r["taken"] for r in mix_report(spark, scratch).collect()} == {i: r["taken"] for i, r in got.items()}


def test_mixed_rows_are_repeated_unchanged(spark):
    rows = [(i, "some words here", "a" if i < 10 else "b", i, "r", 7) for i in range(100)] + [(None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, row string, copies int")
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.5), ("b", 0.5), ("c", 9.0)], "source string, weight double")
    plan = plan_mix(docs, weights)
    copies = {r["doc_id"]: r["copies"] for r in document_copies(docs, plan).collect()}
    assert all(copies[i] == 3 for i in range(10)) and copies[None] == 0
    assert sum(copies.values()) == 100
    mix = mixed(docs, plan)
    assert mix.columns == docs.columns
    assert Counter(tuple(r) for r in mix.collect()) == Counter({r: copies[r[0]] for r in rows if copies[r[0]]})
    empty = docs.limit(0)
    assert mixed(empty, plan_mix(empty, repeating_weights(empty))).collect() == []


def test_sources_rank_in_code_point_order(spark):
    names = [f"s{i}" for i in range(500)] + ["é", "Z", "", None, "\U0001f600", "￮"]
    docs = spark.createDataFrame([(n,) for n in names * 2], "source string")
    got = {r["source"]: r["weight"] for r in repeating_weights(docs, (5, 6, 7, 8)).collect()}
    order = sorted((n for n in names if n is not None), key=lambda n: n.encode()) + [None]
    assert got == {n: 5 + i % 4 for i, n in enumerate(order)}


def test_only_ascii_space_separates_words(spark):
    df = spark.createDataFrame([("a b \x0b\x0cc\x1fd\x85e",), (None,)], "t string")
    assert [r[0] for r in df.select(word_count(F.col("t"))).collect()] == [2, 0]


def plain_negatives(rows, anchors, positives=5, negatives=10, low=30, high=90):
    whole = {i: (label, [int(np.floor(np.float64(x) * 256)) for x in v]) for i, label, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in anchors:
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        alike = [(-s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:positives]
        for s, p in alike:
            other = [(-t, b) for t, b in ranked if whole[b][0] != whole[a][0] and low * s <= -100 * t <= high * s]
            out |= {(a, p, k + 1, b, s, t) for k, (t, b) in enumerate(other[:negatives])}
    return out


@pytest.mark.parametrize("block", [1 << 18, 300])
def test_negatives_match_a_comparison_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr("sluice.llm.negatives.BLOCK", block)
    monkeypatch.setattr("sluice.llm.negatives.ANCHORS", block // 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    rows = []
    for i in range(400):
        vector = centres[rng.integers(6)] + rng.normal(size=20) * 0.7
        rows.append((i, int(rng.integers(4)), np.round(vector / np.linalg.norm(vector), 1 if i % 3 else 6).tolist()))
    rows += [(400 + i, 1, rows[5][2]) for i in range(30)]  # ties
    rows += [(500, 2, [0.5]), (501, 2, []), (502, -3, [0.0] * 20)]
    odd = [(600, None, rows[0][2]), (601, 1, None), (602, 1, [float("nan")] * 20), (603, 1, [None, 0.5]), (None, 1, rows[0][2]), (604, 1, [1e30]), (605, 1, [float("-inf")])]
    table = [(*r, 1, 2, "x") for r in rows + odd + rows[:3]]
    vectors = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, id long, rank int, vector string")
    got = hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert got.columns == columns
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_negatives(rows, [i for i, _, _ in rows if i % 20 == 0])
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []


def test_anchors_are_not_copied_for_every_block(spark):
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), (F.col("id") % 3).alias("label"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    plan = hard_negatives(vectors, F.col("vec_id") % 20 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate explode" not in plan
