"""Every operator and pipeline stage on odd rows: nulls, empty and long texts,
repeated rows, no rows, and columns named like its own."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sluice.llm.bpe import encode_texts
from sluice.llm.credentials import find_secrets
from sluice.llm.decontamination import contained_items
from sluice.llm.licences import scan_licences
from sluice.llm.near_duplicates import near_duplicate_classes
from sluice.llm.neighbours import nearest_neighbours
from sluice.llm.suffixes import without_repeated_strings
from sluice.llm.toxicity import fit_toxicity, score_toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, id long, line string, class long, spans string, score double, n long, a long, mark string"
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))


@pytest.fixture(scope="module")
def odd(spark):
    texts = [(1, None), (2, ""), (3, "  \n\t "), (4, LONG), (5, LONG), (5, LONG), (None, "no id " * 40), (7, "x" * 200_000), (8, "short")]
    return spark.createDataFrame([(i, t, 1, "l", None, "s", 0.5, 2, 3, "m") for i, t in texts], SCHEMA)


OPERATORS = {
    "licences": lambda d: scan_licences(d),
    "secrets": lambda d: find_secrets(d, f"{FOLDER}/byte_bpe_50k.tiktoken"),
    "encoding": lambda d: encode_texts(d, f"{FOLDER}/word_bpe_49k.json"),
    "near duplicates": lambda d: near_duplicate_classes(d),
    "strings": lambda d: without_repeated_strings(d),
    "toxicity": lambda d: score_toxicity(d, fit_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_row(odd, name):
    ids = lambda df: sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in df.select("doc_id").collect())
    assert ids(OPERATORS[name](odd)) == ids(odd)
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_items_in_odd_rows(spark, odd):
    items = spark.createDataFrame([(1, LONG[:300]), (1, LONG[:300]), (2, None), (3, "one two")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contained_items(odd, items).collect()} == {(4, 1), (5, 1)}
    assert contained_items(odd.limit(0), items).collect() == contained_items(odd, items.limit(0)).collect() == []


def test_neighbours_without_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, id long, vector string")
    assert nearest_neighbours(empty, F.col("vec_id") == 0).collect() == []
