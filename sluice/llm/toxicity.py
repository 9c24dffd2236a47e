"""Toxicity scores from a factorization machine over hashed terms.

Beside one weight per term, every term has a short vector, and the product of
two terms' vectors counts when both stand in a text. That catches pairs such
as an insult with the mention of a group, which a sum of weights misses.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents, per_text, words_of

#: Terms are hashed to this many slots.
SLOTS = 1 << 18
#: Most labelled texts that a model is fitted on.
MAX_EXAMPLES = 20_000
#: Score from which a text counts as toxic.
THRESHOLD = 0.3


def terms(text: bytes) -> np.ndarray:
    """Slots of a text's distinct words and of the beginnings of long words,
    which are alike in all inflected forms."""
    words = set(words_of(text))
    words |= {w[:5] + b"-" for w in words if len(w) > 5}
    return np.fromiter({zlib.crc32(w) & (SLOTS - 1) for w in words}, np.int32)


@dataclass(frozen=True)
class FactorizationMachine:
    """``rows`` maps slots to rows of ``weights`` (the last row is zero and
    stands for terms that were too rare to learn from); column 0 holds the
    single weights, the others the vectors."""

    bias: float
    rows: np.ndarray
    weights: np.ndarray

    def _sums(self, texts: list[np.ndarray]):
        flat = np.concatenate([np.append(t, len(self.weights) - 1) for t in texts])
        sizes = np.array([len(t) + 1 for t in texts])
        own = self.weights[flat]
        starts = np.cumsum(sizes) - sizes
        sums = np.add.reduceat(own, starts)
        squares = np.add.reduceat(own[:, 1:] ** 2, starts)
        logit = self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), flat, sizes, own, sums

    def score(self, slots: np.ndarray) -> float:
        return float(self._sums([self.rows[slots]])[0][0])

    @classmethod
    def fit(
        cls,
        texts: list[np.ndarray],
        labels: np.ndarray,
        factors: int = 4,
        least_share: float = 0.003,
        rate: float = 0.05,
        decay: float = 1e-3,
        passes: int = 10,
        steps: int = 600,
        batch: int = 256,
    ) -> FactorizationMachine:
        """Fit to labels 0 and 1 by adaptive gradient steps on ``batch`` texts
        each: ``passes`` over all texts, and ``steps`` at least. Terms in fewer than ``least_share`` of the texts (3 at least) are left out."""
        seen = np.bincount(np.concatenate([np.zeros(0, np.int32), *texts]), minlength=SLOTS)
        kept = np.flatnonzero(seen >= max(3, least_share * len(texts)))
        n = len(kept)
        rows = np.full(SLOTS, n, np.int32)
        rows[kept] = np.arange(n)
        rng = np.random.default_rng(7)
        weights = np.zeros((n + 1, factors + 1), np.float32)
        weights[:n, 1:] = rng.normal(0, 0.01, (n, factors))
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(float(np.log(share / (1 - share))), rows, weights)
        texts = [(r := rows[t])[r < n] for t in texts]
        past = np.full_like(weights, 1e-2)
        order = np.zeros(0, np.int64)
        for _ in range(max(steps, passes * -(-len(texts) // batch))):
            if not len(order):
                order = rng.permutation(len(texts))
            some, order = order[:batch], order[batch:]
            p, flat, sizes, own, sums = model._sums([texts[i] for i in some])
            error = np.repeat((p - labels[some]).astype(np.float32), sizes)
            step = [np.bincount(flat, error, minlength=n + 1)]
            for j in range(1, factors + 1):
                step.append(np.bincount(flat, error * (np.repeat(sums[:, j], sizes) - own[:, j]), minlength=n + 1))
            slope = np.stack(step, axis=1).astype(np.float32) / len(some) + decay * weights
            slope[n] = 0
            past += slope**2
            weights -= rate * slope / np.sqrt(past)
        return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, id_col: str = "doc_id", text_col: str = "text"
) -> FactorizationMachine:
    """A model of the column ``toxic`` of ``labels``, from at most
    ``max_examples`` labelled texts that an order by hashed id picks.

    Rows without an id or label are left out; an id labelled twice counts as
    toxic if one of its labels says so. Without any labelled text, the model
    gives every text the same score.
    """
    marked = (
        labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample's size is bounded, so it can be sent to every executor.
    examples = texts.join(F.broadcast(marked), "id").select(F.struct("id", "toxic").alias("key"), "text")
    made = per_text(
        examples, "slots binary", lambda: lambda batch: ((terms(t).tobytes(),) for t in batch), "key"
    ).toPandas()
    if not len(made):
        return FactorizationMachine(0.0, np.zeros(SLOTS, np.int32), np.zeros((1, 5), np.float32))
    keys = [(k["id"], k["toxic"]) for k in made["key"]]
    order = sorted(range(len(keys)), key=keys.__getitem__)  # the same model whatever order rows arrive in
    slots = [np.frombuffer(made["slots"][i], np.int32) for i in order]
    return FactorizationMachine.fit(slots, np.array([keys[i][1] for i in order]))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id and ``score`` (0 to 1, higher: likelier toxic) of every text.

    Null and empty texts get the score of a text without known terms;
    repeated rows are scored each for itself; an empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(
        docs, "score double", lambda: lambda batch: ((shared.value.score(terms(t)),) for t in batch), id_col, text_col
    )


def without_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD, text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (shared.value.score(terms((text.as_py() or "").encode())) for text in batch.column(at))
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(id_col: str = "doc_id"):
    """Rows kept from learning, to measure a model on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the held-out rows."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
