"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first three to six letters, in lower case, which covers
inflected forms. The machine adds a weight per term and the product of two terms' factors per pair
(Rendle, "Factorization Machines", 2010), so that pairs such as an insult and the mention of a group
count beyond their own weights. An L1 penalty leaves weights to a few hundred terms only; the others drop
out of the model, which therefore stays small enough to go to every task.

Training runs on the driver, over at most ``SAMPLE_PER_LABEL`` texts of each label. Scoring covers every text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripworks.llm.tables import read

SAMPLE_PER_LABEL = 8000
TERM_BITS = 18
STEM_LETTERS = (3, 4, 5, 6)
FACTORS = 4
EPOCHS = 6
L1_PENALTY = 5.0
LEAST_TEXTS = 3
THRESHOLD = 0.3
CACHED_WORDS = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[int]:
    """Hashes of a word and its stems."""
    stems = [part[:n] + "*" for part in _LETTERS.findall(word) for n in STEM_LETTERS if len(part) > n]
    return [zlib.crc32(t.encode()) & (1 << TERM_BITS) - 1 for t in _LETTERS.findall(word) + stems]


class TermCache(dict):
    """Known terms by word, as 32-bit values; forgets all words when it is full."""

    def __init__(self, known: np.ndarray | None = None):
        super().__init__()
        self.known = None if known is None else set(known.tolist())

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        terms = [t for t in word_terms(word) if self.known is None or t in self.known]
        self[word] = found = np.array(terms, np.uint32).tobytes()
        return found

    def terms(self, text: str | None) -> np.ndarray:
        return np.unique(np.frombuffer(b"".join(map(self.__getitem__, set((text or "").lower().split()))), np.uint32))


@dataclass(frozen=True)
class Model:
    """Weight and factors per known term; ``terms`` is sorted."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        at = np.searchsorted(self.terms, terms)
        return _probability(_score(self.bias, self.weights[at], self.factors[at]))


def _score(bias: float, weights: np.ndarray, factors: np.ndarray) -> float:
    total = factors.sum(axis=0)
    return float(bias + weights.sum() + 0.5 * (total @ total - (factors * factors).sum()))


def _probability(score: float) -> float:
    return float(1 / (1 + np.exp(-min(30.0, max(-30.0, score)))))


def fitted(texts: list[np.ndarray], labels: np.ndarray, share: float, epochs: int = EPOCHS) -> Model:
    """Train on term arrays and 0/1 labels; ``share`` is how common label 1 is among all texts.

    Weights follow the FTRL-proximal rule and factors AdaGrad, both one text at a time.
    """
    rng, size = np.random.default_rng(7), 1 << TERM_BITS
    common = np.bincount(np.concatenate([np.zeros(0, np.uint32), *texts]), minlength=size) >= LEAST_TEXTS
    texts = [t[common[t]] for t in texts]
    weights, pull, seen = np.zeros(size), np.zeros(size), np.zeros(size)
    factors, moved = rng.normal(0, 0.01, (size, FACTORS)), np.ones((size, FACTORS))
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            t = texts[i]
            gap = _probability(_score(bias, weights[t], factors[t])) - labels[i]
            if abs(gap) < 1e-3:
                continue
            before = np.sqrt(seen[t])
            seen[t] += gap * gap
            root = np.sqrt(seen[t])
            pull[t] += gap - (root - before) * weights[t]
            weights[t] = -np.sign(pull[t]) * np.maximum(np.abs(pull[t]) - L1_PENALTY, 0) / (1 + root)
            active = t[weights[t] != 0]
            slope = gap * (factors[active].sum(axis=0) - factors[active])
            moved[active] += slope * slope
            factors[active] -= 0.05 * slope / np.sqrt(moved[active])
            bias -= 0.01 * gap
    terms = np.flatnonzero(weights).astype(np.uint32)
    return Model(bias, terms, weights[terms], factors[terms])


def _held_out(doc_id: str = "doc_id") -> Column:
    """A repeatable quarter of the ids, never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model:
    """A model from ``labels`` (doc_id, toxic) outside the held-out quarter, and those documents' texts.

    Of each label at most ``per_label`` texts are used, chosen by a hash of their ids. Null labels and ids are
    left out. Without labelled texts the model knows no terms and gives every text the same score.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null and toxic in (0, 1)").where(~_held_out())
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    some = lambda label: usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TermCache()
        for batch in batches:
            found = [cache.terms(text.as_py()).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["doc_id", "toxic", "terms"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = (texts.join(F.broadcast(some(0).union(some(1))), "doc_id").select("doc_id", "toxic", "text")
              .mapInArrow(terms, "doc_id long, toxic int, terms binary").collect())
    sample.sort(key=lambda row: (row["doc_id"], row["toxic"], row["terms"]))
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    return fitted([np.frombuffer(row["terms"], np.uint32) for row in sample], np.array([row["toxic"] for row in sample]), share)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs`` (doc_id, text); nothing but the text is scored.

    A null text is empty, and an empty text gets the score of a text without known terms.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TermCache(model.terms)
        for batch in batches:
            scores = [model.score(cache.terms(text.as_py())) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"])

    texts = docs.select("doc_id", _held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of a folder's documents, learned from its labels."""
    docs = read(spark, folder, "documents")
    return scored(docs, trained(docs, read(spark, folder, "labels")))
