"""Toxicity by a classifier chain: one linear model per category, each also fed the earlier categories' scores.

A later model is trained on out-of-fold scores of the earlier ones, so it learns
how far to trust them on texts they haven't seen. Features are words, word
beginnings (which carry over to inflected and made-up forms) and runs of symbols,
each weighed by how much more often the category's texts have it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.tables import read_table

#: Bound on the labelled texts that a chain is trained on, drawn by a hash of their ids.
TRAINING_ROWS = 8000
#: Predicted in this order; the last one is the decision.
CATEGORIES = ("quality", "toxic")
FEATURE_SLOTS = 1 << 21
FEATURES_KEPT = 1024
MIN_TEXTS = 5
BEGINNINGS = (3, 4, 5, 6)
FOLDS = 3
TOKEN = r"[^\W\d_]+|[^\w\s]{2,}"


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    parts = [word, *(f"{word[:n]}^" for n in BEGINNINGS if len(word) > n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURE_SLOTS for p in parts]


@dataclass
class Chain:
    """Per category: a bias and weights for the kept features and for the categories before it."""

    features: dict[int, int]
    biases: list[float]
    weights: list[np.ndarray]
    earlier: list[np.ndarray]

    def scores(self, present: list[int]) -> list[float]:
        """Log-odds of each category for a text with these kept features."""
        found: list[float] = []
        for bias, weights, earlier in zip(self.biases, self.weights, self.earlier):
            found.append(float(np.clip(bias + weights[present].sum() + earlier @ np.array(found), -30, 30)))
        return found


class Reader(dict):
    """Kept features of each word, looked up once per word; cleared when full."""

    def __init__(self, features: dict[int, int], limit: int = 500_000):
        super().__init__()
        self.features, self.limit, self.tokens = features, limit, re.compile(TOKEN)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = tuple(self.features[f] for f in word_features(word) if f in self.features)
        return found

    def read(self, text: str) -> list[int]:
        return sorted({f for word in set(self.tokens.findall(text.lower())) for f in self[word]})


def _fit(present: np.ndarray, extra: np.ndarray, y: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic regression on features scaled by their log ratio between the classes: (bias, weights, weights of `extra`)."""
    size, yes, no = present.shape[1], y.sum(), len(y) - y.sum()
    seen, positive = present.sum(axis=0), y @ present
    ratio = np.log((positive + 0.5) / (yes + 1)) - np.log((seen - positive + 0.5) / (no + 1))
    scale = np.concatenate([np.where(seen > 0, ratio, 0), np.ones(extra.shape[1]), [1.0]]).astype(np.float32)
    inputs = np.column_stack([present, extra, np.ones(len(y))]).astype(np.float32) * scale
    weights = np.zeros(len(scale), np.float32)
    weights[-1] = np.log((yes + 1) / (no + 1))
    first = second = np.zeros(len(scale), np.float32)
    for step in range(1, steps + 1 if len(y) else 1):
        error = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30))) - y
        slope = error.astype(np.float32) @ inputs / len(y)
        slope[:-1] += penalty * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.03 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    w = (scale * weights).astype(float)
    return float(w[-1]), w[:size], w[size:-1]


def text_features(text: str) -> np.ndarray:
    """Distinct hashed features of a text."""
    return np.unique(np.array([f for w in set(re.findall(TOKEN, text.lower())) for f in word_features(w)], np.int32))


def train_chain(texts: list[np.ndarray], labels: np.ndarray) -> Chain:
    """A chain for the columns of `labels` (0 or 1 per text), given each text's features. Without texts it scores even odds."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    slots = np.concatenate([np.zeros(0, np.int32), *texts])
    seen = np.bincount(slots, minlength=FEATURE_SLOTS).astype(np.float32)
    worth = np.zeros(FEATURE_SLOTS, np.float32)
    for y in labels.T:
        share = y.mean() if len(y) else 0.0
        spread = np.sqrt(seen * share * (1 - share)) + 1e-9
        more = np.bincount(slots, y[rows], FEATURE_SLOTS).astype(np.float32) - seen * np.float32(share)
        np.maximum(worth, np.abs(more) / spread, out=worth)
    worth[seen < MIN_TEXTS] = 0
    kept = np.argsort(-worth, kind="stable")[:FEATURES_KEPT]
    kept = np.sort(kept[worth[kept] > 0])
    place = np.full(FEATURE_SLOTS, -1)
    place[kept] = np.arange(len(kept))
    used = place[slots] >= 0
    present = np.zeros((len(texts), len(kept)), np.float32)
    present[rows[used], place[slots[used]]] = 1

    chain = Chain({int(f): i for i, f in enumerate(kept)}, [], [], [])
    fold = np.arange(len(texts)) % FOLDS
    unseen = np.zeros((len(texts), 0), np.float32)
    for y in labels.T.astype(np.float32):
        for found, part in zip((chain.biases, chain.weights, chain.earlier), _fit(present, unseen, y)):
            found.append(part)
        score = np.zeros(len(texts), np.float32)
        for k in range(FOLDS):
            bias, weights, earlier = _fit(present[fold != k], unseen[fold != k], y[fold != k])
            score[fold == k] = np.clip(present[fold == k] @ weights + unseen[fold == k] @ earlier + bias, -30, 30)
        unseen = np.column_stack([unseen, score])
    return chain


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, rows: int = TRAINING_ROWS) -> Chain:
    """Train on at most `rows` labelled documents. Labels with a null id or category are left out."""
    whole = labels.select("doc_id", *(F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories))).dropna()
    drawn = whole.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    read = known.select("doc_id", features("text").alias("features"), *(f"y{i}" for i in range(len(categories))))
    sample = read.dropDuplicates(["doc_id"]).toArrow()  # an id may repeat in `docs`
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")
    texts = [found.values.to_numpy(zero_copy_only=False) for found in sample["features"].take(pa.array(order))]
    y = np.column_stack([sample[f"y{i}"].to_numpy()[order] for i in range(len(categories))])
    return train_chain(texts, y)


def score_column(spark: SparkSession, text, chain: Chain, categories: tuple[str, ...] = CATEGORIES):
    """Struct column with the probability of each category; a null text counts as empty."""
    model = spark.sparkContext.broadcast((chain.features, chain.biases, chain.weights, chain.earlier))

    @F.arrow_udf(f"struct<{','.join(f'{c}:double' for c in categories)}>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Chain(*model.value)
        reader = Reader(own.features)
        for texts in batches:
            odds = np.array([own.scores(reader.read(t or "")) for t in texts.to_pylist()]).reshape(-1, len(categories))
            yield pa.StructArray.from_arrays([pa.array(c) for c in (1 / (1 + np.exp(-odds))).T], list(categories))

    return score.asNondeterministic()(text)  # else a filter on the result would score twice


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Per row of `docs`: `doc` (all its columns) and `scores`, a probability per category.

    Texts that are null or empty get the score of a text without known features.
    """
    chain = fit_toxicity(docs, labels, categories)
    return docs.select(F.struct("*").alias("doc"), score_column(spark, docs["text"], chain, categories).alias("scores"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted probabilities of good quality and toxicity, and whether toxicity is more likely than not."""
    scored = score_toxicity(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc.doc_id", F.col("scores.quality").alias("quality_score"), F.col("scores.toxic").alias("toxic_score"),
                         (F.col("scores.toxic") > 0.5).alias("toxic"))
