"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

The classifier is logistic over words and word beginnings.  Its loss is the non-negative risk estimate for
positive and unlabelled data: unlabelled texts count as negative, less the share of toxic ones that the class
prior says is among them, and that difference may not fall below zero.  Scores so estimate the probability
that a text is toxic.

Training takes at most MAX_TOXIC examples and MAX_UNLABELLED other texts, chosen by a hash of their id, and
MAX_FEATURES features.  All texts are scored whole.  Without any toxic example all scores are 0.  Null texts
count as empty; equal texts have equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from kpiloom.llm.words import plain_words
from kpiloom.session import checkpoint

MAX_TOXIC = 6_000
MAX_UNLABELLED = 12_000
MAX_FEATURES = 20_000
MIN_TOXIC = 3  # toxic examples that a feature has to occur in
MIN_LIFT = 2.0  # how much more frequent, or rarer, a feature is in toxic examples than elsewhere
BEGINNINGS = range(4, 10)  # lengths in bytes
MAX_WORDS = 300_000  # words that a worker keeps the features of
STEPS = 300
RATE = 0.05
DECAY = 1e-2


def word_features(word: bytes) -> list[int]:
    """Signed 64-bit hashes of a word and its beginnings."""
    parts = [word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) > n)]
    return [xxhash.xxh3_64_intdigest(part) - (1 << 63) for part in parts]


@F.arrow_udf(ArrayType(LongType()))
def features(texts: pa.Array) -> pa.Array:
    found = ({x for word in {*plain_words(text.as_py())} for x in word_features(word)} for text in texts)
    return pa.array([[*x] for x in found], pa.list_(pa.int64()))


@dataclass(frozen=True)
class Model:
    """Weights by feature, and the score's intercept."""

    weights: dict[int, float]
    intercept: float


def train(docs: DataFrame, toxic: DataFrame, prior: float) -> Model:
    """Fit a model on ``docs`` (doc_id, text), of which ``toxic`` (doc_id) are confirmed; ``prior`` is their share."""
    order = F.xxhash64("doc_id")
    examples = toxic.select("doc_id").distinct().orderBy(order).limit(MAX_TOXIC)
    others = docs.select("doc_id").orderBy(order).limit(MAX_UNLABELLED)
    chosen = examples.withColumn("toxic", F.lit(1)).union(others.withColumn("toxic", F.lit(0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most both limits
    sample = checkpoint(texts.select("toxic", "text"))
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2 or not 0 < prior < 1:
        return Model({}, -np.inf)

    share = F.col("in_toxic") / sizes[1]
    elsewhere = (F.col("in_others") + 1) / (sizes[0] + 1)
    lift = F.abs(F.log(share / elsewhere))
    kept = (
        sample.select("toxic", F.explode_outer(features("text")).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_others"))
        .where(F.col("feature").isNotNull() & (F.col("in_toxic") >= MIN_TOXIC) & (lift >= np.log(MIN_LIFT)))
        .orderBy((share * lift).desc(), "feature")
        .limit(MAX_FEATURES)
        .select("feature")
    )
    model = Model({row.feature: 0.0 for row in kept.collect()}, float(np.log(prior / (1 - prior))))
    return fit(sample.select("toxic", known_features(sample, model).alias("features")).toPandas(), model, prior)


def known_features(docs: DataFrame, model: Model) -> Column:
    """The model's features that occur in ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # MAX_FEATURES weights at most

    @F.arrow_udf("array<long>")
    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = _Words(shared.value)
        for texts in batches:
            yield pa.array([of.text(text.as_py()) for text in texts], pa.list_(pa.int64()))

    return known("text")


def fit(rows: pd.DataFrame, start: Model, prior: float) -> Model:
    """Minimise the non-negative risk over sampled rows (toxic, features) by Adam steps."""
    chosen = [*start.weights]
    place = {feature: i for i, feature in enumerate(chosen)}
    toxic = rows.toxic.to_numpy() == 1
    owner = np.repeat(np.arange(len(rows)), rows.features.map(len))
    column = np.fromiter((place[x] for found in rows.features for x in found), np.int64, len(owner))
    scale = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
    weights = np.array([*start.weights.values(), start.intercept])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = weights[-1] + np.bincount(owner, weights[column], len(rows))
        probability = 1 / (1 + np.exp(-score))
        as_negative = np.logaddexp(0, score) * scale
        negative_risk = as_negative[~toxic].sum() - prior * as_negative[toxic].sum()
        # Slopes of the loss by score: toxic examples as positive, then what stands for negative text.
        positive = np.where(toxic, prior * (probability - 1), 0) * scale
        negative = np.where(toxic, -prior, 1) * probability * scale
        slope = positive + negative if negative_risk >= 0 else -negative
        gradient = np.append(np.bincount(column, slope[owner], len(chosen)), slope.sum())
        gradient[:-1] += DECAY * prior * weights[:-1]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return Model(dict(zip(chosen, weights[:-1].tolist())), float(weights[-1]))


class _Words(dict):
    """The model's features of each word."""

    def __init__(self, model: Model) -> None:
        self.weights = model.weights

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = self[word] = tuple(x for x in word_features(word) if x in self.weights)
        return found


    def text(self, text: str | None) -> list[int]:
        return sorted({x for word in {*plain_words(text)} for x in self[word]})


def score(docs: DataFrame, model: Model) -> Column:
    """The probability that ``text`` is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, of = shared.value, _Words(shared.value)
        for texts in batches:
            sums = [sum(map(model.weights.__getitem__, of.text(text.as_py())), model.intercept) for text in texts]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -700, 700))), pa.float64())

    return scored("text")
