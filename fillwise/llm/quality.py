"""Text quality learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning: documents labelled good are the positives, and
the rest of the collection, good and bad alike, is the unlabelled class. The
classifier minimises the non-negative unbiased risk

    prior * R(positives, +) + max(0, R(unlabelled, -) - prior * R(positives, -))

in which the positives' share of the unlabelled risk is taken out again and
can never turn the rest negative. ``prior``, the share of good documents, is
estimated from the same two samples. No document labelled bad is used.

The features describe the shape of a text in any language: how often letters,
digits, spaces, punctuation and symbols follow each other, and how often a
word repeats the one before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from fillwise.llm.frames import fold, training_labels
from fillwise.llm.logistic import sigmoid
from fillwise.llm.texts import NON_SPACE, slices, text_bytes, words

FOLDS = 3
HELD_OUT = 1
#: At most this many positives, and as many unlabelled documents, fit the classifier.
SAMPLE_ROWS = 20_000
STEPS = 600

_KINDS = 8
_KIND = np.full(256, 7, np.int64)  # symbols
for _kind, _bytes in enumerate(
    [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"()-?"]
):
    _KIND[list(_bytes)] = _kind
_KIND[0x80:] = 6


def text_features(texts: pa.Array) -> np.ndarray:
    """A row for each text: the shares of its pairs of byte kinds, and of words that repeat the last."""
    rows = []
    for part in slices(texts):
        data, bounds = text_bytes(texts[part])
        count = len(bounds) - 1
        kinds = _KIND[data]
        owner = np.repeat(np.arange(count), np.diff(bounds))
        pairs = owner[1:] * _KINDS**2 + kinds[:-1] * _KINDS + kinds[1:]
        inside = owner[1:] == owner[:-1]
        shares = np.bincount(pairs[inside], minlength=count * _KINDS**2).reshape(count, -1).astype(float)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
        found = words(texts[part], NON_SPACE)
        again = np.concatenate([[0], np.cumsum(found.hashes[1:] == found.hashes[:-1])]) if len(found.hashes) else [0]
        again = np.append(again, again[-1])
        repeated = again[found.first[1:]] - again[found.first[:-1]]
        rows.append(np.c_[np.sqrt(shares), repeated / np.maximum(np.diff(found.first), 1)])
    return np.concatenate(rows) if rows else np.zeros((0, _KINDS**2 + 1))


@arrow_udf(ArrayType(FloatType()))
def features(texts: pa.Array) -> pa.Array:
    return pa.array(list(text_features(texts).astype(np.float32)), pa.list_(pa.float32()))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled, from scores of both.

    Above any threshold the unlabelled hold at least that share of what the
    positives hold; the smallest ratio over thresholds that keep enough
    positives bounds it from above.
    """
    thresholds = np.quantile(positive, np.linspace(0.01, 0.7, 70))
    ratios = [(unlabelled >= t).mean() / (positive >= t).mean() for t in thresholds]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> np.ndarray:
    """Weights, the intercept last, that minimise the non-negative risk under the logistic loss."""
    both = np.concatenate([positive, unlabelled])
    mean, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = (np.c_[(x - mean) / spread, np.ones(len(x))] for x in (positive, unlabelled))
    weights = np.zeros(p.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ weights), sigmoid(u @ weights)
        as_negative = -np.log1p(-np.minimum(at_u, 1 - 1e-12)).mean() + prior * np.log1p(
            -np.minimum(at_p, 1 - 1e-12)
        ).mean()
        down = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        if as_negative >= 0:
            slope = prior * (p.T @ (at_p - 1)) / len(p) + down
        else:  # the positives are overfitted; step back until the rest is a risk again
            slope = -down
        slope += 1e-3 * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    slopes = weights[:-1] / spread
    return np.append(slopes, weights[-1] - slopes @ mean)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that ``text`` is good; null and empty texts have one too."""
        weights = self.weights

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(text_features(texts) @ weights[:-1] + weights[-1]))

        return probability(text)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents labelled good outside the held-out fold, and from unlabelled ones.

    Both samples are the documents with the smallest hashed ids. Without a
    positive every text scores 0.5.
    """
    known = training_labels(labels, "quality", FOLDS, HELD_OUT)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    trusted = known.where("label = 1").orderBy(*order).limit(SAMPLE_ROWS).select("doc_id", F.lit(1).alias("trusted"))
    web = (
        docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
        .select("doc_id")
        .orderBy(*order)
        .limit(SAMPLE_ROWS)
        .select("doc_id", F.lit(0).alias("trusted"))
    )
    rows = (
        docs.select("doc_id", features("text").alias("features"))
        .join(trusted.union(web).distinct().hint("merge"), "doc_id")
        .select("trusted", "features")
        .limit(4 * SAMPLE_ROWS)  # ids that several documents share
        .toArrow()
    )
    from_trusted = rows["trusted"].to_numpy() == 1
    if not from_trusted.any() or from_trusted.all():
        return QualityModel(np.zeros(_KINDS**2 + 2), 0.5)
    x = np.array(rows["features"].to_pylist(), float)
    positive, unlabelled = x[from_trusted], x[~from_trusted]
    # A first classifier that tells the samples apart ranks texts for the estimate.
    ranking = fit_unlabelled(positive, unlabelled, 0.5, STEPS // 2)
    prior = estimate_prior(positive @ ranking[:-1], unlabelled @ ranking[:-1])
    return QualityModel(fit_unlabelled(positive, unlabelled, prior), prior)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for quality: doc_id, held_out, score, predicted.

    One row per row of ``docs``, repeated and null ids included. ``held_out``
    marks ids whose labels were not used.
    """
    model = fit_quality(docs, labels)
    return docs.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
