"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models over short runs of characters, one of toxic and one of ordinary
documents, give each text two log-likelihoods. Their difference per
character, over the whole text and over its most toxic short passage, is the
evidence; a logistic curve fitted on labelled documents that neither model
has counted turns it into a probability.

Both models back off to the same distribution, in which a character counts
once for each different run before it (Kneser-Ney continuation counts of both
classes). An expression rare in both classes so has nearly the same
likelihood in both and hardly moves the score.

Text is reduced to 32 symbols: white space, the letters in either case,
digits, punctuation, and the bytes of other scripts folded onto them. The
models hold one number for each run of four symbols, so their size is fixed
at 32**4 cells however large the collection whose runs they count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fillwise.llm.frames import fold, training_labels
from fillwise.llm.logistic import fit_logistic, sigmoid
from fillwise.llm.texts import slices, text_bytes

FOLDS = 5
HELD_OUT = 0
#: The fold whose labels fit the logistic curve; the others feed the counts.
CALIBRATION = 1
#: At most this many labelled documents fit the three numbers of the curve.
CALIBRATION_ROWS = 50_000

SYMBOLS = 32
ORDER = 4
CELLS = SYMBOLS**ORDER
DISCOUNT = 0.75
#: Length, in runs, of the passages of which the most toxic one counts.
PASSAGE = 24

_SYMBOL = np.full(256, 31, np.int32)
_SYMBOL[[0x20, 0x09, 0x0A, 0x0D]] = 0
_SYMBOL[0x30:0x3A] = 29
_SYMBOL[0x41:0x5B] = _SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = np.arange(64) % 26 + 1
_SYMBOL[0xC0:] = 30


def symbol_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the run that ends at each byte, and the n + 1 bounds of the texts.

    White space stands before each text, so a text has a run for every byte.
    """
    data, bounds = text_bytes(texts)
    symbols = _SYMBOL[data]
    runs = symbols.copy()
    for back in range(1, ORDER):
        before = np.zeros_like(symbols)
        before[back:] = symbols[:-back]
        for k in range(back):  # the first bytes of a text have fewer symbols before them
            opening = bounds[:-1] + k
            before[opening[opening < bounds[1:]]] = 0
        runs += before * SYMBOLS**back
    return runs, bounds


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the runs of (text, label) rows to one row for each run that occurs."""
    counts = np.zeros((2, CELLS), np.int64)
    for batch in batches:
        texts, labels = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
        for part in slices(texts):
            runs, bounds = symbol_runs(texts[part])
            of_toxic = np.repeat(labels[part] == 1, np.diff(bounds))
            for label in (0, 1):
                counts[label] += np.bincount(runs[of_toxic == label], minlength=CELLS)
    cells = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(cells), pa.array(counts[0][cells]), pa.array(counts[1][cells])],
        names=["run", "ordinary", "toxic"],
    )


def log_ratios(counts: np.ndarray, discount: float = DISCOUNT) -> np.ndarray:
    """log P(symbol | run, toxic) - log P(symbol | run, ordinary) for each cell.

    ``counts`` has a row of cells for ordinary and one for toxic documents.
    """
    followed = (counts.sum(axis=0).reshape(SYMBOLS, -1) > 0).sum(axis=0).reshape(-1, SYMBOLS)
    shared = followed + 0.1
    shared = np.tile(shared / shared.sum(axis=1, keepdims=True), (SYMBOLS, 1))
    logs = []
    for of_class in counts.reshape(2, -1, SYMBOLS):
        total = of_class.sum(axis=1, keepdims=True)
        kinds = (of_class > 0).sum(axis=1, keepdims=True)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        logs.append(np.log(np.maximum(of_class - discount, 0) / np.maximum(total, 1) + rest * shared))
    return (logs[1] - logs[0]).reshape(-1).astype(np.float32)


def evidence(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """For each text the log-likelihood ratio per run: of the whole, and of its most toxic passage."""
    found = np.zeros((len(texts), 2))
    for part in slices(texts):
        runs, bounds = symbol_runs(texts[part])
        values = ratios[runs].astype(np.float64)
        for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:]), part.start):
            if end > begin:
                total = np.concatenate([[0.0], np.cumsum(values[begin:end])])
                size = min(PASSAGE, end - begin)
                found[row] = total[-1] / (end - begin), (total[size:] - total[:-size]).max() / PASSAGE
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios by run, and the curve from evidence to probability."""

    ratios: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that ``text`` is toxic; null and empty texts have one too."""
        ratios, weights = self.ratios, self.weights

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(evidence(texts, ratios) @ weights[:-1] + weights[-1]))

        return probability(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the ``toxic`` labels of ``docs`` outside the held-out fold.

    Runs are counted over every labelled document of the counting folds.
    Where one class has no labelled document, every text scores near 0.
    """
    # Labels grow with the collection, so they are never shipped whole to every task.
    known = training_labels(labels, "toxic", FOLDS, HELD_OUT).hint("merge")
    texts = docs.select("doc_id", "text")
    counting = texts.join(known.where(F.col("fold") != CALIBRATION), "doc_id").select("text", "label")
    rows = (
        counting.mapInArrow(count_runs, "run long, ordinary long, toxic long")
        .groupBy("run")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toArrow()  # at most one row for each cell
    )
    counts = np.zeros((2, CELLS))
    counts[0, rows["run"].to_numpy()] = rows["ordinary"].to_numpy()
    counts[1, rows["run"].to_numpy()] = rows["toxic"].to_numpy()
    never = np.array([0.0, 0.0, -10.0])
    if not counts.any(axis=1).all():
        return ToxicityModel(np.zeros(CELLS, np.float32), never)
    ratios = log_ratios(counts)

    @arrow_udf("array<double>")
    def measured(part: pa.Array) -> pa.Array:
        return pa.array(list(evidence(part, ratios)), pa.list_(pa.float64()))

    sample = (
        known.where(F.col("fold") == CALIBRATION)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(CALIBRATION_ROWS)
        .hint("merge")
    )
    rows = (
        texts.join(sample, "doc_id")
        .select("label", measured("text").alias("evidence"))
        .limit(2 * CALIBRATION_ROWS)  # ids that several documents share
        .toArrow()
    )
    labels_seen = rows["label"].to_numpy()
    if len(np.unique(labels_seen)) < 2:
        # Without a second class to calibrate on, a passage must favour the
        # toxic model by more than one nat per run.
        return ToxicityModel(ratios, np.array([0.0, 10.0, -10.0]))
    return ToxicityModel(ratios, fit_logistic(np.array(rows["evidence"].to_pylist()), labels_seen))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for toxicity: doc_id, held_out, score, predicted.

    One row per row of ``docs``, repeated and null ids included. ``held_out``
    marks ids whose labels were not used.
    """
    model = fit_toxicity(docs, labels)
    return docs.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, columns unchanged."""
    model = fit_toxicity(docs, labels)
    return docs.where(model.score(F.col("text")) < 0.5)
