"""What text filters remove together, and what each removes on its own.

Five filters judge every document: too few words (A), too few different words
(B), too many capitals (C), symbols of markup and code (D), and a text that a
document of smaller id has already (E). A document is reduced to the set of
filters it fails. Counts of these sets add up, so one pass over the documents
tells what every order of the filters would remove at every step.

Filter E needs texts to meet. A counting Bloom filter spares most of them the
way: each text counts in two cells, picked by its hash, tasks merge their
counts, and a text with a cell of its own is the only one of its kind. Only the
rest are grouped by their whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

from fillwise.llm.frames import written
from fillwise.llm.stores import load_array, save_array
from fillwise.llm.texts import mix
from fillwise.sources.tables import scratch_dir

FILTERS = "ABCDE"
LEAST_WORDS = 50
#: Percent of the words that must differ, and of the characters that may be capitals.
LEAST_DIFFERENT = 65
MOST_CAPITALS = 5

#: Cells of the Bloom filter for each document.
CELLS_PER_TEXT = 16
#: Cells that are merged and stored together.
SEGMENT = 1 << 22
#: Cells that a task counts before it passes them on.
BUFFERED_CELLS = 1 << 22

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CAPITALS = bytes(range(0x41, 0x5B))
_SYMBOLS = re.compile(rb"[#$%&*|]")


def word_counts(text: bytes, piece: int = 1 << 20) -> tuple[int, int]:
    """Words and different words of a text, split at ASCII white space, a piece at a time."""
    total, different, begin = 0, set(), 0
    while begin < len(text):
        space = _SPACE.search(text, begin + piece)
        end = space.start() if space else len(text)
        words = text[begin:end].split()
        total += len(words)
        different.update(words)
        begin = end
    return total, len(different)


def failed_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as bits; null counts as empty."""
    data = (text or "").encode()
    words, different = word_counts(data)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        (words < LEAST_WORDS)
        | (100 * different < LEAST_DIFFERENT * words) << 1
        | (100 * capitals > MOST_CAPITALS * len(text or "")) << 2
        | (_SYMBOLS.search(data) is not None) << 3
    )


@arrow_udf(IntegerType())
def _failed(texts: pa.Array) -> pa.Array:
    return pa.array([failed_filters(text.as_py()) for text in texts], pa.int32())


def cells(hashes: np.ndarray, size: int) -> np.ndarray:
    """The two cells of each text in a filter of ``size`` cells, a power of two."""
    first = mix(hashes.astype(np.uint64))
    return np.stack([first, mix(first)]) & np.uint64(size - 1)


def count_cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Hashes to the cells they fall in, counted up to two, in a row for each segment."""

    def merged() -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(np.concatenate(buffer), return_counts=True)
        bounds = np.flatnonzero(np.diff(found // SEGMENT)) + 1
        for own, times in zip(np.split(found, bounds), np.split(np.minimum(counts, 2), bounds)):
            row = [int(own[0] // SEGMENT)], [(own % SEGMENT).astype(np.uint32).tobytes()], [times.astype(np.uint8).tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0], pa.int64()), pa.array(row[1], pa.binary()), pa.array(row[2], pa.binary())],
                names=["segment", "cells", "times"],
            )

    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(cells(batch.column(0).to_numpy(), size).ravel())
        if sum(map(len, buffer)) > BUFFERED_CELLS:
            yield from merged()
            buffer = []
    if buffer:
        yield from merged()


class DuplicateSketch:
    """A merged counting Bloom filter in shared storage: a bit for each cell that several texts fall in.

    It has ``CELLS_PER_TEXT`` cells for each text, so it takes two bytes a text
    at any size of the collection, and lets through about one in seventy of the
    texts that are the only ones of their kind.
    """

    def __init__(self, docs: DataFrame) -> None:
        size = 1 << max(16, (CELLS_PER_TEXT * docs.count() - 1).bit_length())
        folder = scratch_dir(docs.sparkSession, "duplicate-sketch")

        def save(parts: pa.Table) -> pa.Table:
            times = np.zeros(min(size, SEGMENT), np.uint32)
            for own, counts in zip(parts["cells"].to_pylist(), parts["times"].to_pylist()):
                times[np.frombuffer(own, np.uint32)] += np.frombuffer(counts, np.uint8)
            save_array(f"{folder}/{parts['segment'][0].as_py()}", np.packbits(times > 1, bitorder="little"))
            return pa.table({"crowded": pa.array([int((times > 1).sum())], pa.int64())})

        (
            docs.select(self.text_hash().alias("hash"))
            .mapInArrow(lambda batches: count_cells(batches, size), "segment long, cells binary, times binary")
            .groupBy("segment")
            .applyInArrow(save, "crowded long")
            .agg(F.sum("crowded"))
            .collect()
        )
        self.folder, self.size = folder, size

    @staticmethod
    def text_hash() -> Column:
        return F.xxhash64(F.coalesce("text", F.lit("")))

    def may_repeat(self) -> Column:
        """False for a text that no other row of the collection has."""
        folder, size = self.folder, self.size

        @arrow_udf("boolean")
        def crowded(hashes: pa.Array) -> pa.Array:
            own = cells(hashes.to_numpy(zero_copy_only=False), size).ravel()
            found = np.zeros(len(own), bool)
            order = np.argsort(own)
            numbers, begins = np.unique(own[order] // SEGMENT, return_index=True)
            for number, rows in zip(numbers, np.split(order, begins[1:])):
                cell = own[rows] % SEGMENT
                bits = load_array(f"{folder}/{number}", "uint8")[cell // 8]
                found[rows] = bits >> (cell % 8).astype(np.uint8) & 1
            return pa.array(found.reshape(2, -1).all(axis=0))

        return crowded(self.text_hash())


def first_ids(docs: DataFrame) -> DataFrame:
    """(digest, first): SHA-256 of each text that several rows have, and their smallest doc_id.

    A null text is an empty one. Null ids are never the smallest, unless all are null.
    """
    possible = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id").where(
        DuplicateSketch(docs).may_repeat()
    )
    return (
        possible.groupBy("text")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.sha2("text", 256).alias("digest"), "first")
    )


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of every row: its source and the filters it fails, as bits.

    The part of a null source is the empty string. A document without an id never
    fails filter E, nor do the rows that share the smallest id of a text.
    """
    marks = written(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            _failed("text").alias("own"),
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        ),
        "filter-marks",
    )
    # Written, so that the join knows its size and can split a text with very many copies.
    repeats = written(first_ids(docs), "first-ids")
    again = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return marks.join(repeats, "digest", "left").select(
        "doc_id", "part", (F.col("own") + again * 16).alias("failed")
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what each filter removes at each step of each order of the filters, by source.

    One row for every part, filter_order (all 120) and step (1 to 5), with the
    documents kept after the step, removed by it, redundant (failing its filter
    but removed earlier) and failing no other filter (unique_fails), those
    removed that are labelled good or toxic, and ``shapley``, what the filter
    removes in all orders together. An id labelled several times counts with its
    largest label. No documents give no rows.
    """
    known = written(labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic")), "labels")
    counts = (
        failures(docs)
        .join(known, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("good") == 1).alias("good"),
            F.count_if(F.col("toxic") == 1).alias("toxic"),
        )
        .groupBy("part")
        .agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))  # 32 at most
    )
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    bits = F.map_from_arrays(F.array(*map(F.lit, FILTERS)), F.array(*(F.lit(1 << i) for i in range(len(FILTERS)))))
    steps = (
        counts.select("part", "sets", F.explode(orders).alias("filter_order"))
        .select("*", F.posexplode(F.split("filter_order", "")).alias("place", "letter"))
        .withColumn("bit", bits[F.col("letter")])
        .withColumn(
            "earlier",
            F.aggregate(
                F.split(F.substr("filter_order", F.lit(1), F.col("place")), ""),
                F.lit(0),
                lambda total, letter: total + F.coalesce(bits[letter], F.lit(0)),
            ),
        )
    )
    fails = lambda s: s["failed"].bitwiseAND(F.col("bit")) != 0
    passed = lambda s: s["failed"].bitwiseAND(F.col("earlier")) == 0
    removed = lambda s: fails(s) & passed(s)

    def total(condition, value=lambda s: s["n"]) -> Column:
        return F.aggregate(
            F.filter("sets", condition), F.lit(0).cast("long"), lambda so_far, s: so_far + value(s).cast("long")
        )

    # A document is removed by each filter it fails in an equal share of all orders.
    share = lambda s: s["n"] * F.lit(120) / F.bit_count(s["failed"])
    return steps.select(
        "part",
        "filter_order",
        (F.col("place") + 1).alias("step"),
        total(lambda s: passed(s) & ~fails(s)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda s: fails(s) & ~passed(s)).alias("redundant"),
        total(lambda s: s["failed"] == F.col("bit")).alias("unique_fails"),
        total(removed, lambda s: s["good"]).alias("good_lost"),
        total(removed, lambda s: s["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
