"""A Kneser-Ney language model counted by Spark and looked up in memory-mapped arrays.

The model has pairs of words: the probability of a word after another is its
discounted share there, and what the discounts free goes to words by how many
different words they follow (interpolated modified Kneser-Ney, with three
discounts for each order). Texts are lower-cased (A-Z) and split at white space;
every text closes with an end mark, which also stands before the next one.

Counting takes two passes, one for words and one for pairs. Pairs meet by their
first word, so that it is sent once for many pairs; a frequent first word is
split over as many tasks as its count calls for. The counts go to sorted arrays
of hashes in shared storage. A worker maps these files and looks up the
different pairs of many texts at once, in order. Nothing of the model passes
through the driver but seven sums, and its size grows with the text it learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fillwise.llm.frames import fold, written
from fillwise.llm.stores import look_up, save_table
from fillwise.llm.texts import NON_SPACE, mix, slices, text_bytes, words
from fillwise.sources.tables import scratch_dir

FOLDS = 5
HELD_OUT = 1

#: What closes a text and stands before it.
END = np.uint64(1)
#: Words of a part of the word tables, and occurrences in a part of the pair table.
PART_WORDS = 1 << 20
PART_PAIRS = 1 << 21
#: Tokens that a task counts or scores together, at least. It holds about 150 bytes for each.
RUN_TOKENS = 1 << 20
#: Longer texts are cut at white space; a longer word goes by its digest.
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Words and end marks, what stands before each, and the row of its text."""

    words: np.ndarray
    before: np.ndarray
    rows: np.ndarray


def _pieces(texts: pa.Array) -> Iterator[tuple[pa.Array, int, bool]]:
    """Short texts together, long ones in pieces: (texts, first row, whether the last text ends here)."""
    for part in slices(texts, PIECE_BYTES):
        data = text_bytes(texts[part])[0]
        if len(data) <= PIECE_BYTES:
            yield texts[part], part.start, True
            continue
        text, begin = data.tobytes(), 0
        while begin < len(text):
            space = _SPACE.search(text, begin + PIECE_BYTES)
            end = space.start() if space else len(text)
            piece = text[begin:end]
            last = max(piece.rfind(bytes([b])) for b in np.flatnonzero(~NON_SPACE)) + 1
            if len(piece) - last > PIECE_BYTES:
                piece = piece[:last] + xxhash.xxh3_128_hexdigest(piece[last:].lower()).encode()
            yield pa.array([piece.decode()], pa.string()), part.start, end == len(text)
            begin = end


def tokens(texts: pa.Array) -> Iterator[Tokens]:
    """The tokens of all texts, in runs of about a million."""
    runs: list[Tokens] = []
    size = 0
    before = END
    for part, row, ends in _pieces(texts):
        found = words(part, NON_SPACE)
        closes = found.first[1:] if ends else found.first[1:-1]
        own = np.insert(found.hashes, closes, END)
        lengths = np.diff(found.first) + 1
        lengths[-1] -= not ends
        runs.append(Tokens(own, np.append(before, own[:-1]), np.repeat(np.arange(row, row + len(part)), lengths)))
        before = own[-1] if len(own) else before
        size += len(own)
        if size > RUN_TOKENS:
            run, runs, size = Tokens(*map(np.concatenate, zip(*runs))), [], 0
            yield run
            del run
    if runs:
        yield Tokens(*map(np.concatenate, zip(*runs)))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in tokens(batch.column(0))):
        found, times = np.unique(run.words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["word", "times"])


def pair_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * _PRIME + after)


def discounts(seen: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and of 3 or more, given how many counts are 1, 2, 3 and 4."""
    if min(seen) == 0:  # too little text to tell
        return np.array([0, 0.5, 1, 1.5])
    share = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([0, *(np.clip(k - (k + 1) * share * seen[k] / seen[k - 1], 0.05 * k, k) for k in (1, 2, 3))])


@dataclass(frozen=True)
class WordTable:
    """Numbers for each word in shared storage, in ``2**bits`` parts by the leading bits of its hash."""

    folder: str
    bits: int

    @classmethod
    def save(cls, rows: DataFrame, name: str) -> WordTable:
        """Store the columns of ``rows`` by their column ``word``."""
        bits = max(0, (rows.count() // PART_WORDS).bit_length())
        folder = scratch_dir(rows.sparkSession, name)
        columns = [c for c in rows.columns if c != "word"]

        def save(part: pa.Table) -> pa.Table:
            keys = part["word"].to_numpy().view(np.uint64)
            save_table(folder, part["part"][0].as_py(), keys, **{c: part[c].to_numpy() for c in columns})
            return pa.table({"words": [len(part)]})

        number = F.shiftrightunsigned("word", 64 - bits) if bits else F.lit(0).cast("long")
        rows.withColumn("part", number).groupBy("part").applyInArrow(save, "words long").agg(F.sum("words")).collect()
        return cls(folder, bits)

    def find(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        parts = keys >> np.uint64(64 - self.bits) if self.bits else np.zeros(len(keys), np.int64)
        return look_up(self.folder, parts, keys, *columns)


@dataclass(frozen=True)
class PairTable:
    """How often each pair occurs, in parts by the first word; one of a frequent word has several."""

    folder: str
    parts: int

    def part(self, pairs: np.ndarray, before: np.ndarray, times_before: np.ndarray) -> np.ndarray:
        """The part of each pair, given its first word and how often this one occurs."""
        ways = 1 + (4 * times_before / PART_PAIRS).astype(np.uint64)
        return (mix(before + pairs % ways) % np.uint64(self.parts)).astype(np.int64)


_PAIRS = "part long, before binary, runs binary, after binary, times binary"
_FOLLOWED = ["once", "twice", "thrice", "fourfold", "oftener"]


def count_pairs(batches: Iterator[pa.RecordBatch], counts: WordTable, table: PairTable) -> Iterator[pa.RecordBatch]:
    """Texts to their different pairs, in a row for each part: first words, how many pairs each has, second words."""
    for run in (run for batch in batches for run in tokens(batch.column(0))):
        pairs, at, times = np.unique(pair_hashes(run.before, run.words), return_index=True, return_counts=True)
        before, after = run.before[at], run.words[at]
        first, where = np.unique(before, return_inverse=True)
        parts = table.part(pairs, before, counts.find(first, "times")[0][where])
        order = np.lexsort((before, parts))
        columns = [x[order] for x in (parts, before, after, times.astype(np.uint32))]
        for parts, before, after, times in zip(*(np.split(c, np.flatnonzero(np.diff(columns[0])) + 1) for c in columns)):
            begins = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
            sizes = np.diff(np.append(begins, len(before))).astype(np.uint32)
            packed = [[x.tobytes()] for x in (before[begins], sizes, after, times)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(parts[0])], pa.int64()), *(pa.array(x, pa.binary()) for x in packed)],
                names=["part", "before", "runs", "after", "times"],
            )


def merge_pairs(rows: pa.Table, folder: str) -> pa.Table:
    """Store the pairs of a part; return what they say of each word.

    ``follows`` is the number of words that a word follows; the others count the
    words that follow it once, twice, three times, four times and more often.
    """

    def joined(name: str, dtype: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(value, dtype) for value in rows[name].to_pylist()])

    before = np.repeat(joined("before", np.uint64), joined("runs", np.uint32))
    after = joined("after", np.uint64)
    pairs, at, where = np.unique(pair_hashes(before, after), return_index=True, return_inverse=True)
    times = np.bincount(where, weights=joined("times", np.uint32))
    save_table(folder, rows["part"][0].as_py(), pairs, times=times)
    found, where = np.unique(np.concatenate([before[at], after[at]]), return_inverse=True)
    first, second = where[: len(at)], where[len(at) :]
    columns = {"word": found.view(np.int64), "follows": np.bincount(second, minlength=len(found))}
    kind = np.minimum(times, 5) - 1
    for k, name in enumerate(_FOLLOWED):
        columns[name] = np.bincount(first[kind == k], minlength=len(found))
    return pa.table(columns)


@dataclass(frozen=True)
class LanguageModel:
    """Where the counts are, and the sums and discounts that turn them into probabilities."""

    counts: WordTable
    contexts: WordTable
    pairs: PairTable
    tokens: int
    distinct: int
    different_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Share of the word distribution that is left to all words alike, unknown ones included.
    spare: float

    def log_probabilities(self, run: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """For each token its count in training, and its log10 probability after the token before it."""
        found, where = np.unique(np.append(run.words, run.before), return_inverse=True)
        (times,) = self.counts.find(found, "times")
        follows, *followed = self.contexts.find(found, "follows", "once", "twice", "oftener")
        off = self.word_discounts[np.minimum(follows, 3).astype(int)]
        alone = (follows - off) / max(self.different_pairs, 1) + self.spare / (self.distinct + 1)
        free = self.pair_discounts[1:] @ np.array(followed)
        second, first = where[: len(run.words)], where[len(run.words) :]
        pairs, at, where = np.unique(pair_hashes(run.before, run.words), return_index=True, return_inverse=True)
        first, second_of_pair = first[at], second[at]
        (together,) = look_up(
            self.pairs.folder, self.pairs.part(pairs, found[first], times[first]), pairs, "times"
        )
        together -= self.pair_discounts[np.minimum(together, 3).astype(int)]
        total = times[first]
        after = np.where(
            total > 0, (together + free[first] * alone[second_of_pair]) / np.maximum(total, 1), alone[second_of_pair]
        )
        return times[second], np.log10(after)[where]

    def score(self, text: Column) -> Column:
        """Of a text its tokens, those known from training, and two log10 probabilities.

        ``score`` is the model's, ``base_score`` that of a smoothed word count.
        ``10 ** (-score / n_tokens)`` is the perplexity. A null text is an empty one.
        """
        model = self

        @arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
        def scored(texts: pa.Array) -> pa.Array:
            sums = np.zeros((4, len(texts)))
            for run in tokens(texts):
                times, chances = model.log_probabilities(run)
                base = np.log10((times + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                for total, values in zip(sums, (np.ones(len(times)), times > 0, base, chances)):
                    total += np.bincount(run.rows, weights=values, minlength=len(texts))
            return pa.StructArray.from_arrays(
                [pa.array(sums[0].astype(int)), pa.array(sums[1].astype(int)), pa.array(sums[2]), pa.array(sums[3])],
                names=["n_tokens", "n_known", "base_score", "score"],
            )

        return scored(text)


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Count the words and pairs of all ``texts``, a DataFrame whose first column is text."""
    spark = texts.sparkSession
    column = texts.select(texts.columns[0])
    by_word = written(
        column.mapInArrow(count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")),
        "word-counts",
    )
    counts = WordTable.save(by_word, "word-table")
    total, distinct = by_word.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    pairs = PairTable(scratch_dir(spark, "pair-table"), 1 + total // PART_PAIRS)
    sums = ["follows", *_FOLLOWED]
    contexts = written(
        column.mapInArrow(lambda batches: count_pairs(batches, counts, pairs), _PAIRS)
        .groupBy("part")
        .applyInArrow(lambda rows: merge_pairs(rows, pairs.folder), "word long, " + ", ".join(f"{c} long" for c in sums))
        .groupBy("word")
        .agg(*(F.sum(c).alias(c) for c in sums)),
        "pair-sums",
    )
    seen = contexts.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in sums),
        *(F.count_if(F.col("follows") == k) for k in (1, 2, 3, 4)),
        F.count_if(F.col("follows") > 0),
    ).first()
    different, by_count, follows, following = seen[0], seen[1:5], seen[6:10], seen[10]
    off = discounts(follows)
    freed = off[1] * follows[0] + off[2] * follows[1] + off[3] * (following - follows[0] - follows[1])
    oftener = F.col("thrice") + F.col("fourfold") + F.col("oftener")
    return LanguageModel(
        counts,
        WordTable.save(contexts.select("word", "follows", "once", "twice", oftener.alias("oftener")), "context-table"),
        pairs,
        total,
        distinct,
        different,
        discounts(by_count),
        off,
        freed / different if different else 1.0,
    )


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Score every whole text by a model of those outside the held-out fold.

    One row per row of ``docs``: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score. Rows without an id are learned from.
    """
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = fit_language_model(docs.where(~held_out).select("text"))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("found")).select(
        "doc_id",
        "held_out",
        "found.n_tokens",
        "found.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "found.base_score",
        "found.score",
    )
