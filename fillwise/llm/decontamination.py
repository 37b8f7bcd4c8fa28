"""Documents that contain items of a benchmark, found by SimHash windows.

Every benchmark item has a SimHash fingerprint of its weighted word shingles.
A document is compared in windows as long as the item: each window has a
fingerprint too, and a multi-index over its blocks of bits finds every item
within ``RADIUS`` bits. The exact weighted similarity of the shingles of item
and window then decides.

A shingle weighs less the more items have it. Only windows that share a
shingle with an item are fingerprinted: any other has similarity 0.

Words are runs of letters and digits; in scripts without spaces every character
is a word. An item of fewer than ``SHINGLE_WORDS`` words is one shingle of all its
words, so a document has it where they stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fillwise.llm.frames import free_names, written
from fillwise.llm.texts import character_word_hashes, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 differ in about 10 of 64 bits, seldom in more than 18.
RADIUS = 18
BLOCKS = 8
#: Benchmark text and items that the program and each task hold at once; a larger benchmark takes several passes.
MOST_BYTES = 8 << 20
MOST_ITEMS = 20_000

_NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.int8) <= RADIUS // BLOCKS
_TABLE = 1 << 20
#: Shingles whose bits are weighed at once, and pairs of window and item that are compared at once.
_BLOCK = 1 << 14
_PAIRS = 1 << 22


class BenchmarkIndex:
    """Fingerprints, block index and shingles of benchmark items.

    ``shingles`` has the hashes of each item's shingles of ``width`` words, at
    least one. Weights are whole numbers, so sums over long windows are exact.
    """

    def __init__(self, ids: list[int], own: list[np.ndarray], width: int = SHINGLE_WORDS) -> None:
        self.ids = ids
        self.width = width
        self.size = np.array([len(s) for s in own], np.int64)
        shingle, item = np.concatenate(own), np.repeat(np.arange(len(ids)), self.size)
        order = np.lexsort((item, shingle))
        shingle, item = shingle[order], item[order]
        first = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (item[1:] != item[:-1])))
        #: Every different shingle of every item, by shingle, and how often the item has it.
        self.shingle, self.item = shingle[first], item[first]
        self.times = np.diff(np.append(first, len(shingle)))
        self.known, having = np.unique(self.shingle, return_counts=True)
        self.weight = np.rint(1000 * np.log1p(len(ids) / having)).astype(np.int64)
        self.other = int(np.rint(1000 * np.log1p(len(ids))))
        self.by_item = np.argsort(self.item, kind="stable")
        self.item_first = np.searchsorted(self.item[self.by_item], np.arange(len(ids) + 1))
        self.total = np.array([self.weights(s).sum() for s in own])
        self.prints = np.array([next(self.window_prints(s, 0, 1, len(s)))[1][0] for s in own], np.uint64)

    @cached_property
    def near(self) -> np.ndarray:
        """For each block and each value of it, the items near that value."""
        octets = self.prints.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        return np.stack([_NEAR[:, octets[:, b]] for b in range(BLOCKS)])

    @cached_property
    def table(self) -> np.ndarray:
        """Whether any known shingle has a given remainder, to pass over most others quickly."""
        table = np.zeros(_TABLE, bool)
        table[self.known % np.uint64(_TABLE)] = True
        return table

    def hits(self, found: np.ndarray) -> np.ndarray:
        """Places of the shingles in ``found`` that items have."""
        maybe = np.flatnonzero(self.table[found % np.uint64(_TABLE)])
        return maybe[np.isin(found[maybe], self.known)]

    def weights(self, found: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        return np.where(self.known[place] == found, self.weight[place], self.other)

    def _votes(self, found: np.ndarray) -> np.ndarray:
        """For each shingle its weight in every bit that its hash has, and minus its weight in the others."""
        bits = np.unpackbits(found.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return (2 * bits.astype(np.int64) - 1) * self.weights(found)[:, None]

    def window_prints(
        self, found: np.ndarray, begin: int, end: int, size: int, block: int = _BLOCK
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Fingerprints of the windows of ``size`` shingles that start from ``begin`` to before ``end``.

        They come in blocks, each with its first start. A window's votes are
        those of the one before, less the shingle it leaves, plus the one it takes in.
        """
        votes = np.zeros(64, np.int64)
        for at in range(begin, begin + size, block):
            votes += self._votes(found[at : min(at + block, begin + size)]).sum(axis=0)
        for at in range(begin, end, block):
            until = min(at + block, end)
            last = min(until, len(found) - size)
            change = self._votes(found[at + size : last + size]) - self._votes(found[at:last])
            every = np.concatenate([votes[None], votes + np.cumsum(change, axis=0)])
            votes = every[-1]
            yield at, np.packbits(every[: until - at] > 0, axis=1, bitorder="little").view("<u8")[:, 0]

    def within(self, prints: np.ndarray, items: np.ndarray) -> np.ndarray:
        """(distance, window, item) of all ``items`` within the radius of ``prints``, one row each.

        If two fingerprints differ in at most RADIUS bits, some of their
        BLOCKS blocks differ in at most RADIUS // BLOCKS.
        """
        octets = prints.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        meets = np.zeros((len(prints), len(items)), bool)
        for block in range(BLOCKS):
            meets |= self.near[block][octets[:, block]][:, items]
        window, item = np.nonzero(meets)
        apart = np.bitwise_count(prints[window] ^ self.prints[items[item]])
        near = apart <= RADIUS
        return np.stack([apart[near].astype(np.int64), window[near], items[item[near]]], axis=1)

    def similarities(self, found: np.ndarray, starts: np.ndarray, size: int, item: int) -> np.ndarray:
        """Weighted Jaccard similarity, repeats counted, of an item and the windows at ascending ``starts``.

        If the item has a shingle n times, a window shares the first n of its
        own. So one at place p counts for the windows that start after the
        n-th before it, and all of these sums come from two sorted lists.
        """
        own = self.by_item[self.item_first[item] : self.item_first[item + 1]]
        part = found[starts[0] : starts[-1] + size]
        which = np.minimum(np.searchsorted(self.shingle[own], part), len(own) - 1)
        places = np.flatnonzero(self.shingle[own][which] == part)
        which = which[places]
        order = np.argsort(which, kind="stable")
        rank = np.arange(len(order)) - self.times[own][which[order]]
        same = (rank >= 0) & (which[order][np.maximum(rank, 0)] == which[order])
        earlier = np.where(same, places[order][np.maximum(rank, 0)], -1)
        opens = np.maximum(earlier + 1, places[order] - size + 1)
        weight = self.weights(part)
        by_open = np.argsort(opens, kind="stable")
        opened = np.append(0, np.cumsum(weight[places[order][by_open]]))
        closed = np.append(0, np.cumsum(weight[places]))
        at = starts - starts[0]
        both = opened[np.searchsorted(opens[by_open], at, side="right")] - closed[np.searchsorted(places, at)]
        sums = np.append(0, np.cumsum(weight))
        return both / (sums[at + size] - sums[at] + self.total[item] - both)

    def leaks(self, found: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """(item_id, first word, words, distance, similarity) of the items in one document.

        ``found`` has the document's shingles, ``hits`` the places of those
        that items have. Each item is reported with its nearest window that
        is similar enough, the first of several.
        """
        here = np.unique(found[hits])
        bounds = zip(np.searchsorted(self.shingle, here), np.searchsorted(self.shingle, here, side="right"))
        touched = np.unique(np.concatenate([self.item[a:b] for a, b in bounds]))
        best: dict[int, tuple[int, int, int, float]] = {}
        for size in np.unique(self.size[touched]).tolist():  # items of one size share their windows
            items = touched[self.size[touched] == size]
            size = min(size, len(found))
            first, last = np.maximum(hits - size + 1, 0), np.minimum(hits, len(found) - size)
            gaps = np.flatnonzero(first[1:] > last[:-1] + 1)
            ranges = zip(first[np.append(0, gaps + 1)].tolist(), last[np.append(gaps, len(hits) - 1)].tolist())
            block = max(min(_BLOCK, _PAIRS // len(items)), 1)
            for begin, end in ranges:
                for at, prints in self.window_prints(found, begin, end + 1, size, block):
                    self._keep_best(best, found, at, size, self.within(prints, items))
        return sorted((self.ids[item], start, words, apart, alike) for item, (apart, start, words, alike) in best.items())

    def _keep_best(self, best: dict, found: np.ndarray, at: int, size: int, near: np.ndarray) -> None:
        """Let ``best`` have each item's nearest similar window, given the rows of :meth:`within` for one block."""
        near = near[np.argsort(near[:, 2], kind="stable")]
        for rows in np.split(near, np.flatnonzero(np.diff(near[:, 2])) + 1) if len(near) else []:
            item = int(rows[0, 2])
            alike = self.similarities(found, at + rows[:, 1], size, item)
            enough = np.flatnonzero(alike >= SIMILARITY)
            if len(enough):
                row = enough[np.argmin(rows[enough, 0])]
                new = (int(rows[row, 0]), int(at + rows[row, 1]), size + self.width - 1, float(alike[row]))
                best[item] = min(best.get(item, new), new)


def benchmark_parts(
    benchmark: DataFrame, most_bytes: int = MOST_BYTES, most_items: int = MOST_ITEMS
) -> Iterator[list[BenchmarkIndex]]:
    """All items of ``benchmark`` (item_id, text) in parts of bounded size.

    A part has one index for each length of shingles. An item that is larger
    than ``most_bytes`` is a part of its own. Items without any word, id or text are
    left out, as no document can contain them.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    part: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    size = count = 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        hashes, _ = character_word_hashes(pa.array([row.text]))
        if not len(hashes):
            continue
        if part and (size + len(row.text) > most_bytes or count == most_items):
            yield [BenchmarkIndex(*own, width) for width, own in part.items()]
            part, size, count = {}, 0, 0
        width = min(SHINGLE_WORDS, len(hashes))
        ids, own = part.setdefault(width, ([], []))
        ids.append(row.item_id)
        own.append(shingles(hashes, width))
        size += len(row.text)
        count += 1
    if part:
        yield [BenchmarkIndex(*own, width) for width, own in part.items()]


_LEAKS = "array<struct<item_id: long, first_word: long, words: long, distance: int, similarity: double>>"
_LEAK_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("first_word", pa.int64()),
            ("words", pa.int64()),
            ("distance", pa.int32()),
            ("similarity", pa.float64()),
        ]
    )
)


def _leak_column(part: list[BenchmarkIndex]):
    """A function of texts to the items of ``part`` found in each, an empty array where there is none."""

    @arrow_udf(_LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        out: list[list] = []
        for rows in slices(texts):
            hashes, first = character_word_hashes(texts[rows])
            found: list[list] = [[] for _ in range(rows.stop - rows.start)]
            for index in part:
                every = shingles(hashes, index.width)
                hits = index.hits(every)
                owner = np.searchsorted(first, hits, side="right") - 1
                whole = hits + index.width <= first[owner + 1]  # not into the next text
                hits, owner = hits[whole], owner[whole]
                for row in np.unique(owner).tolist():
                    begin, end = int(first[row]), int(first[row + 1]) - index.width + 1
                    found[row] += index.leaks(every[begin:end], hits[owner == row] - begin)
            out += found
        return pa.array([[dict(zip(_LEAK_TYPE.value_type.names, x)) for x in row] for row in out], _LEAK_TYPE)

    return leaks


def _with_last(parts: Iterator[list[BenchmarkIndex]]) -> Iterator[tuple[list[BenchmarkIndex], bool]]:
    """Each part and whether it is the last."""
    part = next(parts, None)
    while part is not None:
        following = next(parts, None)
        yield part, following is None
        part = following


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns doc_id, item_id, first_word, words, distance and similarity. A
    benchmark of more than ``most_bytes`` takes one pass over ``docs`` for each part of it.
    """
    (leaks,) = free_names(["doc_id", "text"], "leaks")
    docs = docs.select("doc_id", "text")
    passes = []
    for part, last in _with_last(benchmark_parts(benchmark, most_bytes)):
        rows = docs.withColumn(leaks, _leak_column(part)("text")).select("doc_id", F.inline(leaks))
        passes.append(rows if last else written(rows, "leaks"))
    if not passes:
        return docs.select("doc_id", F.inline(F.array().cast(_LEAKS)))
    return reduce(DataFrame.unionByName, passes)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, columns unchanged."""
    (leaks,) = free_names(docs, "leaks")
    for part, last in _with_last(benchmark_parts(benchmark, most_bytes)):
        docs = docs.withColumn(leaks, _leak_column(part)("text")).where(F.size(leaks) == 0).drop(leaks)
        docs = docs if last else written(docs, "uncontaminated")
    return docs
