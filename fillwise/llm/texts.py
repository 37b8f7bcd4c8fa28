"""Whole Arrow batches of texts as byte arrays, word boundaries and word hashes.

A text is handled as its UTF-8 bytes; a null text counts as empty. All
functions work on every byte of a batch at once, in slices of a few megabytes
so that a batch of long texts needs no more memory than one of short texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_ALL = np.arange(256)
#: Bytes that belong to words when white space alone separates them.
NON_SPACE = ~np.isin(_ALL, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes that belong to words when ASCII punctuation separates them as well.
ALPHANUMERIC = (
    ((_ALL >= 0x30) & (_ALL <= 0x39))
    | ((_ALL >= 0x41) & (_ALL <= 0x5A))
    | ((_ALL >= 0x61) & (_ALL <= 0x7A))
    | (_ALL >= 0x80)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]  # words hash alike in either ASCII case
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the n + 1 bounds of the texts in them."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of texts of at most ``most_bytes`` together, or one longer text alone."""
    bounds, begin = text_bytes(texts)[1], 0
    while begin < len(texts):
        end = int(np.searchsorted(bounds, bounds[begin] + most_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield slice(begin, end)
        begin = end


def sliced(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Let a function of Arrow columns, texts first, see them slice by slice."""

    @wraps(function)
    def whole(texts: pa.Array, *more: pa.Array) -> pa.Array:
        parts = [
            function(texts[s.start : s.stop], *(x[s.start : s.stop] for x in more))
            for s in slices(texts)
        ]
        return pa.concat_arrays(parts) if parts else function(texts, *more)

    return whole


class Words(NamedTuple):
    """The words of a slice of texts; those of text i are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def of(self, row: int) -> slice:
        return slice(int(self.first[row]), int(self.first[row + 1]))

    def text(self, word: int) -> bytes:
        return self.data[self.start[word] : self.end[word]].tobytes().lower()


def words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
    """Find and hash the words of ``texts``, maximal runs of ``word_bytes``, in lower case.

    The hash of a word is a polynomial in its bytes modulo 2**64, mixed.
    """
    return _words(*text_bytes(texts), word_bytes, by_character=False)


def _words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, by_character: bool) -> Words:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(bounds), np.int64), np.zeros(0, np.uint64))
    inside = word_bytes[data]
    alone = _lone_characters(data, inside) if by_character else None
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never spans two texts
    if alone is not None:
        edges = np.union1d(edges, alone)
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    if not len(start):
        return Words(data, start, end, first, np.zeros(0, np.uint64))
    length = end - start
    begins = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(begins[-1]) - np.repeat(begins[:-1], length)
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    hashes = np.add.reduceat(_BYTE[data[inside]] * powers[place], begins[:-1])
    return Words(data, start, end, first, mix(hashes))


def _lone_characters(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where characters of three bytes and more begin or end, leaving their punctuation out of ``inside``."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return lead
    second = data[lead + 1]
    # General punctuation (U+2000 to U+207F) and that of Chinese and Japanese (U+3000 to U+303F).
    marks = ((data[lead] == 0xE2) & (second <= 0x81)) | ((data[lead] == 0xE3) & (second == 0x80))
    for k in range(3):
        inside[lead[marks] + k] = False
    edges = np.union1d(lead, lead + np.where(data[lead] >= 0xF0, 4, 3))
    return edges[(edges > 0) & (edges < len(data))]


def character_word_hashes(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts`` with scripts without spaces split into characters.

    Every character of three bytes and more in UTF-8 is a word of its own, so
    that a Chinese or Thai text has as many words as characters. Returns the
    hashes and the n + 1 bounds of the texts in them. A long text is cut
    between words, and needs little more memory than its hashes.
    """
    data, bounds = text_bytes(texts)
    if len(data) <= most_bytes:
        found = _words(data, bounds, ALPHANUMERIC, by_character=True)
        return found.hashes, found.first
    hashes, first = [np.zeros(0, np.uint64)], [0]
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        count = 0
        while begin < end:
            cut = _word_edge(data, begin, end, most_bytes)
            piece = data[begin:cut]
            hashes.append(_words(piece, np.array([0, len(piece)]), ALPHANUMERIC, by_character=True).hashes)
            count += len(hashes[-1])
            begin = cut
        first.append(first[-1] + count)
    return np.concatenate(hashes), np.array(first, np.int64)


def _word_edge(data: np.ndarray, begin: int, end: int, most_bytes: int) -> int:
    """A place after ``begin``, at most ``most_bytes`` on unless one word is longer, where no word goes on."""
    reach = most_bytes
    while begin + reach < end:
        piece = data[begin + 1 : begin + reach]
        edges = np.flatnonzero(~ALPHANUMERIC[piece] | (piece >= 0xE0))
        if len(edges):
            return begin + 1 + int(edges[-1])
        reach *= 2
    return end


def word_hash(word: str) -> int:
    """The hash that :func:`words` gives ``word``."""
    return int(words(pa.array([word]), np.ones(256, bool)).hashes[0])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; runs across texts are for the caller to leave out."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total *= _BASE
        total += hashes[k : len(hashes) - size + 1 + k]
    return mix(total)
