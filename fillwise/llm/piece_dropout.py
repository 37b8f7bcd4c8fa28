"""Varied SentencePiece encodings by seeded merge dropout, and their decoding.

A text is segmented by the merges of a SentencePiece BPE model: an agenda
holds every pair of neighbouring symbols that together are a piece, and the
best is merged until none is left. With dropout each merge whose turn comes is
skipped at the dropout rate, by a hash of the seed, the document and the place
of the word in it, so every occurrence of a word is cut on its own. The same
seed gives the same pieces on every machine and in every retry; another seed
gives another segmentation. Every segmentation decodes to the original text.

Merges never cross a space or a line end, so words are segmented apart. A task
remembers how a word is cut without a skip and with a given merge as its only
skip, which is the same for all occurrences; those with more skips are
segmented each time. All short words of a slice of texts advance together, one
merge each per step; long ones use a heap.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fillwise.llm.texts import mix, slices

DROPOUT = 0.1
SLICE_BYTES = 1 << 20
#: A task forgets its segmentations when it has more than these.
KNOWN_SEGMENTATIONS = 300_000
#: Longer words take the heap.
LONG_WORD = 200

_SPACE = "▁"
_WORD = re.compile(r" *[^ \n]+| +|\n")
_NEVER = np.int64(np.iinfo(np.int64).max)
_MASK = (1 << 64) - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Skips:
    """Which merges of a word are skipped: each at the rate ``dropout``, drawn as gaps between skips."""

    def __init__(self, dropout: float) -> None:
        #: Chances that the next 1, 2, 3... merges all happen, in rising order.
        self.chances = np.cumprod(np.full(min(int(37 / dropout), 1 << 20), 1 - dropout))[::-1].copy()

    def gaps(self, keys: np.ndarray, drawn: np.ndarray | int) -> np.ndarray:
        """How many merges happen before the next skip of the occurrences ``keys``, after ``drawn`` skips."""
        bits = mix(keys + np.asarray(drawn, np.uint64) * _STEP) >> np.uint64(11)
        return len(self.chances) - np.searchsorted(self.chances, (bits + 0.5) / (1 << 53), side="right")


_SLOTS = 1 << 21


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair * 0x9E3779B1 >> 11) & (_SLOTS - 1)


class _Numbers(dict):
    """Numbers its keys in the order of their first lookup, from a count shared with others."""

    def __init__(self, count: Iterator[int]) -> None:
        self.count, self.new = count, []

    def __missing__(self, key):
        number = self[key] = next(self.count)
        self.new.append(key)
        return number


class _Known:
    """Segmentations that all occurrences share: number i has ``pieces[starts[i] : starts[i + 1]]``."""

    def __init__(self) -> None:
        count = itertools.count()
        #: Words without a skip, and (number of the word << 32) + the only merge skipped.
        self.plain, self.skipped = _Numbers(count), _Numbers(count)
        self.words: dict[int, str] = {}
        self.starts = np.zeros(1, np.int64)
        self.pieces = np.zeros(0, np.int32)
        #: How many merges have their turn in each.
        self.turns = np.zeros(0, np.int64)

    def add(self, pieces: np.ndarray, sizes: np.ndarray, turns: np.ndarray) -> None:
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
        self.pieces = np.append(self.pieces, pieces)
        self.turns = np.append(self.turns, turns)


class PieceModel:
    """The vocabulary of a SentencePiece BPE model, ready to merge."""

    def __init__(self, proto: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        size = self.processor.vocab_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        plain = {
            piece: i
            for i, piece in enumerate(pieces)
            if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))
        }
        if any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in plain):
            raise ValueError("the vocabulary has pieces that cross a space or a line end")
        self.first_byte = self.processor.piece_to_id("<0x00>")
        if not self.processor.is_byte(self.first_byte):
            raise ValueError("the vocabulary has no byte pieces, so some texts could not be restored")
        surfaces = [p.replace(_SPACE, " ").encode() if p in plain else b"" for p in pieces]
        surfaces[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        #: The bytes that each piece stands for; none for control and unknown pieces.
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_starts = np.concatenate([[0], np.cumsum([len(x) for x in surfaces])])
        order = sorted(plain.values(), key=lambda i: -self.processor.get_score(i))
        rank = {piece_id: place for place, piece_id in enumerate(order)}
        #: The piece id of each character; characters without a piece have -1 - their code.
        self.symbol = -1 - np.arange(0x110000, dtype=np.int64)
        merges = {}
        for piece, piece_id in plain.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = piece_id
            for cut in range(1, len(piece)):
                left, right = plain.get(piece[:cut]), plain.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * size + right] = (rank[piece_id], piece_id)
        self.symbol[ord(" ")] = self.symbol[ord(_SPACE)]
        self.symbol[ord(_SPACE)] = -1 - ord(_SPACE)  # the text's own sign must not come back as a space
        self.size = size
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[p][0] for p in self.pairs.tolist()], np.int64)
        self.merged = np.array(order, np.int64)
        #: Hash table from pairs to their places in ``pairs``.
        self.table = np.full(_SLOTS, -1, np.int32)
        self.table[_slot(self.pairs)] = np.arange(len(self.pairs))
        self.known: dict[float, _Known] = {}

    def _candidates(self, left: np.ndarray, right: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Rank and place of each merge as one number; _NEVER where there is none."""
        best = np.full(len(left), _NEVER)
        pair = np.where((left >= 0) & (right >= 0), left * self.size + right, 0)
        at = self.table[_slot(pair)]
        unsure = np.flatnonzero((at >= 0) & (self.pairs[at] != pair))
        if len(unsure):  # another pair has the slot
            place = np.minimum(np.searchsorted(self.pairs, pair[unsure]), len(self.pairs) - 1)
            at[unsure] = np.where(self.pairs[place] == pair[unsure], place, -1)
        found = np.flatnonzero(at >= 0)
        best[found] = (self.ranks[at[found]] << 32) + begin[found]
        return best

    def segment(
        self, words: list[str], skip: np.ndarray, after: Callable[[np.ndarray], np.ndarray] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all ``words`` one after the other, and the word of each symbol.

        ``skip`` has the first merge that each word skips, and ``after`` how
        many happen between that skip and the next of the words it is given.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        length = np.array([len(w) for w in words], np.int32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), length)
        begin = np.arange(len(codes), dtype=np.int32) - np.repeat(np.cumsum(length, dtype=np.int32) - length, length)
        symbol, skip = self.symbol[codes], skip.copy()

        def candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            best = self._candidates(symbol[left], symbol[right], begin[left])
            best[word[left] != word[right]] = _NEVER
            return best

        best = np.full(len(symbol), _NEVER)
        every = np.arange(len(symbol) - 1)
        best[:-1] = candidates(every, every + 1)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        turn = -1
        while len(symbol):
            turn += 1
            opens = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(best, opens)
            sizes = np.diff(np.append(opens, len(word)))
            over = lowest == _NEVER
            if 3 * over.sum() >= len(over):  # put finished words aside when there are many
                ended = np.repeat(over, sizes)
                done.append((word[ended], symbol[ended]))
                symbol, word, begin, best = (x[~ended] for x in (symbol, word, begin, best))
                lowest, sizes = lowest[~over], sizes[~over]
            lowest[lowest == _NEVER] = -1
            at = np.flatnonzero(best == np.repeat(lowest, sizes))  # one in each unfinished word
            skips = skip[word[at]] == turn
            if skips.any():
                own = word[at[skips]]
                best[at[skips]] = _NEVER
                skip[own] = turn + 1 + after(own) if after else _NEVER
                at = at[~skips]
            symbol[at] = self.merged[best[at] >> 32]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # places after the merged symbols go
            symbol, word, begin, best = (x[keep] for x in (symbol, word, begin, best))
            for left in (at[at > 0] - 1, at[at < len(symbol) - 1]):
                best[left] = candidates(left, left + 1)
            best[-1:] = _NEVER
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def segment_long(self, word: str, skip: int, after: Callable[[], int] | None) -> list[int]:
        """The symbols of one word, by a heap of candidate merges."""
        symbols = self.symbol[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
        count = len(symbols)
        ends, before = list(range(1, count + 1)), list(range(-1, count - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < count and symbols[left] >= 0 and symbols[right] >= 0:
                found = self.merges.get(symbols[left] * self.size + symbols[right])
                if found:
                    heapq.heappush(agenda, (found[0], left, right, ends[right], found[1]))

        for left in range(count - 1):
            propose(left, left + 1)
        alive = [True] * count
        turn = -1
        while agenda:
            _, left, right, end, piece = heapq.heappop(agenda)
            if not (alive[left] and right < count and alive[right]) or ends[left] != right or ends[right] != end:
                continue  # one of the two has been merged since
            turn += 1
            if turn == skip:
                skip = turn + 1 + after() if after else -1
                continue
            symbols[left], ends[left], alive[right] = piece, end, False
            if end < count:
                before[end] = left
            propose(before[left], left)
            propose(left, end)
        return [s for s, a in zip(symbols, alive) if a]

    def byte_pieces(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        alone = np.flatnonzero(symbols < 0)
        if not len(alone):
            return symbols, owner
        codes = -1 - symbols[alone]
        count = np.ones(len(symbols), np.int64)
        count[alone] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        octets = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        out = np.repeat(symbols, count)
        out[out < 0] = octets.astype(np.int64) + self.first_byte
        return out, np.repeat(owner, count)

    def segment_words(
        self, words: list[str], skip: np.ndarray, keys: np.ndarray | None = None, skips: _Skips | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of all ``words`` one after the other, how many each has, and how many merges each took.

        Each word skips the merge ``skip``, and with ``keys`` all further ones that ``skips`` draws for it.
        """
        drawn = np.ones(len(words), np.int64)

        def after(own: np.ndarray) -> np.ndarray:
            gaps = skips.gaps(keys[own], drawn[own])
            drawn[own] += 1
            return gaps

        length = np.array([len(w) for w in words], np.int64)
        short, long = np.flatnonzero(length <= LONG_WORD), np.flatnonzero(length > LONG_WORD)
        more = None if keys is None else lambda own: after(short[own])
        symbols, owner = self.segment([words[i] for i in short.tolist()], skip[short], more)
        parts, owners = [symbols], [short[owner]]
        for i in long.tolist():
            more = None if keys is None else lambda i=i: int(after(np.array([i]))[0])
            parts.append(np.array(self.segment_long(words[i], int(skip[i]), more), np.int64))
            owners.append(np.full(len(parts[-1]), i))
        symbols, owner = np.concatenate(parts), np.concatenate(owners)
        if len(long):
            order = np.argsort(owner, kind="stable")
            symbols, owner = symbols[order], owner[order]
        merges = length - np.bincount(owner, minlength=len(words))
        symbols, owner = self.byte_pieces(symbols, owner)
        return symbols.astype(np.int32), np.bincount(owner, minlength=len(words)), merges

    def encode(self, texts: list[str], seed: int, dropout: float, ids: list | None = None) -> pa.Array:
        """A list of piece ids for each text; equal texts are cut alike unless they have different ``ids``."""
        known = self.known.get(dropout)
        if known is None or len(known.turns) > KNOWN_SEGMENTATIONS:
            self.known = {dropout: (known := _Known())}
        found: list[int] = []
        counts = [0]
        for text in texts:
            if text:  # the model puts a space before a text
                found += map(known.plain.__getitem__, _WORD.findall(" " + text))
            counts.append(len(found))
        if new := known.plain.new:
            known.words.update((known.plain[w], w) for w in new)
            # Long words with dropout are segmented at each occurrence only.
            plain = [w if not dropout or len(w) <= LONG_WORD else "" for w in new]
            pieces, sizes, merges = self.segment_words(plain, np.full(len(new), -1))
            merges[[p != w for p, w in zip(plain, new)]] = _NEVER
            known.add(pieces, sizes, merges)
            new.clear()
        code = np.array(found, np.int64)
        starts, pieces = known.starts, known.pieces
        if dropout and len(code):
            code, starts, pieces = self._varied(known, code, self._keys(texts, ids, seed, np.diff(counts)), dropout)
        sizes = starts[code + 1] - starts[code]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(ends[-1]) + np.repeat(starts[code] - ends[:-1], sizes)
        return pa.ListArray.from_arrays(pa.array(ends[counts].astype(np.int32)), pa.array(pieces[place]))

    @staticmethod
    def _keys(texts: list[str], ids: list | None, seed: int, counts: np.ndarray) -> np.ndarray:
        """A hash for every word of every text: of the seed, the document, and the word's place in it."""
        digest = xxhash.xxh64_intdigest
        seeds = [seed & _MASK] * len(texts) if ids is None else [digest(str(i), seed & _MASK) for i in ids]
        document = np.array([digest(t, s) for t, s in zip(texts, seeds)], np.uint64)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return mix(np.repeat(document, counts) + place.astype(np.uint64))

    def _varied(
        self, known: _Known, code: np.ndarray, keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the segmentations of all words with their skips, and the starts and pieces these refer to."""
        skips, word = _Skips(dropout), code.copy()
        first = skips.gaps(keys, 0)
        long = known.turns[code] == _NEVER
        once = np.flatnonzero((first < known.turns[code]) & ~long)
        code[once] = list(map(known.skipped.__getitem__, ((code[once] << 32) + first[once]).tolist()))
        if new := known.skipped.new:
            owner, skip = np.divmod(np.array(new, np.int64), 1 << 32)
            pieces, sizes, merges = self.segment_words([known.words[i] for i in owner.tolist()], skip)
            known.add(pieces, sizes, merges + 1)
            new.clear()
        again = first[once] + 1 + skips.gaps(keys[once], 1) < known.turns[code[once]]
        each = np.concatenate([once[again], np.flatnonzero(long)])
        words = [known.words[i] for i in word[each].tolist()]
        pieces, sizes, _ = self.segment_words(words, first[each], keys[each], skips)
        code[each] = len(known.turns) + np.arange(len(each))
        starts = np.append(known.starts, known.starts[-1] + np.cumsum(sizes))
        return code, starts, np.append(known.pieces, pieces)

    def decode(self, pieces: pa.ListArray | list[list[int]]) -> list[str]:
        """The text of each list of piece ids, as the library decodes it."""
        if isinstance(pieces, list):
            pieces = pa.array(pieces, pa.list_(pa.int32()))
        codes, counts = pieces.flatten().to_numpy(), pc.list_value_length(pieces).to_numpy()
        sizes = self.surface_starts[codes + 1] - self.surface_starts[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(ends[-1]) + np.repeat(self.surface_starts[codes] - ends[:-1], sizes)
        data, last = self.surfaces[place].tobytes(), np.concatenate([[0], np.cumsum(counts)])
        special = np.concatenate([[0], np.cumsum(sizes == 0)])[last]
        bounds, found = ends[last].tolist(), []
        for row, (begin, end) in enumerate(zip(bounds, bounds[1:])):
            try:
                if special[row] != special[row + 1]:
                    raise ValueError("control or unknown pieces")
                found.append(data[begin + (data[begin : begin + 1] == b" " and end > begin) : end].decode())
            except ValueError:  # also bytes that are no text
                found.append(self.processor.decode(pieces[row].as_py()))
        return found


@lru_cache(maxsize=2)
def _loaded(proto: bytes) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(proto)


def encode(text: Column, model: bytes, seed: int = 0, dropout: float = DROPOUT) -> Column:
    """Piece ids of ``text``; none for null and empty texts. Dropout 0 is the model's plain encoding.

    Equal texts have equal pieces; :func:`encoded_documents` varies them by document id.
    """

    @arrow_udf("array<int>")
    def pieces(texts: pa.Array) -> pa.Array:
        loaded = _loaded(model)
        parts = [
            loaded.encode([t or "" for t in texts[s].to_pylist()], seed, dropout)
            for s in slices(texts, SLICE_BYTES)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return pieces(text)


def decode(pieces: Column, model: bytes) -> Column:
    """The text that ``pieces`` encode; the empty text for none."""

    @arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        loaded = _loaded(model)
        found: list[str] = []
        for begin in range(0, len(rows), 500):
            found += loaded.decode([r or [] for r in rows[begin : begin + 500].to_pylist()])
        return pa.array(found, pa.string())

    return text(pieces)


def encoded_documents(docs: DataFrame, model: bytes, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """doc_id, pieces, n_pieces, and whether decoding the pieces restores the text, for every document.

    A null text has no pieces and is restored as the empty text. Pieces leave
    the task in small batches, as they take more room than their texts.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = _loaded(model)
        for batch in batches:
            ids, texts = batch.columns
            for part in slices(texts, SLICE_BYTES):
                own = [t or "" for t in texts[part].to_pylist()]
                pieces = loaded.encode(own, seed, dropout, ids[part].to_pylist())
                restored = [a == b for a, b in zip(loaded.decode(pieces), own)]
                yield pa.RecordBatch.from_arrays(
                    [ids[part], pieces, pc.list_value_length(pieces), pa.array(restored)],
                    names=["doc_id", "pieces", "n_pieces", "restored"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, pieces array<int>, n_pieces int, restored boolean"
    )
