"""Removal of passages that earlier documents, or the text before them, already contain.

Each text is cut into chunks where a gear rolling hash of the last 12 bytes
says so, hence at the same places of a passage wherever it stands; an
insertion moves no cut further on than its own neighbourhood. Cuts fall on
word ends, in scripts without spaces on characters, and in other long stretches
without a cut, such as minified code, anywhere between characters. A chunk whose
128-bit digest occurs in a document of smaller id, or earlier in the same text,
is a repeat. Runs of repeats that together reach ``MIN_BYTES`` are cut out of
the text; shorter ones are common phrases and stay.

One copy of every chunk therefore stays, the first in the document of smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fillwise.llm.frames import free_names
from fillwise.llm.texts import mix

#: One word end in so many is a cut.
WORDS_PER_CHUNK = 2
#: In scripts without spaces, one character end in so many is a cut.
CHARACTERS_PER_CHUNK = 6
#: Stretches longer than this without a cut are cut at the ends of any characters, one in ``ANY_PER_CHUNK``.
LONG_STRETCH = 128
ANY_PER_CHUNK = 16
#: Cuts closer than this to the cut condition before them do not count.
MIN_CHUNK = 8
#: A chunk without a cut condition ends here; only texts that repeat a few signs over and over have such.
MAX_CHUNK = 256
#: Shortest run of repeated chunks that is removed.
MIN_BYTES = 64

#: The low bits of a gear hash depend on as many last bytes; few, so that cuts agree soon after a passage begins.
_CUT_BITS = 12

_GEAR = (mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 32-bit gear hash ``h = (h << 1) + gear[byte]`` after each byte.

    A byte leaves the hash after 32 shifts. Hashes over 1, 2, 4... bytes are
    added up in pairs, which gives all of them at once.
    """
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        if width < len(hashes):
            hashes[width:] += hashes[:-width] << np.uint32(width)
    return hashes


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end, in bytes; the last end is the text's."""
    if not len(data):
        return np.zeros(0, np.int64)
    low = gear_hashes(data) & np.uint32((1 << _CUT_BITS) - 1)
    hit = _SPACE[data] & (low < (1 << _CUT_BITS) // WORDS_PER_CHUNK)
    inner = data & 0xC0 == 0x80  # all bytes of a character but its first
    closes = np.append(~inner[1:], True)
    wide = closes[2:] & inner[2:] & inner[1:-1]  # characters of three bytes and more
    hit[2:] |= wide & (low[2:] < (1 << _CUT_BITS) // CHARACTERS_PER_CHUNK)
    hits = np.flatnonzero(hit) + 1
    bounds = np.concatenate([[0], hits, [len(data)]])
    stretch = np.diff(bounds)
    if stretch.max() > LONG_STRETCH:
        long = np.repeat(stretch > LONG_STRETCH, stretch)
        hits = np.flatnonzero(hit | (long & closes & (low < (1 << _CUT_BITS) // ANY_PER_CHUNK))) + 1
    ends = hits[np.diff(hits, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    ends = np.append(ends[ends < len(data)], len(data))
    begins = np.append(0, ends[:-1])
    if (ends - begins).max() <= MAX_CHUNK:
        return ends
    more = []
    for begin, end in zip(begins[ends - begins > MAX_CHUNK], ends[ends - begins > MAX_CHUNK]):
        for cut in range(begin + MAX_CHUNK, end, MAX_CHUNK):
            while data[cut] & 0xC0 == 0x80:  # not inside a character
                cut -= 1
            more.append(cut)
    return np.union1d(ends, more)


def chunk_digests(text: bytes, ends: np.ndarray) -> list[bytes]:
    """A 16-byte digest for each chunk."""
    digest, begin, found = xxhash.xxh3_128_digest, 0, []
    for end in ends.tolist():
        found.append(digest(text[begin:end]))
        begin = end
    return found


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (document, text) to one row for each different chunk of each document."""
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1))
        owners, counts, digests, size = [], [], [], 0
        for owner, value in rows:
            text = (value.as_py() or "").encode()
            own = set(chunk_digests(text, chunk_ends(np.frombuffer(text, np.uint8))))
            owners.append(owner)
            counts.append(len(own))
            digests.append(b"".join(own))
            size += len(own)
            if size > 200_000:
                yield _as_rows(owners, counts, digests)
                owners, counts, digests, size = [], [], [], 0
        if size:
            yield _as_rows(owners, counts, digests)


def _as_rows(owners: list[int], counts: list[int], digests: list[bytes]) -> pa.RecordBatch:
    halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
    document = np.repeat(np.array(owners, np.int64), counts)
    columns = [pa.array(x) for x in (np.ascontiguousarray(halves[:, 0]), np.ascontiguousarray(halves[:, 1]), document)]
    return pa.RecordBatch.from_arrays(columns, names=["high", "low", "document"])


def split_repeats(text: str | None, seen: set[bytes]) -> tuple[str | None, int, int, int]:
    """``text`` without runs of repeated chunks; its chunks, the repeated ones, the bytes removed.

    ``seen`` has the digests of the chunks that earlier documents contain.
    """
    data = (text or "").encode()
    ends = chunk_ends(np.frombuffer(data, np.uint8))
    kept: list[bytes] = []
    own: set[bytes] = set()
    begin = run_begin = repeats = removed = 0
    for end, digest in zip(ends.tolist(), chunk_digests(data, ends)):
        if digest in seen or digest in own:
            repeats += 1
        else:
            own.add(digest)
            if begin - run_begin >= MIN_BYTES:
                removed += begin - run_begin
            else:
                kept.append(data[run_begin:begin])
            kept.append(data[begin:end])
            run_begin = end
        begin = end
    if begin - run_begin >= MIN_BYTES:
        removed += begin - run_begin
    else:
        kept.append(data[run_begin:])
    return (b"".join(kept).decode() if removed else text), len(ends), repeats, removed


_RESULT = StructType(
    [
        StructField("text", StringType()),
        StructField("chunks", LongType()),
        StructField("repeated_chunks", LongType()),
        StructField("removed_bytes", LongType()),
    ]
)


@arrow_udf(_RESULT)
def _without_repeats(texts: pa.Array, seen: pa.Array) -> pa.Array:
    def digests(value: pa.Scalar) -> set[bytes]:
        data = value.as_py() or b""
        return {data[i : i + 16] for i in range(0, len(data), 16)}

    rows = [split_repeats(text.as_py(), digests(known)) for text, known in zip(texts, seen)]
    columns = list(zip(*rows)) if rows else [[], [], [], []]
    return pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
        names=_RESULT.names,
    )


def _document() -> Column:
    """What orders documents: the id, or a number above usual ids made from the text where it is null."""
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), by_text)


def with_repeats_removed(docs: DataFrame, result: str) -> DataFrame:
    """``docs`` with a struct ``result``: text, chunks, repeated_chunks, removed_bytes.

    Rows that share an id count as one document and do not make each other
    repeats; nor do rows without id that share a text. A null text stays null.
    """
    # Dealt out by digest once: what the first documents are found in is what the repeats are taken from.
    # Without nulls, so that neither use filters the rows before and both read the same shuffle.
    chunks = (
        docs.select(_document().alias("document"), "text")
        .mapInArrow(_digest_rows, "high long not null, low long not null, document long not null")
        .repartition("high", "low")
    )
    first = (
        chunks.groupBy("high", "low")
        .agg(F.min("document").alias("first"), F.max("document").alias("last"))
        .where("first < last")
        .drop("last")
    )
    digest = F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("high", "low")))
    document, seen = free_names(docs, "document", "seen")
    repeats = (
        chunks.join(first, ["high", "low"])
        .where("document > first")
        .groupBy(F.col("document").alias(document))
        .agg(F.array_join(F.collect_list(digest), "").alias(seen))
    )
    return (
        docs.withColumn(document, _document())
        .join(repeats, document, "left")
        .withColumn(result, _without_repeats("text", F.unhex(seen)))
        .drop(document, seen)
    )


def substring_dedup(docs: DataFrame) -> DataFrame:
    """doc_id, text without its repeats, chunks, repeated_chunks and removed_bytes of every document."""
    return with_repeats_removed(docs.select("doc_id", "text"), "result").select("doc_id", "result.*")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, all other columns unchanged."""
    (result,) = free_names(docs, "result")
    return with_repeats_removed(docs, result).withColumn("text", F.col(f"{result}.text")).select(*docs.columns)
