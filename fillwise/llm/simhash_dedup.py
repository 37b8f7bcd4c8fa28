"""Near-duplicate documents by SimHash fingerprints within a few bits.

A fingerprint bit is set when more than half of a document's word shingles
have it set in their hash. Documents link when their fingerprints differ in
at most ``RADIUS`` bits, and linked documents form groups.

Search works on distinct fingerprints. Two fingerprints within the radius
agree in at least ``BLOCKS - RADIUS`` of ``BLOCKS`` blocks of bits, so those
that share some choice of blocks meet in one bucket. Inside a bucket a pivot
table, the Hamming distances of each fingerprint to fixed reference
fingerprints, rules pairs out: by the triangle inequality two fingerprints
within the radius differ by no more than it in every column. The pairs left
are verified bit by bit.

A bucket never yields all its pairs. It yields links that connect what the
pairs would connect, at most one for each fingerprint. A crowded bucket is
cut into parts of bounded size, and every two parts meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from fillwise.llm.components import connected_components
from fillwise.llm.frames import free_names, written
from fillwise.llm.texts import mix

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
BLOCKS = 5
#: Reference fingerprints of the pivot table.
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
#: Largest part of a bucket; two parts at most meet in a task's memory.
PART_ROWS = 2048


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text; 0 when it has no word.

    Words are separated by ASCII white space and compared without ASCII case.
    A text of fewer than ``size`` words is one shingle. Repeated shingles
    count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < size:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(part, SEED) for part in parts], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        octets = hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """:func:`fingerprint` of each text, its 64 bits read as a signed number."""
    found = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
    return pa.array(found.view(np.int64))


def linked_rows(bucket: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Row pairs that connect each bucket's fingerprints as all pairs within ``radius`` would.

    ``bucket`` numbers the rows' buckets in ascending order. Rows are compared
    with those 1, 2, 3... places further on, all at once, until no bucket is
    that long.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(prints))
    links: list[tuple[int, int]] = []
    rows = np.arange(len(prints))
    for apart in range(1, len(prints)):
        rows = rows[rows + apart < len(prints)]
        rows = rows[bucket[rows] == bucket[rows + apart]]
        if not len(rows):
            break
        open_ = rows[root[rows] != root[rows + apart]]
        near = open_[(np.abs(table[open_] - table[open_ + apart]) <= radius).all(axis=1)]
        near = near[np.bitwise_count(prints[near] ^ prints[near + apart]) <= radius]
        for row in near.tolist():
            a, b = row, row + apart
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((row, row + apart))
        if len(near):
            while (root != root[root]).any():
                root = root[root]
    return links


def _links_in_buckets(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of (fingerprint, bucket columns...), sorted by bucket, to links."""
        kept: pa.Table | None = None

        def found(table: pa.Table) -> pa.RecordBatch:
            prints = table.column(0).to_numpy().astype(np.int64).view(np.uint64)
            new = np.zeros(len(prints), bool)
            for column in table.columns[1:]:
                values = column.to_numpy()
                new[1:] |= values[1:] != values[:-1]
            pairs = np.array(linked_rows(np.cumsum(new), prints, radius), np.int64).reshape(-1, 2)
            signed = prints.view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(signed[pairs[:, 0]]), pa.array(signed[pairs[:, 1]])], names=["a", "b"]
            )

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if kept is not None:
                table = pa.concat_tables([kept, table]).combine_chunks()
            if not len(table):
                continue
            same = np.ones(len(table), bool)
            for column in table.columns[1:]:
                values = column.to_numpy()
                same &= values == values[-1]
            whole = int(len(table) - np.argmin(same[::-1])) if not same.all() else 0
            kept = table.slice(whole)  # its bucket may go on in the next batch
            if whole:
                yield found(table.slice(0, whole))
        if kept is not None and len(kept):
            yield found(kept)

    return link


def near_links(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints of column ``print`` within ``radius`` bits."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    chosen = [sum(c) for c in combinations(masks, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    keys = F.array(
        *(
            F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(signed)
        )
    )
    keyed = prints.select("print", F.inline(keys))
    crowded = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    members = (
        keyed.join(crowded, ["choice", "bits"])
        .select("print", "choice", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(
            "print", "choice", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
        )
    )
    bucket = ["choice", "bits", "low", "high"]
    return (
        members.repartition(*bucket)
        .sortWithinPartitions(*bucket, "print")
        .mapInArrow(_links_in_buckets(radius), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked: doc_id, text_hash, print, component_id.

    One row per row of ``docs``. ``component_id`` is the smallest id reachable
    over links, null when no document of the group has an id. Documents
    without a word share fingerprint 0 and link like any other. ``text_hash``
    tells apart documents that share an id.
    """
    prints = written(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints("text").alias("print")),
        "fingerprints",
    )
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(nodes, radius))
    groups = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    first = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(first, "root").select("print", "root", "component_id")
    return prints.join(named, "print").select("doc_id", "text_hash", "print", "root", "component_id")


def simhash_components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document."""
    return near_duplicate_groups(docs, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group, columns unchanged.

    Documents without an id are kept only where their group has none with
    one. Of rows that share id and text one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    keep = (
        near_duplicate_groups(docs, radius)
        .groupBy("root")
        .agg(F.min(order).alias("kept"))
        .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    )
    text_hash, place = free_names(docs, "text_hash", "place")
    rows = docs.withColumn(text_hash, F.xxhash64("text"))
    kept = rows.join(
        keep, rows["doc_id"].eqNullSafe(keep["kept_id"]) & (rows[text_hash] == keep["kept_hash"]), "left_semi"
    )
    same = Window.partitionBy("doc_id", text_hash).orderBy(F.xxhash64(*docs.columns))
    return (
        kept.withColumn(place, F.row_number().over(same)).where(F.col(place) == 1).select(*docs.columns)
    )
