"""A Merkle tree over the rows of a dataset, with the proof of every row.

Rows are leaves. Within a part of the dataset (say, a source) they stand in
order, and every ``FAN`` consecutive digests hash to their parent until one is
left, the root of the part. The roots of the parts, in order, hash on to the
root of the dataset. Whoever knows that root can check a single row with the
siblings of its path alone.

``BLOCK`` aligned nodes make a row here, which keeps each level as one string
of hexadecimal digits. A parent hashes a substring of fixed width; the siblings
of a node are the substrings that flank it. The roots of the blocks are the
nodes of the next round, so a task never holds more than a block, however
large a part is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwise.llm.frames import free_names, written

FAN = 16
BLOCK = FAN * FAN
#: Hexadecimal digits of a digest.
DIGITS = 64
SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: of each field its length in UTF-8, ``:`` and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256
    )


def _parents(level: Column) -> Column:
    """The level above: a digest for every ``FAN`` nodes, the last ones possibly fewer."""
    width = FAN * DIGITS
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(
        F.transform(runs, lambda i: F.sha2(F.substr(level, i * width + 1, F.lit(width)), 256)), ""
    )


def _siblings(level: Column, node: Column) -> Column:
    """What stands left and right of a node in its run."""
    place = node % FAN
    begin = (node - place) * DIGITS
    return F.struct(
        F.substr(level, begin + 1, place * DIGITS).alias("left"),
        F.substr(level, begin + (place + 1) * DIGITS + 1, (FAN - 1 - place) * DIGITS).alias("right"),
    )


def _placed(rows: DataFrame) -> DataFrame:
    """Rows of (tree, key, node, item) with their place in the tree, from 0, and the tree's size.

    Rows are sorted in ranges over all tasks, so a large tree needs no task of
    its own; a row's place follows from the counts of the ranges before its own.
    """
    order = ["tree", "key", "node", "copy"]
    lines = written(
        # Where a row was read tells equal rows apart, so that very many of them spread over ranges.
        rows.withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("tree", "node", "item", F.monotonically_increasing_id().alias("line"))
        .withColumn("range", F.shiftright("line", 33)),
        "merkle-order",
    )
    tree = Window.partitionBy("tree")
    ranges = (
        lines.groupBy("tree", "range")
        .agg(F.min("line").alias("first"), F.count("*").alias("n"))
        .select(
            "tree",
            "range",
            (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("total"),
        )
    )
    return lines.join(ranges, ["tree", "range"]).select(
        "tree", "total", (F.col("line") + F.col("shift")).alias("place"), "node", "item"
    )


def _proved(nodes: DataFrame, parts: bool = True) -> DataFrame:
    """(tree, item, subroot, root, siblings) of each (tree, total, place, node, item).

    ``subroot`` is what a node's own tree comes to. Once every tree has come to
    one node, these nodes make the last tree, whose root is that of all.
    """
    largest = nodes.agg(F.max("total")).first()[0] or 0
    nothing = F.array().cast(SIBLINGS)
    if largest <= 1:
        found = nodes.select("tree", "item", F.col("node").alias("subroot"))
        if not parts:
            return found.select("*", F.col("subroot").alias("root"), nothing.alias("siblings"))
        roots = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree").alias("item"))
        return found.join(_proved(_placed(roots), parts=False).select("item.tree", "root", "siblings"), "tree")
    blocks = written(
        nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("members"))
        .withColumn("level", F.array_join("members.node", ""))
        .withColumn("next", F.when(F.col("total") > 1, _parents(F.col("level"))).otherwise(F.col("level")))
        .withColumn("node", F.when(F.col("total") > FAN, _parents(F.col("next"))).otherwise(F.col("next")))
        .select("tree", "total", "block", F.col("members.item").alias("items"), "level", "next", "node"),
        "merkle-blocks",
    )
    above = _proved(
        blocks.select(
            "tree",
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("block").alias("place"),
            "node",
            F.struct("block").alias("item"),
        ),
        parts,
    ).select("tree", "item.block", "subroot", "root", F.col("siblings").alias("above"))
    place = F.col("place")
    return (
        blocks.join(above, ["tree", "block"])
        .select("*", F.posexplode("items").alias("place", "item"))
        .select(
            "tree",
            "item",
            "subroot",
            "root",
            F.concat(
                F.when(F.col("total") > 1, F.array(_siblings(F.col("level"), place))).otherwise(nothing),
                F.when(
                    F.col("total") > FAN, F.array(_siblings(F.col("next"), F.floor(place / FAN).cast("int")))
                ).otherwise(nothing),
                "above",
            ).alias("siblings"),
        )
    )


def with_proofs(rows: DataFrame, part: str, key: str, digest: str) -> DataFrame:
    """``rows`` with the roots of their part and of the dataset, and the siblings on the way there.

    ``part`` and ``key`` name the columns that divide and order the rows,
    ``digest`` that of their digests. Parts are ordered by their bytes, a null
    part first; a null key comes first, and rows with equal keys are ordered by
    digest. Adds ``subroot``, ``root`` and ``siblings``, lengthened where a
    column already has such a name. No rows give no rows.
    """
    # A null part sorts before an empty one and both before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("node"), F.struct(*rows.columns).alias("item")
    )
    subroot, root, siblings = free_names(rows, "subroot", "root", "siblings")
    return _proved(_placed(written(leaves, "merkle-leaves"))).select(
        "item.*", F.col("subroot").alias(subroot), F.col("root").alias(root), F.col("siblings").alias(siblings)
    )


def folded(digest: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and the siblings of its path."""
    return F.aggregate(siblings, digest, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a path in a row, as a short stand-in for the proof."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def tampering_report(docs: DataFrame, one_in: int = 5) -> DataFrame:
    """Check every document against the manifest after changing some of the texts.

    Where ``one_in`` divides the CRC-32 of a document's id, its text is
    lower-cased (A-Z) behind the manifest's back. One row per row of ``docs``
    (doc_id, source, lang, n_chars, text): doc_id, leaf, subroot, root and
    proof_sha256 of the manifest, folded_root that follows from the document as
    it is now, and verified, whether that is still the root. A null id is never
    tampered with.
    """
    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == 0
    rows = docs.select(
        "doc_id",
        "source",
        leaf(F.col("text")).alias("leaf"),
        F.when(tampered, leaf(F.translate("text", capitals, capitals.lower()))).alias("now"),
    )
    return (
        with_proofs(rows, "source", "doc_id", "leaf")
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            proof_digest(F.col("siblings")).alias("proof_sha256"),
            folded(F.coalesce("now", "leaf"), F.col("siblings")).alias("folded_root"),
            "source",
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
