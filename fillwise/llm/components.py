"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, columns ``a`` and ``b``; root is the smallest node.

    Each pass relinks the neighbours of a node to the smallest of them, first
    those above the node, then those below it (large-star and small-star
    steps). Components stay as they are and end up as stars around their
    smallest node, after a number of passes that grows with the logarithm of
    their length. Links never leave the executors; each pass is written, so a
    lost executor repeats at most one pass.
    """
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct(),
        "links",
    )
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(smallest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(smallest, "a")
            .where("b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest)
            .distinct()
        )
        links = written(small, "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Row count and hash sum of the links, equal for equal sets of links."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())
