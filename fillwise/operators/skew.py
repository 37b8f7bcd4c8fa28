"""Joins in which a few keys may hold a large part of all rows.

The rows of one join key meet in one task. A first pass counts the rows of each
key; only keys with more than a set share of them are spread: their rows are
numbered into parts, and the matching rows of the other side are copied once for
each part. All other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is spread when it has more than one in so many of all rows, so at most this many keys are.
SHARES = 1000
#: Rows that one task joins without trouble; keys with fewer are never spread.
TASK_ROWS = 100_000


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """(key, key_rows) for every key that is not null."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("key_rows"))


def frequent_keys(counts: DataFrame, key: str) -> DataFrame:
    """Keys to spread and into how many parts, from :func:`rows_per_key`; at most ``SHARES`` rows."""
    total = counts.agg(F.sum("key_rows")).scalar()
    part_rows = F.greatest(total / SHARES, F.lit(float(TASK_ROWS)))
    return counts.select(key, F.ceil(F.col("key_rows") / part_rows).cast("int").alias("_parts")).where("_parts > 1")


def spread_join(
    left: DataFrame, right: DataFrame, key: str, row_id: str | Column, how: str = "inner", counts: DataFrame | None = None
) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, frequent keys of ``left`` spread over several tasks.

    ``how`` is inner or left. ``row_id`` tells rows of ``left`` with the same
    key apart. ``counts`` is :func:`rows_per_key` of ``left`` where the caller
    has it already.
    """
    # At most SHARES rows, whatever the input, so every task can hold them.
    frequent = F.broadcast(frequent_keys(rows_per_key(left, key) if counts is None else counts, key))
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(row_id), F.col("_parts"))).cast("int")
    numbered = left.join(frequent, key, "left").withColumn("_part", part).drop("_parts")
    parts = F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1)
    copied = right.join(frequent, key, "left").withColumn("_part", F.explode(parts)).drop("_parts")
    return numbered.join(copied, [key, "_part"], how).drop("_part")
