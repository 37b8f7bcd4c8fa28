"""Duplicate flags, latest-record selection and what deduplication discards.

All three are aggregations keyed by the record key rather than windows: the
aggregate combines rows map-side before the shuffle, so a key that holds a
large share of all rows still arrives at its reducer as one partial row per
map task instead of as one enormous sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _others(df: DataFrame, *exclude: str) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def key_counts(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """One row per key value with the number of rows carrying it."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def flag_duplicates(df: DataFrame, key: str, flag: str = "_is_duplicate") -> DataFrame:
    """Every row, with ``flag`` true when its key occurs on more than one row.

    The flag depends only on the count of rows per key, never on row order.
    NULL keys count together.
    """
    counts = key_counts(df, key, "_key_rows")
    joined = df.join(counts, df[key].eqNullSafe(counts[key]), "left").drop(counts[key])
    return joined.select(*df.columns, (F.col("_key_rows") > 1).alias(flag))


def latest_struct(df: DataFrame, key: str, order_by: str) -> Column:
    """The whole row with the greatest ``order_by`` value, as a struct.

    Strings compare code point by code point; NULL ranks below any value.
    Rows tied on ``order_by`` are settled by the remaining columns in
    order, so the same input always yields the same survivor.
    """
    return F.max(F.struct(order_by, *_others(df, key, order_by)))


def keep_latest(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per key: the whole row with the greatest ``order_by`` value."""
    latest = df.groupBy(key).agg(latest_struct(df, key, order_by).alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}") for c in df.columns])


def keep_latest_flagged(
    df: DataFrame, key: str, order_by: str, flag: str = "_is_duplicate"
) -> DataFrame:
    """:func:`keep_latest` plus ``flag``, true when the key was on several rows.

    Counting and selection share one aggregation, so the raw rows are
    shuffled once.
    """
    latest = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_key_rows"),
        latest_struct(df, key, order_by).alias("_row"),
    )
    return latest.select(
        *[F.col(key) if c == key else F.col(f"_row.{c}") for c in df.columns],
        (F.col("_key_rows") > 1).alias(flag),
    )


def discarded_rows(df: DataFrame, survivors: DataFrame, key: str) -> DataFrame:
    """Every row of ``df`` that is not its key's survivor, with the survivor beside it.

    A word-for-word repeat of the survivor is discarded too: identical rows
    are counted per key, and the survivor's own group contributes one row
    fewer. Columns: the discarded row's columns, then the survivor's as a
    ``kept`` struct.
    """
    cols = _others(df, key)
    groups = df.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_copies"))
    kept = survivors.select(key, F.struct(*cols).alias("kept"))
    joined = groups.join(kept, key)
    same = F.struct(*cols).eqNullSafe(F.col("kept"))
    losses = F.when(same, F.col("_copies") - 1).otherwise(F.col("_copies"))
    return (
        joined.where(losses > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), losses)))
        .select(key, *cols, "kept")
    )


def version_history(df: DataFrame, key: str, order_by: str, known_at: str) -> DataFrame:
    """Every version of each key's latest row, with the time span in which it was the latest known.

    ``known_at`` is when a row arrived. Rows that arrive together, and rows
    that an earlier one outranks, start no version of their own. Each key is
    first reduced to one row per arrival time.
    """
    rows = df.drop(known_at)
    others = [c for c in rows.columns if c != key]
    in_time = Window.partitionBy(key).orderBy(known_at)
    versions = (
        df.groupBy(key, known_at)
        .agg(latest_struct(rows, key, order_by).alias("_row"))
        .withColumn("_row", F.max("_row").over(in_time))
        .withColumn("_before", F.lag("_row").over(in_time))
        .where(~F.col("_row").eqNullSafe(F.col("_before")))
    )
    until = F.lead(known_at).over(in_time)
    return versions.select(
        key,
        F.row_number().over(in_time).cast("bigint").alias("version"),
        F.col(known_at).alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
        *(F.col(f"_row.{c}").alias(c) for c in others),
    )
