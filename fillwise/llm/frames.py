"""Small helpers for DataFrames shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.sources.tables import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What follows then neither repeats the work nor depends on the executors
    that did it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame | Iterable[str], *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in (df.columns if isinstance(df, DataFrame) else df)}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds`` (a null id is fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def training_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """(doc_id, label, fold) of the usable rows outside the held-out fold.

    An id labelled several times counts once, with its largest label; rows
    without an id or a 0/1 label are left out.
    """
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .where(fold(F.col("doc_id"), folds) != held_out)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", fold(F.col("doc_id"), folds))
    )
