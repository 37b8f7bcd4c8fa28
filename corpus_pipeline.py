"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps of
``docs``, a table with the columns of ``documents``; the last returns the
encoded documents. ``run`` writes each result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillwise.llm import jobs
from fillwise.llm.decontamination import drop_contaminated
from fillwise.llm.frames import written
from fillwise.llm.piece_dropout import encoded_documents
from fillwise.llm.simhash_dedup import keep_one_of_each_group
from fillwise.llm.substring_dedup import remove_repeated_passages
from fillwise.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(docs, jobs.table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of texts that earlier documents already contain."""
    return remove_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.table(spark, data_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, varied by merge dropout."""
    return encoded_documents(docs, jobs.piece_model())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
