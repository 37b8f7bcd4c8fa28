"""The text operators over the tables of a data folder.

Each job is a function of (spark, data_dir) over whole tables: ``documents``
(doc_id, text and more), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), one Parquet table each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fillwise.llm import (
    decontamination,
    filter_audit,
    kneser_ney,
    license_scan,
    merkle,
    order_minhash,
    piece_dropout,
    quality,
    simhash_dedup,
    substring_dedup,
    toxicity,
    url_filter,
    warc,
)
from fillwise.sources.tables import scratch_dir

#: File name of the SentencePiece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"

#: (host, beginning of the path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def piece_model() -> bytes:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def substring_dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents contain."""
    return substring_dedup.substring_dedup(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files in a new shared folder, and return what the files say of each."""
    path = scratch_dir(spark, "warc")
    warc.write_archive(table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return decontamination.benchmark_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.simhash_components(table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited version of it."""
    return order_minhash.edited_fingerprints(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids with merge dropout, checked by decoding them."""
    return piece_dropout.encoded_documents(table(spark, data_dir, "documents"), piece_model())


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against the dataset's Merkle root after some texts were changed."""
    return merkle.tampering_report(table(spark, data_dir, "documents"))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, by source and step."""
    return filter_audit.filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a word-pair model of most of them."""
    return kneser_ney.language_model_scores(table(spark, data_dir, "documents"))
