"""Data-quality jobs: the declared model tests over a delivery history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillwise.operators import quality
from fillwise.plans.models import Models
from fillwise.plans.runs import open_warehouse, save_quality_report
from fillwise.sources.tables import cut_lineage


def _models(spark: SparkSession, data_dir: str) -> Models:
    # Checks read every layer several times: compute each layer once.
    return Models.read(spark, data_dir, cut=cut_lineage)


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared not-null tests across raw, staged, intermediate and mart relations."""
    return quality.not_null_checks(_models(spark, data_dir).relations())


def unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared uniqueness tests."""
    return quality.unique_checks(_models(spark, data_dir).relations())


def accepted_values_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared accepted-value tests on region, carrier and match class."""
    return quality.accepted_values_checks(_models(spark, data_dir).relations())


def fill_rate_bounds_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """No negative fill rate (error); none above 1.0 (warning)."""
    return quality.fill_rate_bounds_checks(_models(spark, data_dir).fill_rate)


def qty_at_risk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unfulfilled order carries a positive quantity at risk."""
    return quality.qty_at_risk_check(_models(spark, data_dir).unfulfilled)


def quality_report(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every declared model test with its severity, observed count and outcome.

    Saves the report and, beside it, which relations are not publishable for it.
    """
    return save_quality_report(spark, _models(spark, data_dir).relations(), open_warehouse(spark, warehouse))


def blocked_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built relations that a failed test upstream keeps from being published, and the tests to blame."""
    return quality.blocked_relations(quality_report(spark, data_dir))
