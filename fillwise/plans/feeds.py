"""Jobs over the raw export feeds: scans, audits and gates (no writes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.functions import blank_to_null
from fillwise.operators import audits
from fillwise.operators.validation import (
    RAW_FULFILLMENT_CONTRACT,
    RAW_ORDERS_CONTRACT,
    enforce_contract,
)
from fillwise.plans.models import Feeds
from fillwise.sources import exports
from fillwise.sources.exports import ExportTables, FULFILLMENT_COLUMNS


def scan_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every orders export line, its ten business columns bound by name, as written."""
    return Feeds.read(spark, data_dir).order_lines


def scan_shipment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment export line, bound by name; delivery_confirmed may be absent."""
    return Feeds.read(spark, data_dir).shipment_lines


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's header against its feed's declared columns."""
    return exports.check_feed_headers(ExportTables.read(spark, data_dir).feed_files)


def blank_to_null_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders export lines with keys, codes, dates and region stripped, blank as NULL."""
    stripped = ("order_id", "customer_code", "product_code", "order_date", "requested_ship_date", "region")
    lines = Feeds.read(spark, data_dir).order_lines
    return lines.select(
        "file_id",
        "line_no",
        *[blank_to_null(c).alias(c) if c in stripped else F.col(c) for c in exports.ORDER_COLUMNS],
    )


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line and required field that is blank."""
    feeds = Feeds.read(spark, data_dir)
    return audits.missing_required_fields(feeds.order_lines, feeds.shipment_lines)


def non_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per integer field that is not a plain 64-bit integer."""
    feeds = Feeds.read(spark, data_dir)
    return audits.non_integer_fields(feeds.order_lines, feeds.shipment_lines)


def non_positive_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per integer quantity of zero or less."""
    feeds = Feeds.read(spark, data_dir)
    return audits.non_positive_quantities(feeds.order_lines, feeds.shipment_lines)


def out_of_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions and carriers outside their allowed sets."""
    feeds = Feeds.read(spark, data_dir)
    return audits.out_of_domain_values(feeds.order_lines, feeds.shipment_lines)


def malformed_fulfillment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment lines whose fulfillment_id breaks the id pattern."""
    return audits.malformed_fulfillment_ids(Feeds.read(spark, data_dir).shipment_lines)


def invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and requested ship dates that are not real dates in an accepted format."""
    return audits.invalid_order_dates(Feeds.read(spark, data_dir).order_lines)


def parse_delivery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tally of delivery confirmation spellings and how each reads."""
    return audits.parse_delivery_flags(Feeds.read(spark, data_dir).shipment_lines)


def duplicate_shipment_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated fulfillment ids among loadable lines, one warning per extra occurrence."""
    feeds = Feeds.read(spark, data_dir)
    return audits.duplicate_shipment_warnings(feeds.passing_shipments, FULFILLMENT_COLUMNS)


def gate_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every orders line that breaks a load rule, with the first rule it breaks."""
    return Feeds.read(spark, data_dir).order_quarantine


def gate_shipment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment line that breaks a load rule, with the first rule it breaks."""
    return Feeds.read(spark, data_dir).shipment_quarantine


def enforce_raw_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns, types and nullability of both raw tables, with NULL counts."""
    feeds = Feeds.read(spark, data_dir)
    return enforce_contract(feeds.raw_orders, "raw_orders", RAW_ORDERS_CONTRACT).unionByName(
        enforce_contract(feeds.raw_shipments, "raw_fulfillment", RAW_FULFILLMENT_CONTRACT)
    )


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_ids on more than one loaded order row, with their distinct versions."""
    return audits.duplicate_order_ids(Feeds.read(spark, data_dir).raw_orders)


def sku_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product code spelling of either feed with its canonical SKU."""
    feeds = Feeds.read(spark, data_dir)
    return audits.sku_crosswalk(feeds.raw_orders, feeds.raw_shipments)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct loaded order date text with its parse and format."""
    return audits.parse_order_dates(Feeds.read(spark, data_dir).raw_orders)


def late_arriving_shipments(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Loadable shipment lines exported more than ``lateness_days`` after their ship date."""
    feeds = Feeds.read(spark, data_dir)
    return audits.late_arriving_lines(
        feeds.passing_shipments, feeds.exports.feed_files, lateness_days
    )
