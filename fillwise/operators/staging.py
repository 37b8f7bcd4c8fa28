"""Staging: typed, normalised orders and deduplicated shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.functions import (
    default_value,
    keyword_flag,
    normalize_date,
    normalize_sku,
    strict_iso_date,
    strict_long,
)
from fillwise.operators.dedup import keep_latest_flagged
from fillwise.operators.validation import DEFAULT_REGION


def stage_orders(raw_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw order row with canonical_sku, parsed dates and a default region, after the columns of ``keep``.

    No row is dropped: repeated rows and repeated order_ids stay. A narrow
    projection; no shuffle.
    """
    return raw_orders.select(
        *keep,
        "order_id",
        "customer_code",
        "customer_name",
        "product_code",
        normalize_sku("product_code").alias("canonical_sku"),
        "product_description",
        "ordered_qty",
        normalize_date("order_date").alias("order_date"),
        normalize_date("requested_ship_date").alias("requested_ship_date"),
        default_value("region", DEFAULT_REGION).alias("region"),
        "rep_id",
    )


def stage_shipments(raw_shipments: DataFrame) -> DataFrame:
    """One row per fulfillment_id: its latest raw row, typed and normalised.

    ``_is_duplicate`` is counted before deduplication, word-for-word repeats
    included. The survivor has the greatest ship_date text (code point
    order, so ``2025-1-9`` ranks above ``2025-01-20``). order_ref becomes a
    64-bit integer or NULL; a surviving ship_date that is not a YYYY-M-D
    date fails the job. ``is_partial_shipment`` reads the notes alone.
    """
    return type_shipments(latest_shipments(raw_shipments))


def latest_shipments(raw_shipments: DataFrame) -> DataFrame:
    """The surviving raw row of every fulfillment_id, with ``_is_duplicate``."""
    return keep_latest_flagged(raw_shipments, "fulfillment_id", "ship_date")


def type_shipments(latest: DataFrame) -> DataFrame:
    """Type and normalise surviving raw shipment rows (see :func:`stage_shipments`)."""
    return latest.select(
        "fulfillment_id",
        strict_long("order_ref").alias("order_ref"),
        "account_id",
        F.col("sku").alias("raw_sku"),
        normalize_sku("sku").alias("canonical_sku"),
        "shipped_qty",
        strict_iso_date("ship_date", "ship_date").alias("ship_date"),
        "carrier",
        "delivery_confirmed",
        "notes",
        "_is_duplicate",
        keyword_flag("notes", "partial").alias("is_partial_shipment"),
    )
