"""Marts and roll-ups over reconciled lines.

All aggregations here group by small keys (SKU, region, customer, class) and
run with partial aggregation before the shuffle, so a hot product or region
costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.functions import cap_ratio, default_value, safe_ratio, surrogate_key
from fillwise.operators.matching import (
    INFERRED,
    DIRECT,
    LINKED,
    UNMATCHED_FULFILLMENT,
    UNMATCHED_ORDER,
)


def capped_fill_rate(ordered: Column | str, shipped: Column | str, cap: float = 1.0) -> Column:
    """Ratio of summed units, 0.0 when nothing was ordered, capped after summing."""
    return cap_ratio(safe_ratio(shipped, default_value(ordered, 0), on_zero=0.0), cap)


def filter_match_type(lines: DataFrame, types) -> DataFrame:
    """Rows of the given match classes."""
    return lines.where(F.col("match_type").isin(*types))


def linked_lines(lines: DataFrame) -> DataFrame:
    """Reconciled lines of the direct and inferred classes."""
    return filter_match_type(lines, LINKED)


def fill_rate_by_sku_region(lines: DataFrame) -> DataFrame:
    """Fill rate by canonical product and region over shipped orders.

    Orders that never shipped are left out, so a group holding only such
    orders has no row. An order split into k shipments counts its ordered
    quantity k times. ``fill_rate_id`` is a stable hash of product and region.
    """
    sums = linked_lines(lines).groupBy("canonical_sku", "region").agg(
        F.sum("ordered_qty").alias("total_ordered_qty"),
        F.sum("fill_qty").alias("total_shipped_qty"),
    )
    return sums.select(
        surrogate_key("canonical_sku", "region").alias("fill_rate_id"),
        F.col("canonical_sku").alias("product_code"),
        "region",
        "total_ordered_qty",
        "total_shipped_qty",
        capped_fill_rate("total_ordered_qty", "total_shipped_qty").alias("fill_rate_pct"),
    )


def fill_rate_changes(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Groups of two versions of the fill-rate mart whose ordered or shipped totals differ.

    A group that one version lacks has totals of 0 and no rate there.
    """
    keys = ["product_code", "region"]
    totals = ["total_ordered_qty", "total_shipped_qty"]
    sides = [
        mart.select(*keys, *(F.col(c).alias(f"{side}_{c.removeprefix('total_')}") for c in (*totals, "fill_rate_pct")))
        for side, mart in (("reported", reported), ("restated", restated))
    ]
    both = sides[0].join(sides[1], keys, "full")
    columns = [f"{side}_{c}" for c in ("ordered_qty", "shipped_qty") for side in ("reported", "restated")]
    changed = (F.col(columns[0]) != F.col(columns[1])) | (F.col(columns[2]) != F.col(columns[3]))
    return both.fillna(0, columns).where(changed).select(
        *keys, *columns, "reported_fill_rate_pct", "restated_fill_rate_pct"
    )


def unfulfilled_orders(lines: DataFrame) -> DataFrame:
    """Orders with no shipment at all; the whole ordered quantity is at risk."""
    return lines.where(F.col("match_type") == UNMATCHED_ORDER).select(
        "order_id",
        "customer_code",
        "customer_name",
        "product_code",
        "canonical_sku",
        "region",
        "ordered_qty",
        F.col("ordered_qty").alias("qty_at_risk"),
        "order_date",
        "requested_ship_date",
        "rep_id",
    )


def unmatched_shipments(lines: DataFrame) -> DataFrame:
    """Shipments that trace to no order; the shipped quantity is the volume at risk.

    canonical_sku comes from the (missing) order side and is always NULL
    here; :func:`unmatched_volume_by_sku` reports by the shipment's own SKU.
    """
    return lines.where(F.col("match_type") == UNMATCHED_FULFILLMENT).select(
        "fulfillment_id",
        F.col("raw_sku").alias("sku"),
        "canonical_sku",
        "shipped_qty",
        F.col("shipped_qty").alias("volume_at_risk"),
        "ship_date",
        "carrier",
        "notes",
    )


def overfilled_lines(lines: DataFrame) -> DataFrame:
    """Linked lines that shipped more units than ordered, judged line by line."""
    return linked_lines(lines).where(F.col("is_overfilled")).select(
        "order_id",
        "fulfillment_id",
        "match_type",
        "canonical_sku",
        "ordered_qty",
        "shipped_qty",
        (F.col("shipped_qty") - F.col("ordered_qty")).alias("excess_qty"),
        "fill_rate",
    )


def partial_shipment_lines(lines: DataFrame) -> DataFrame:
    """Linked lines whose notes declare a partial shipment, beside their actual fill."""
    return linked_lines(lines).where(F.col("is_partial_shipment")).select(
        "order_id",
        "fulfillment_id",
        "match_type",
        "ordered_qty",
        "shipped_qty",
        "fill_rate",
        "notes",
    )


def fill_rate_by_region(lines: DataFrame) -> DataFrame:
    """The fill-rate mart rolled up to regions, recomputing the capped ratio of sums."""
    sums = linked_lines(lines).groupBy("region").agg(
        F.count_distinct("canonical_sku").alias("products"),
        F.sum("ordered_qty").alias("total_ordered_qty"),
        F.sum("fill_qty").alias("total_shipped_qty"),
    )
    return sums.select(
        "region",
        "products",
        "total_ordered_qty",
        "total_shipped_qty",
        capped_fill_rate("total_ordered_qty", "total_shipped_qty").alias("fill_rate_pct"),
    )


def _orders_of(lines: DataFrame, *keys: str) -> DataFrame:
    """One row for each order of each of ``keys``: never_shipped, and its ordered and shipped units on linked lines.

    What is counted by key afterwards is then a row for each order, not for each line.
    """
    linked = F.col("match_type").isin(*LINKED)

    def total(column: str):
        return F.coalesce(F.sum(F.when(linked, F.col(column))), F.lit(0)).cast("bigint")

    return lines.groupBy(*keys, "order_id").agg(
        F.bool_or(F.col("match_type") == UNMATCHED_ORDER).alias("never_shipped"),
        total("ordered_qty").alias("ordered_qty"),
        total("fill_qty").alias("shipped_qty"),
    )


def fill_rate_by_customer(lines: DataFrame) -> DataFrame:
    """Fill performance per ordering customer, with its never-shipped order count."""
    sums = _orders_of(lines.where(F.col("customer_code").isNotNull()), "customer_code").groupBy("customer_code").agg(
        F.count("order_id").alias("orders"),
        F.count_if("never_shipped").alias("unfulfilled_orders"),
        F.sum("ordered_qty").alias("total_ordered_qty"),
        F.sum("shipped_qty").alias("total_shipped_qty"),
    )
    return sums.select(
        "customer_code",
        "orders",
        "unfulfilled_orders",
        "total_ordered_qty",
        "total_shipped_qty",
        capped_fill_rate("total_ordered_qty", "total_shipped_qty").alias("fill_rate_pct"),
    )


def fill_rate_by_rep(lines: DataFrame) -> DataFrame:
    """Fill performance per sales representative of the order, like the customer roll-up.

    Orders without a rep are grouped under a NULL rep_id.
    """
    orders = _orders_of(lines.where(F.col("order_id").isNotNull()), "rep_id", "customer_code")
    sums = orders.groupBy("rep_id").agg(
        F.count_distinct("customer_code").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("never_shipped"), F.col("order_id"))).alias("unfulfilled_orders"),
        F.sum("ordered_qty").alias("total_ordered_qty"),
        F.sum("shipped_qty").alias("total_shipped_qty"),
    )
    return sums.select(
        "rep_id",
        "customers",
        "orders",
        "unfulfilled_orders",
        "total_ordered_qty",
        "total_shipped_qty",
        capped_fill_rate("total_ordered_qty", "total_shipped_qty").alias("fill_rate_pct"),
    )


def backlog_by_sku_region(unfulfilled: DataFrame) -> DataFrame:
    """Quantity at risk of unfulfilled orders by canonical product and region."""
    return unfulfilled.groupBy("canonical_sku", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("qty_at_risk").alias("qty_at_risk"),
        F.min("order_date").alias("oldest_order_date"),
    )


def unmatched_volume_by_sku(unmatched: DataFrame, shipments: DataFrame) -> DataFrame:
    """Untraced shipment volume by the shipment's own canonical SKU."""
    own = shipments.select(
        "fulfillment_id",
        F.col("canonical_sku").alias("_own_sku"),
        F.col("order_ref").alias("_order_ref"),
    )
    joined = unmatched.select("fulfillment_id", "volume_at_risk", "ship_date").join(
        own, "fulfillment_id"
    )
    return joined.groupBy(F.col("_own_sku").alias("canonical_sku")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("volume_at_risk").alias("volume_at_risk"),
        F.max("ship_date").alias("latest_ship_date"),
        F.count_if(F.col("_order_ref").isNotNull()).alias("dangling_refs"),
    )


def carrier_confirmation_rate(links: DataFrame) -> DataFrame:
    """Per carrier, how many linked shipments are confirmed, not confirmed and unknown, and their shares.

    ``links`` has one row per shipment; shipments without a carrier form a row of their own.
    """
    flag = F.col("delivery_confirmed")
    counts = links.where(F.col("match_type").isin("direct", "inferred")).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(flag).alias("confirmed"),
        F.count_if(~flag).alias("not_confirmed"),
        F.count_if(flag.isNull()).alias("unknown"),
    )
    shares = [(F.col(c) / F.col("shipments")).alias(f"{c}_share") for c in ("confirmed", "not_confirmed", "unknown")]
    return counts.select("*", *shares)


def shipped_qty_conservation(
    shipments: DataFrame, lines: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Shipped units in staging against the units the marts account for.

    The three totals come from one union and one global aggregate.
    """
    parts = (
        shipments.select(
            F.col("shipped_qty").alias("staged"),
            F.lit(None).cast("bigint").alias("linked"),
            F.lit(None).cast("bigint").alias("unmatched"),
        )
        .unionByName(
            linked_lines(lines).select(
                F.lit(None).cast("bigint").alias("staged"),
                F.col("fill_qty").alias("linked"),
                F.lit(None).cast("bigint").alias("unmatched"),
            )
        )
        .unionByName(
            unmatched.select(
                F.lit(None).cast("bigint").alias("staged"),
                F.lit(None).cast("bigint").alias("linked"),
                F.col("volume_at_risk").alias("unmatched"),
            )
        )
    )
    totals = parts.agg(
        F.coalesce(F.sum("staged"), F.lit(0)).cast("bigint").alias("staged_shipped"),
        F.coalesce(F.sum("linked"), F.lit(0)).cast("bigint").alias("linked_shipped"),
        F.coalesce(F.sum("unmatched"), F.lit(0)).cast("bigint").alias("unmatched_shipped"),
    )
    surplus = F.col("linked_shipped") + F.col("unmatched_shipped") - F.col("staged_shipped")
    return totals.select(
        "staged_shipped",
        "linked_shipped",
        "unmatched_shipped",
        surplus.alias("surplus"),
        (surplus == 0).alias("balanced"),
    )


def match_summary(map_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per match class: match-map rows, reconciled lines and their units.

    Both inputs are reduced to one row per class before they meet.
    """
    per_map = map_rows.groupBy("match_type").agg(F.count(F.lit(1)).alias("map_rows"))
    per_lines = lines.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.coalesce(F.col("ordered_qty"), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("ordered_qty"),
        F.coalesce(F.sum("fill_qty"), F.lit(0)).cast("bigint").alias("shipped_qty"),
    )
    joined = per_map.join(per_lines, "match_type", "full")
    return joined.select(
        "match_type",
        F.coalesce(F.col("map_rows"), F.lit(0)).cast("bigint").alias("map_rows"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("ordered_qty"), F.lit(0)).cast("bigint").alias("ordered_qty"),
        F.coalesce(F.col("shipped_qty"), F.lit(0)).cast("bigint").alias("shipped_qty"),
    )


def split_shipment_orders(links: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders linked to two or more distinct shipments.

    ``links`` has one row per staged shipment (see ``shipment_links``), so
    counting its linked rows per order counts distinct shipments.
    """
    per_order = (
        links.where(F.col("match_type").isin(*LINKED))
        .groupBy(F.col("link_order_id").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_if(F.col("match_type") == DIRECT).alias("direct_shipments"),
            F.count_if(F.col("match_type") == INFERRED).alias("inferred_shipments"),
            F.sum("shipped_qty").alias("shipped_qty"),
        )
        .where(F.col("shipments") >= 2)
    )
    ordered = orders.groupBy("order_id").agg(F.max("ordered_qty").alias("ordered_qty"))
    return per_order.join(ordered, "order_id").select(
        "order_id",
        "shipments",
        "direct_shipments",
        "inferred_shipments",
        "ordered_qty",
        "shipped_qty",
    )
