"""Tiered matching of staged shipments to staged orders.

Tier 1 (``direct``): a shipment whose parsed order_ref equals an order_id.
Tier 2 (``inferred``): a shipment without a usable order_ref whose canonical
SKU is held by exactly one open order (an order with no direct shipment).
Everything else is residual: ``unmatched_order`` or ``unmatched_fulfillment``.

Plan shape. Every staged shipment lands in exactly one class, so the match
is computed as one classification per shipment (:func:`shipment_links`)
rather than as joins followed by anti-joins:

* orders are first reduced to one row per order_id with its row count, so
  the join on order_ref is unique on the order side;
* open orders are reduced to one row per canonical SKU (distinct open order
  count, the order id when it is the only one, and its row count) before the
  SKU join, so a popular SKU never pairs every shipment with every order;
* shipments with and without a reference take separate joins, so the
  NULL references never pile into one shuffle partition;
* staged orders may repeat an order_id; where the definitions pair a
  shipment with every row of its order, the pairing is produced by
  repeating the linked row by the known row count;
* one order or SKU may have a large part of all shipments: the joins that carry
  shipment rows find such keys first and spread them over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.functions import default_value, safe_ratio
from fillwise.operators.skew import rows_per_key, spread_join

DIRECT = "direct"
INFERRED = "inferred"
UNMATCHED_ORDER = "unmatched_order"
UNMATCHED_FULFILLMENT = "unmatched_fulfillment"
# The four match classes, in tier order.
MATCH_TYPES = (DIRECT, INFERRED, UNMATCHED_ORDER, UNMATCHED_FULFILLMENT)
LINKED = (DIRECT, INFERRED)

ORDER_COLUMNS = (
    "order_id",
    "customer_code",
    "customer_name",
    "product_code",
    "canonical_sku",
    "product_description",
    "ordered_qty",
    "order_date",
    "requested_ship_date",
    "region",
    "rep_id",
)
SHIPMENT_LINE_COLUMNS = (
    "fulfillment_id",
    "raw_sku",
    "shipped_qty",
    "ship_date",
    "carrier",
    "delivery_confirmed",
    "is_partial_shipment",
    "_is_duplicate",
    "notes",
)
LINE_COLUMNS = (
    "match_type",
    *ORDER_COLUMNS,
    *SHIPMENT_LINE_COLUMNS,
    "fill_qty",
    "fill_rate",
    "is_overfilled",
)


def repeat(df: DataFrame, times: str) -> DataFrame:
    """Each row ``times`` times (a positive count column)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(times)))).drop("_copy")


def order_keys(orders: DataFrame) -> DataFrame:
    """One row per staged order_id with the number of staged rows carrying it."""
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))


def direct_order_ids(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """order_ids named by at least one staged shipment's order_ref."""
    # Distinct, since the right side of a semi join cannot be split where one order is named often.
    refs = (
        shipments.where(F.col("order_ref").isNotNull())
        .select(F.col("order_ref").alias("order_id"))
        .distinct()
    )
    return order_keys(orders).join(refs, "order_id", "left_semi").select("order_id")


def direct_matches(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Tier 1: one row per shipment and staged order row whose order_id it names.

    SKUs are not compared. Shipments with a NULL or dangling reference give
    no row.
    """
    refs = shipments.where(F.col("order_ref").isNotNull()).select(
        "fulfillment_id", F.col("order_ref").alias("order_id")
    )
    linked = refs.join(order_keys(orders), "order_id")
    return repeat(linked, "order_rows").select(
        "order_id", "fulfillment_id", F.lit(DIRECT).alias("match_type")
    )


def open_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Staged order rows whose order_id has no direct shipment; repeats stay."""
    return orders.join(direct_order_ids(orders, shipments), "order_id", "left_anti")


def sku_candidates(open_rows: DataFrame) -> DataFrame:
    """Per canonical SKU among open orders: distinct order count, the only
    order_id when there is exactly one."""
    return open_rows.groupBy("canonical_sku").agg(
        F.count_distinct("order_id").alias("candidates"),
        F.min("order_id").alias("_min_order_id"),
    ).select(
        "canonical_sku",
        "candidates",
        F.when(F.col("candidates") == 1, F.col("_min_order_id")).alias("only_order_id"),
    )


def inference_candidates(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """For each shipment without an order_ref: open orders sharing its canonical SKU.

    ``candidates`` is 0 when none; ``only_order_id`` is set when exactly one.
    """
    unref = shipments.where(F.col("order_ref").isNull()).select("fulfillment_id", "canonical_sku")
    per_sku = sku_candidates(open_orders(orders, shipments))
    return unref.join(per_sku, "canonical_sku", "left").select(
        "fulfillment_id",
        "canonical_sku",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        "only_order_id",
    )


def shipment_links(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every staged shipment with its match class.

    Columns: the staged shipment columns, then ``match_type``,
    ``link_order_id`` (the linked order, NULL when unmatched), ``map_rows``
    (how many match-map rows the link yields: the order's staged rows for a
    direct link, the open rows of the SKU for an inferred one),
    ``order_known`` (the reference names a staged order; NULL without a
    reference) and ``candidates`` (open orders with the SKU; NULL when the
    shipment has a reference).
    """
    keys = order_keys(orders)
    referenced = spread_join(
        shipments.where(F.col("order_ref").isNotNull()),
        keys.select(F.col("order_id").alias("order_ref"), F.col("order_rows").alias("_rows")),
        "order_ref",
        row_id="fulfillment_id",
        how="left",
    )
    referenced = referenced.select(
        *shipments.columns,
        F.when(F.col("_rows").isNotNull(), F.lit(DIRECT))
        .otherwise(F.lit(UNMATCHED_FULFILLMENT))
        .alias("match_type"),
        F.when(F.col("_rows").isNotNull(), F.col("order_ref")).alias("link_order_id"),
        F.col("_rows").alias("map_rows"),
        F.col("_rows").isNotNull().alias("order_known"),
        F.lit(None).cast("bigint").alias("candidates"),
    )
    # An order may have rows of several SKUs; a link counts all of them.
    rows_of = order_keys(orders).withColumnRenamed("order_id", "only_order_id")
    per_sku = sku_candidates(open_orders(orders, shipments)).join(rows_of, "only_order_id", "left")
    unreferenced = spread_join(
        shipments.where(F.col("order_ref").isNull()), per_sku, "canonical_sku", row_id="fulfillment_id", how="left"
    )
    single = F.col("candidates") == 1
    unreferenced = unreferenced.select(
        *shipments.columns,
        F.when(single, F.lit(INFERRED)).otherwise(F.lit(UNMATCHED_FULFILLMENT)).alias("match_type"),
        F.when(single, F.col("only_order_id")).alias("link_order_id"),
        F.when(single, F.col("order_rows")).alias("map_rows"),
        F.lit(None).cast("boolean").alias("order_known"),
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
    )
    return referenced.unionByName(unreferenced)


def inferred_matches(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Tier 2: one row per open order row of a shipment's only candidate order."""
    links = shipment_links(orders, shipments).where(F.col("match_type") == INFERRED)
    return repeat(links, "map_rows").select(
        F.col("link_order_id").alias("order_id"), "fulfillment_id", "match_type"
    )


def _linked(links: DataFrame) -> DataFrame:
    return links.where(F.col("match_type").isin(*LINKED))


def match_map_from_links(orders: DataFrame, links: DataFrame) -> DataFrame:
    """The match map given :func:`shipment_links`: linked rows, then residuals."""
    linked = _linked(links)
    tiers = repeat(linked, "map_rows").select(
        F.col("link_order_id").alias("order_id"), "fulfillment_id", "match_type"
    )
    # Distinct, since the right side of an anti join cannot be split where one order has very many shipments.
    matched = linked.select(F.col("link_order_id").alias("order_id")).distinct()
    unmatched_orders = orders.join(matched, "order_id", "left_anti").select(
        "order_id",
        F.lit(None).cast("string").alias("fulfillment_id"),
        F.lit(UNMATCHED_ORDER).alias("match_type"),
    )
    unmatched_shipments = links.where(F.col("match_type") == UNMATCHED_FULFILLMENT).select(
        F.lit(None).cast("bigint").alias("order_id"), "fulfillment_id", "match_type"
    )
    return tiers.unionByName(unmatched_orders).unionByName(unmatched_shipments)


def match_map(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """The whole tiered match: direct, inferred, unmatched orders and shipments.

    Every staged shipment appears in exactly one class; every staged order
    row's order_id appears at least once; nothing is de-duplicated.
    """
    return match_map_from_links(orders, shipment_links(orders, shipments))


def fill_metrics(lines: DataFrame) -> DataFrame:
    """Add fill_qty, fill_rate (uncapped; NULL without a positive order) and is_overfilled.

    fill_qty is the shipped quantity or 0; is_overfilled compares shipped
    with ordered, each NULL read as 0.
    """
    fill_qty = default_value("shipped_qty", 0).cast("bigint")
    ordered = F.col("ordered_qty")
    return lines.select(
        *lines.columns,
        fill_qty.alias("fill_qty"),
        safe_ratio(fill_qty, ordered, on_zero=None).alias("fill_rate"),
        (fill_qty > default_value(ordered, 0)).alias("is_overfilled"),
    )


def reconciled_lines_from_links(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Orders and shipments side by side through the match map.

    Each map row pairs with every staged row of its order_id and with its
    shipment, so a linked shipment yields ``map_rows`` times the order's row
    count lines, and an unmatched order id with k rows yields k * k lines.
    """
    linked = _linked(links).select(
        F.col("link_order_id").alias("order_id"), "map_rows", "match_type", *SHIPMENT_LINE_COLUMNS
    )
    # One count of the linked rows finds both the frequent orders and those without any.
    counts = rows_per_key(linked, "order_id")
    linked_lines = repeat(
        spread_join(linked, orders, "order_id", row_id="fulfillment_id", counts=counts), "map_rows"
    )
    unmatched_keys = (
        order_keys(orders).join(counts, "order_id", "left").where(F.col("key_rows").isNull()).drop("key_rows")
    )
    order_lines = repeat(orders.join(unmatched_keys, "order_id"), "order_rows").select(
        F.lit(UNMATCHED_ORDER).alias("match_type"),
        *ORDER_COLUMNS,
        *[
            F.lit(None).cast(t).alias(c)
            for c, t in zip(
                SHIPMENT_LINE_COLUMNS,
                ("string", "string", "bigint", "date", "string", "boolean", "boolean", "boolean", "string"),
            )
        ],
    )
    shipment_lines = links.where(F.col("match_type") == UNMATCHED_FULFILLMENT).select(
        "match_type",
        *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in ORDER_COLUMNS],
        *SHIPMENT_LINE_COLUMNS,
    )
    lines = (
        linked_lines.select("match_type", *ORDER_COLUMNS, *SHIPMENT_LINE_COLUMNS)
        .unionByName(order_lines)
        .unionByName(shipment_lines)
    )
    return fill_metrics(lines)


def reconciled_lines(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Full outer view of orders and shipments through the match map, with fill metrics."""
    return reconciled_lines_from_links(orders, shipment_links(orders, shipments))


def order_ref_status(links: DataFrame, raw_refs: DataFrame) -> DataFrame:
    """Classify each staged shipment's reference: missing, not_numeric, dangling, resolved.

    ``raw_refs`` holds fulfillment_id and the loaded order_ref text of the
    surviving row.
    """
    joined = links.select("fulfillment_id", "order_ref", "order_known").join(
        raw_refs.select("fulfillment_id", F.col("order_ref").alias("order_ref_text")),
        "fulfillment_id",
        "left",
    )
    status = (
        F.when(F.col("order_ref_text").isNull(), F.lit("missing"))
        .when(F.col("order_ref").isNull(), F.lit("not_numeric"))
        .when(~F.col("order_known"), F.lit("dangling"))
        .otherwise(F.lit("resolved"))
    )
    return joined.select("fulfillment_id", "order_ref_text", "order_ref", status.alias("status"))


def unmatched_shipment_reasons(links: DataFrame) -> DataFrame:
    """Why each unmatched shipment found no order.

    ``dangling_reference`` (its reference names no staged order),
    ``no_candidate`` (no open order has its SKU) or ``several_candidates``.
    """
    reason = (
        F.when(F.col("order_ref").isNotNull(), F.lit("dangling_reference"))
        .when(F.col("candidates") == 0, F.lit("no_candidate"))
        .otherwise(F.lit("several_candidates"))
    )
    return links.where(F.col("match_type") == UNMATCHED_FULFILLMENT).select(
        "fulfillment_id", "canonical_sku", reason.alias("reason"), "candidates"
    )
