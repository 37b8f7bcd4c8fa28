"""Orders followed through time, and the customers behind warehouse accounts.

All jobs read ``links``, one row per staged shipment with the order it is
linked to (see ``matching.shipment_links``). Shipments are summed per order
and day before anything is ordered in time, so an order that attracts a large
share of all shipments costs at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillwise.operators.matching import DIRECT, LINKED, open_orders


def _order_totals(orders: DataFrame) -> DataFrame:
    """One row per order_id, whose staged rows may differ."""
    return orders.groupBy("order_id").agg(
        F.max("ordered_qty").alias("ordered_qty"),
        F.min("order_date").alias("order_date"),
        F.max("requested_ship_date").alias("requested_ship_date"),
    )


def _shipped_per_day(links: DataFrame) -> DataFrame:
    """Linked shipments and their units by order_id and ship_date."""
    return (
        links.where(F.col("match_type").isin(*LINKED))
        .groupBy(F.col("link_order_id").alias("order_id"), "ship_date")
        .agg(F.count(F.lit(1)).alias("shipments"), F.sum("shipped_qty").alias("shipped_qty"))
    )


def order_fulfillment_status(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Every order once: what shipped, what is open, when it was complete and whether on time.

    An order is complete on the first day by which its shipments reach the
    ordered quantity. ``on_time`` is NULL without a requested date, and false
    for an order that never became complete.
    """
    so_far = F.sum("shipped_qty").over(Window.partitionBy("order_id").orderBy("ship_date"))
    totals = _order_totals(orders)
    shipped = (
        _shipped_per_day(links)
        .join(totals.select("order_id", "ordered_qty"), "order_id")
        .withColumn("so_far", so_far)
        .groupBy("order_id")
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("shipped_qty").alias("shipped_qty"),
            F.min(F.when(F.col("so_far") >= F.col("ordered_qty"), F.col("ship_date"))).alias("completed_on"),
        )
    )
    ordered, sent = F.col("ordered_qty"), F.col("shipped_qty")
    status = (
        F.when(F.col("shipments") == 0, "unfulfilled")
        .when(sent < ordered, "partial")
        .when(sent == ordered, "complete")
        .otherwise("overfilled")
    )
    in_time = F.coalesce(F.col("completed_on") <= F.col("requested_ship_date"), F.lit(False))
    return (
        totals.join(shipped, "order_id", "left")
        .fillna(0, ["shipments", "shipped_qty"])
        .select(
            "order_id",
            "order_date",
            "requested_ship_date",
            "ordered_qty",
            "shipments",
            "shipped_qty",
            F.greatest(ordered - sent, F.lit(0)).cast("bigint").alias("open_qty"),
            status.alias("status"),
            "completed_on",
            F.when(F.col("requested_ship_date").isNotNull(), in_time).alias("on_time"),
        )
    )


def monthly_backlog(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Orders and units still unshipped at the end of each month, without gaps between months.

    Each order adds what it lacks in its first month and takes away what later
    months ship. The sums of these changes by month, one row per calendar
    month, are then added up in time.
    """
    month = F.trunc("order_date", "month")
    totals = _order_totals(orders).withColumn("order_month", month)
    placed = totals.select(
        "order_id", "order_month", "ordered_qty", F.col("order_month").alias("month"), F.lit(0).alias("sent")
    )
    # What ships before the order's own month counts from that month on.
    sent = _shipped_per_day(links).join(totals, "order_id").select(
        "order_id",
        "order_month",
        "ordered_qty",
        F.greatest(F.trunc("ship_date", "month"), "order_month").alias("month"),
        F.col("shipped_qty").alias("sent"),
    )
    in_time = Window.partitionBy("order_id").orderBy("month")
    first = F.col("month") == F.col("order_month")
    lacking = F.greatest(F.col("ordered_qty") - F.sum("sent").over(in_time), F.lit(0))
    changes = (
        placed.unionByName(sent)
        .groupBy("order_id", "order_month", "ordered_qty", "month")
        .agg(F.sum("sent").alias("sent"))
        .withColumn("lacking", lacking)
        .withColumn("before", F.lag("lacking", 1, 0).over(in_time))
        .groupBy("month")
        .agg(
            F.count_if(first).alias("orders_placed"),
            F.sum(F.when(first, F.col("ordered_qty")).otherwise(0)).alias("units_ordered"),
            F.sum((F.col("lacking") > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("opened"),
            F.sum(F.col("lacking") - F.col("before")).alias("units"),
        )
    )
    months = Window.orderBy("month")  # over one row per calendar month
    last = F.coalesce(F.add_months(F.lead("month").over(months), -1), F.col("month"))
    filled = changes.select(
        "*",
        F.sum("opened").over(months).alias("open_orders"),
        F.sum("units").over(months).alias("open_units"),
        last.alias("last"),
    ).withColumn("shown", F.explode(F.expr("sequence(month, last, interval 1 month)")))
    own = F.col("shown") == F.col("month")
    return filled.select(
        F.last_day("shown").alias("month_end"),
        *(F.when(own, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("orders_placed", "units_ordered")),
        "open_orders",
        "open_units",
    )


def account_customer_crosswalk(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Which ordering customers each warehouse account ships for, by directly matched shipments.

    ``is_main`` marks the customer with most shipments of the account, the
    lowest code on a tie. An order staged under two customers counts for both.
    """
    per_order = (
        links.where((F.col("match_type") == DIRECT) & F.col("account_id").isNotNull())
        .groupBy("account_id", F.col("link_order_id").alias("order_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    customers = orders.select("order_id", "customer_code").distinct()
    pairs = (
        per_order.join(customers, "order_id").groupBy("account_id", "customer_code").agg(F.sum("n").alias("shipments"))
    )
    accounts = per_order.groupBy("account_id").agg(F.sum("n").alias("total"))
    most = F.min(F.struct((-F.col("shipments")).alias("rank"), "customer_code"))
    main = pairs.groupBy("account_id").agg(most["customer_code"].alias("main"))
    return pairs.join(accounts, "account_id").join(main, "account_id").select(
        "account_id",
        "customer_code",
        "shipments",
        (F.col("shipments") / F.col("total")).alias("share"),
        (F.col("customer_code") == F.col("main")).alias("is_main"),
    )


def trace_unmatched_shipments(orders: DataFrame, shipments: DataFrame, links: DataFrame) -> DataFrame:
    """Suggest an order where several open orders share an unmatched shipment's product.

    Only open orders of the account's main customer count. The order is named
    when there is exactly one; nothing is linked.
    """
    ambiguous = links.where(F.col("order_ref").isNull() & (F.col("candidates") > 1))
    customers = (
        account_customer_crosswalk(orders, links).where("is_main").select("account_id", "customer_code")
    )
    candidates = (
        open_orders(orders, shipments)
        .groupBy("canonical_sku", "customer_code")
        .agg(F.count_distinct("order_id").alias("candidates"), F.min("order_id").alias("order_id"))
    )
    return (
        ambiguous.select("fulfillment_id", "canonical_sku", "account_id", "shipped_qty")
        .join(customers, "account_id", "left")
        .join(candidates, ["canonical_sku", "customer_code"], "left")
        .select(
            "fulfillment_id",
            "canonical_sku",
            "account_id",
            "shipped_qty",
            "customer_code",
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("order_id")).alias("suggested_order_id"),
        )
    )
