"""Joins with very frequent keys: the same rows, and no task with most of them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fillwise.operators import matching, skew
from fillwise.operators.staging import stage_orders, type_shipments

HOT = 4000


@pytest.fixture
def plain_joins(spark, monkeypatch):
    """Joins by shuffle alone, with partitions left as they are, and small frequent keys."""
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(df):
    """The part of all rows that the largest task has."""
    tasks = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(tasks) / sum(tasks)


def test_spread_join_gives_the_rows_of_a_join(spark, plain_joins):
    left = spark.range(3 * HOT).select("id", F.expr(f"if(id < {HOT}, 7, nullif(id % 500, 8))").alias("k"))
    right = spark.range(600).selectExpr("id % 450 AS k", "id AS other")
    for how in ("inner", "left"):
        found = skew.spread_join(left, right, "k", "id", how)
        plain = left.join(right, "k", how)
        assert found.columns == plain.columns
        assert Counter(found.collect()) == Counter(plain.collect())
        assert largest_share(found) < 0.25 < largest_share(plain)
    none = skew.spread_join(left.limit(0), right, "k", "id", "left")
    assert none.count() == 0


def test_one_order_with_a_third_of_all_shipments(spark, plain_joins):
    # Order 1 is named by a third of the shipments; another third is inferred from its SKU for order 2.
    orders = stage_orders(
        spark.range(1, 1001).selectExpr(
            "id AS order_id", "'C' AS customer_code", "'N' AS customer_name", "concat('P-', id) AS product_code",
            "'D' AS product_description", "10L AS ordered_qty", "'2025-01-02' AS order_date",
            "'2025-01-03' AS requested_ship_date", "'WEST' AS region", "'R' AS rep_id",
        )
    )
    shipments = type_shipments(
        spark.range(3 * HOT).selectExpr(
            "concat('F-', id) AS fulfillment_id",
            f"CASE WHEN id < {HOT} THEN '1' WHEN id < {2 * HOT} THEN string(3 + id % 900) END AS order_ref",
            "'A' AS account_id", "'P2' AS sku", "1L AS shipped_qty", "'2025-01-04' AS ship_date", "'UPS' AS carrier",
            "true AS delivery_confirmed", "CAST(NULL AS string) AS notes", "false AS _is_duplicate",
        )
    )
    links = matching.shipment_links(orders, shipments)
    assert largest_share(links) < 0.2
    lines = matching.reconciled_lines_from_links(orders, links)
    assert largest_share(lines) < 0.2
    assert lines.count() == 3 * HOT + 98  # orders 903 to 1000 have no shipment
    per_order = {r.order_id: r["count"] for r in lines.groupBy("order_id").count().collect()}
    assert (per_order[1], per_order[2], per_order[1000]) == (HOT, HOT, 1)
