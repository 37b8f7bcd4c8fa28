"""Roll-ups of reconciled lines with results worked out by hand. The lines are made up for these tests."""

import pytest

from fillwise.operators import marts, matching

SCHEMA = (
    "match_type string, order_id long, customer_code string, rep_id string, canonical_sku string, region string, "
    "ordered_qty long, shipped_qty long, fill_qty long, fill_rate double, is_overfilled boolean, "
    "fulfillment_id string, is_partial_shipment boolean, notes string"
)
# Order 1 was split in two shipments, order 2 overfilled, orders 3 and 5 never shipped; the last shipment has no order.
LINES = [
    ("direct", 1, "A", "R1", "P1", "WEST", 10, 4, 4, 0.4, False, "F1", True, "partial"),
    ("direct", 1, "A", "R1", "P1", "WEST", 10, 6, 6, 0.6, False, "F2", False, None),
    ("inferred", 2, "B", "R1", "P2", "WEST", 5, 9, 9, 1.8, True, "F3", False, None),
    ("unmatched_order", 3, "A", "R1", "P1", "SOUTH", 7, None, 0, 0.0, False, None, None, None),
    ("direct", 4, "A", None, "P3", "SOUTH", 8, 2, 2, 0.25, False, "F4", False, None),
    ("unmatched_order", 5, "C", None, "P3", "SOUTH", 6, None, 0, 0.0, False, None, None, None),
    ("unmatched_fulfillment", None, None, None, None, None, None, 3, 3, None, True, "F5", True, "partial"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_fill_rate_by_customer(lines):
    found = rows(marts.fill_rate_by_customer(lines))
    assert found == {("A", 3, 1, 28, 12, 12 / 28), ("B", 1, 0, 5, 9, 1.0), ("C", 1, 1, 0, 0, 0.0)}


def test_fill_rate_by_rep(lines):
    by_rep = {r.rep_id: r for r in marts.fill_rate_by_rep(lines).collect()}
    counts = {rep: (r.customers, r.orders, r.unfulfilled_orders, r.total_ordered_qty, r.total_shipped_qty) for rep, r in by_rep.items()}
    assert counts == {"R1": (2, 3, 1, 25, 19), None: (2, 2, 1, 8, 2)}


def test_fill_rate_by_region(lines):
    assert rows(marts.fill_rate_by_region(lines)) == {("WEST", 2, 25, 19, 19 / 25), ("SOUTH", 1, 8, 2, 0.25)}


def test_overfilled_and_partial_lines(lines):
    assert rows(marts.overfilled_lines(lines)) == {(2, "F3", "inferred", "P2", 5, 9, 4, 1.8)}
    assert rows(marts.partial_shipment_lines(lines)) == {(1, "F1", "direct", 10, 4, 0.4, "partial")}


def test_an_order_with_a_third_of_all_shipments(spark):
    """Its shipments all link to it, and it is no unmatched order."""
    orders = spark.range(300).selectExpr("id AS order_id", "concat('P', id) AS canonical_sku")
    shipments = spark.range(900).selectExpr(
        "concat('F', id) AS fulfillment_id", "if(id % 3 = 0, 7, id % 280) AS order_ref", "'X' AS canonical_sku"
    )
    found = matching.match_map(orders, shipments)
    assert found.where("order_id = 7").groupBy("match_type").count().collect() == [("direct", 303)]
    assert found.where("match_type = 'unmatched_order'").count() == 20
