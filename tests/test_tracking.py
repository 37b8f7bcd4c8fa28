"""Orders followed through time, shipment versions and restated fill rates, worked out by hand.

The rows are made up for these tests.
"""

import datetime as dt

import pytest

from fillwise.operators.quality import CHECK_SCHEMA, blocked_relations
from fillwise.plans import reconcile
from fillwise.sources.exports import FULFILLMENT_COLUMNS, ORDER_COLUMNS
from tests.builders import order_line, shipment_line, write_exports


def day(month, number):
    return dt.date(2025, month, number)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    def order(number, sku, qty, date, customer, wanted="2025-02-10"):
        return order_line(
            order_id=number, product_code=sku, ordered_qty=qty, order_date=date,
            customer_code=customer, requested_ship_date=wanted, region="WEST",
        )

    def ship(file, number, ref, sku, qty, date, account="A"):
        return shipment_line(
            file_id=file, line_no=int(number), fulfillment_id=f"F-000{number}", order_ref=ref,
            sku=sku, shipped_qty=qty, ship_date=date, account_id=account,
        )

    orders = [
        order("1", "P1", "10", "2025-01-05", "C1"),
        order("2", "P2", "5", "2025-01-20", "C2", None),
        order("3", "P3", "4", "2025-04-02", "C1"),
        order("4", "P3", "6", "2025-04-03", "C2"),
    ]
    shipments = [
        ship(2, "1", "1", "P1", "6", "2025-02-01"),
        ship(2, "2", "1", "P1", "4", "2025-02-09"),
        ship(2, "3", "2", "P2", "7", "2025-02-01", "B"),
        ship(2, "4", None, "P3", "1", "2025-02-01"),
        ship(3, "2", "1", "P1", "3", "2025-02-11"),  # replaces the 4 units, exported late
        ship(3, "1", "1", "P1", "9", "2025-01-15"),  # older than the version known
    ]
    files = [
        (1, "orders", "o.csv", dt.datetime(2025, 2, 1), list(ORDER_COLUMNS)),
        (2, "fulfillment", "f.csv", dt.datetime(2025, 2, 5), list(FULFILLMENT_COLUMNS)),
        (3, "fulfillment", "g.csv", dt.datetime(2025, 3, 5), list(FULFILLMENT_COLUMNS)),
    ]
    return write_exports(spark, str(tmp_path_factory.mktemp("tracking")), orders, shipments, files)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_order_status(spark, history):
    got = reconcile.order_fulfillment_status(spark, history)
    assert rows(got, "order_id", "shipments", "shipped_qty", "open_qty", "status", "completed_on", "on_time") == [
        (1, 2, 9, 1, "partial", None, False),
        (2, 1, 7, 0, "overfilled", day(2, 1), None),
        (3, 0, 0, 4, "unfulfilled", None, False),
        (4, 0, 0, 6, "unfulfilled", None, False),
    ]


def test_backlog_has_every_month(spark, history):
    assert rows(reconcile.monthly_backlog(spark, history), "*") == [
        (day(1, 31), 2, 15, 2, 15),
        (day(2, 28), 0, 0, 1, 1),
        (day(3, 31), 0, 0, 1, 1),
        (day(4, 30), 2, 10, 3, 11),
    ]


def test_ambiguous_shipment_is_traced_by_the_account_customer(spark, history):
    assert rows(reconcile.account_customer_crosswalk(spark, history), "*") == [
        ("A", "C1", 2, 1.0, True),
        ("B", "C2", 1, 1.0, True),
    ]
    traced = reconcile.trace_unmatched_shipments(spark, history)
    assert rows(traced, "fulfillment_id", "customer_code", "candidates", "suggested_order_id") == [
        ("F-0004", "C1", 1, 3)
    ]


def test_only_rows_that_become_the_latest_start_a_version(spark, history):
    got = reconcile.shipment_history(spark, history).where("fulfillment_id in ('F-0001', 'F-0002')")
    shown = [
        (r.fulfillment_id, r.version, r.shipped_qty, r.valid_to is None, r.is_current)
        for r in got.orderBy("fulfillment_id", "version").collect()
    ]
    assert shown == [("F-0001", 1, 6, True, True), ("F-0002", 1, 4, False, False), ("F-0002", 2, 3, True, True)]


def test_late_line_changes_its_group_only(spark, history):
    assert rows(reconcile.late_shipment_fill_impact(spark, history), "*") == [
        ("P1", "WEST", 20, 20, 10, 9, 0.5, 0.45)
    ]


def test_failed_error_test_blocks_what_is_built_from_its_relation(spark):
    report = spark.createDataFrame(
        [
            ("not_null", "stg_fulfillment", "carrier", "error", 2, False),
            ("unique", "raw_orders", "order_id", "warn", 3, False),
            ("unique", "mart_fill_rate", "fill_rate_id", "error", 1, False),
        ],
        CHECK_SCHEMA,
    )
    blocked = {r.relation: r.blocked_by for r in blocked_relations(report).collect()}
    cause = ["stg_fulfillment.carrier.not_null"]
    assert blocked == {
        "stg_orders": [],
        "stg_fulfillment": [],
        "int_order_match_map": cause,
        "int_orders_fulfillment_joined": cause,
        "mart_fill_rate": cause,
        "mart_unfulfilled_orders": cause,
        "mart_unmatched_fulfillments": cause,
    }
