"""Load rules: one field of a valid line changed per case."""

import pytest

from fillwise.plans import feeds, runs
from fillwise.operators.validation import FeedRejected
from fillwise.sources import read_table
from tests.builders import order_line, shipment_line, write_exports


def gate_rules(spark, base, orders=(), shipments=()):
    data = write_exports(spark, base, list(orders) or [order_line()], list(shipments) or [shipment_line()])
    o = {r["line_no"]: r["rule"] for r in feeds.gate_order_feed(spark, data).collect()}
    s = {r["line_no"]: r["rule"] for r in feeds.gate_shipment_feed(spark, data).collect()}
    return o, s, data


ORDER_CASES = [
    ({"order_id": ""}, "order_id_blank"),
    ({"order_id": "  "}, "order_id_blank"),
    ({"order_id": "10x"}, "order_id_not_integer"),
    ({"customer_code": ""}, "customer_code_blank"),
    ({"product_code": "\t"}, "product_code_blank"),
    ({"ordered_qty": "0"}, "ordered_qty_not_positive"),
    ({"ordered_qty": "-1"}, "ordered_qty_not_positive"),
    ({"ordered_qty": "2.0"}, "ordered_qty_not_integer"),
    ({"ordered_qty": "ten"}, "ordered_qty_not_integer"),
    ({"ordered_qty": None}, "ordered_qty_not_integer"),
    ({"order_date": "15-01-2024"}, "order_date_format"),
    ({"order_date": "not-a-date"}, "order_date_format"),
    ({"order_date": "2025-02-30"}, "order_date_format"),
    ({"order_date": "03/04/25"}, "order_date_format"),
    ({"requested_ship_date": "not-a-date"}, "requested_ship_date_format"),
    ({"region": "PACIFIC"}, "region_not_allowed"),
    ({"region": "west"}, "region_not_allowed"),
    ({"region": "UNKNOWN"}, "region_not_allowed"),
    ({"order_date": None}, "order_date_blank"),
    ({"order_id": "", "customer_code": ""}, "order_id_blank"),
    ({"order_date": "bad", "order_id": None}, "order_id_blank"),
]


@pytest.mark.parametrize("fields,rule", ORDER_CASES)
def test_order_rules(spark, tmp_path, fields, rule):
    o, _, _ = gate_rules(spark, str(tmp_path), orders=[order_line(**fields)])
    assert o == {1: rule}


@pytest.mark.parametrize(
    "fields",
    [
        {"order_date": "01/15/2024"},
        {"order_date": "1/5/2024"},
        {"order_date": "2024-1-5"},
        {"region": None},
        {"region": " WEST "},
        {"requested_ship_date": None},
        {"ordered_qty": " 3 "},
        {"order_id": "\t1001 "},
    ],
)
def test_order_lines_that_pass(spark, tmp_path, fields):
    o, _, _ = gate_rules(spark, str(tmp_path), orders=[order_line(**fields)])
    assert o == {}


SHIPMENT_CASES = [
    ({"fulfillment_id": ""}, "fulfillment_id_blank"),
    ({"fulfillment_id": "FUL-2001"}, "fulfillment_id_pattern"),
    ({"fulfillment_id": "f-2001"}, "fulfillment_id_pattern"),
    ({"fulfillment_id": "F-12"}, "fulfillment_id_pattern"),
    ({"fulfillment_id": "F-２００１"}, "fulfillment_id_pattern"),
    ({"sku": ""}, "sku_blank"),
    ({"shipped_qty": "0"}, "shipped_qty_not_positive"),
    ({"shipped_qty": "-3"}, "shipped_qty_not_positive"),
    ({"shipped_qty": "2.5"}, "shipped_qty_not_integer"),
    ({"shipped_qty": "many"}, "shipped_qty_not_integer"),
    ({"carrier": "DHL"}, "carrier_not_allowed"),
    ({"carrier": "fedex"}, "carrier_not_allowed"),
    ({"ship_date": None}, "ship_date_missing"),
    ({"ship_date": ""}, "ship_date_missing"),
]


@pytest.mark.parametrize("fields,rule", SHIPMENT_CASES)
def test_shipment_rules(spark, tmp_path, fields, rule):
    _, s, _ = gate_rules(spark, str(tmp_path), shipments=[shipment_line(**fields)])
    assert s == {1: rule}


def test_shipment_optional_fields_and_padding_pass(spark, tmp_path):
    lines = [
        shipment_line(carrier=None),
        shipment_line(order_ref=None, fulfillment_id="F-2002"),
        shipment_line(carrier="UPS ", fulfillment_id=" F-10001170"),
    ]
    _, s, data = gate_rules(spark, str(tmp_path), shipments=lines)
    assert s == {}
    rows = runs.load_shipment_feed(spark, data).collect()
    assert sorted(r["fulfillment_id"] for r in rows) == ["F-10001170", "F-2001", "F-2002"]
    assert {r["carrier"] for r in rows} == {None, "FedEx", "UPS"}


def test_repeated_shipment_id_is_a_warning_not_a_rejection(spark, tmp_path):
    data = write_exports(spark, str(tmp_path), [order_line()], [shipment_line(), shipment_line()])
    assert feeds.gate_shipment_feed(spark, data).count() == 0
    (w,) = feeds.duplicate_shipment_warnings(spark, data).collect()
    assert (w["fulfillment_id"], w["occurrences"], w["warnings"], w["distinct_versions"]) == ("F-2001", 2, 1, 1)


def test_loaded_rows_are_typed_and_cleaned(spark, tmp_path):
    data = write_exports(
        spark,
        str(tmp_path),
        [order_line(order_id=" 0042 ", region="", customer_name="  Acme, \"Quoted\"  ", ordered_qty="+7")],
        [shipment_line(delivery_confirmed=" YES ", order_ref=" 0042", notes="")],
    )
    (o,) = runs.load_order_feed(spark, data).collect()
    assert o["order_id"] == 42 and o["ordered_qty"] == 7
    assert o["region"] is None
    assert o["customer_name"] == '  Acme, "Quoted"  '
    (s,) = runs.load_shipment_feed(spark, data).collect()
    assert s["delivery_confirmed"] is True
    assert s["order_ref"] == " 0042"
    assert s["notes"] is None


def test_rejecting_load_names_rules_and_keeps_previous_table(spark, tmp_path):
    good = write_exports(spark, str(tmp_path), [order_line()], [shipment_line()])
    wh = str(tmp_path / "wh")
    runs.load_feeds(spark, good, wh, reject=True)
    bad = write_exports(
        spark,
        str(tmp_path),
        [order_line(), order_line(ordered_qty="0"), order_line(region="PACIFIC"), order_line(region="west")],
        [shipment_line()],
    )
    with pytest.raises(FeedRejected) as err:
        runs.load_feeds(spark, bad, wh, reject=True)
    message = str(err.value)
    assert "ordered_qty_not_positive on 1 lines, first at file 1 line 2" in message
    assert "region_not_allowed on 2 lines, first at file 1 line 3" in message
    assert runs.Warehouse(wh).raw(spark, "orders").count() == 1


def test_quarantining_load_replaces_whole_table(spark, tmp_path):
    data = write_exports(spark, str(tmp_path), [order_line(), order_line(order_id="")], [shipment_line()])
    wh = str(tmp_path / "wh")
    for _ in range(2):
        report = {r["feed"]: r for r in runs.load_feeds_report(spark, data, wh).collect()}
    assert report["orders"]["lines_loaded"] == 1
    assert report["orders"]["lines_quarantined"] == 1
    assert report["orders"]["lines_read"] == 2
    assert runs.Warehouse(wh).raw(spark, "orders").count() == 1
    assert [r["rule"] for r in runs.Warehouse(wh).quarantine(spark, "orders").collect()] == ["order_id_blank"]


def test_raw_contract(spark, tmp_path):
    from fillwise.operators.validation import RAW_ORDERS_CONTRACT, ContractError, enforce_contract

    data = write_exports(spark, str(tmp_path), [order_line()], [shipment_line()])
    rows = feeds.enforce_raw_contract(spark, data).collect()
    assert len(rows) == 19 and all(r["passed"] for r in rows)
    raw = runs.load_order_feed(spark, data)
    with pytest.raises(ContractError, match="undeclared column extra"):
        enforce_contract(raw.withColumn("extra", raw.order_id), "raw_orders", RAW_ORDERS_CONTRACT)
    with pytest.raises(ContractError, match="ordered_qty is string"):
        enforce_contract(
            raw.withColumn("ordered_qty", raw.ordered_qty.cast("string")), "raw_orders", RAW_ORDERS_CONTRACT
        )


def test_loading_one_feed_leaves_the_other_raw_table_unchanged(spark, tmp_path):
    first = write_exports(spark, str(tmp_path), [order_line()], [shipment_line(), shipment_line(fulfillment_id="F-2002")])
    wh = str(tmp_path / "wh")
    runs.load_feeds_report(spark, first, wh)
    second = write_exports(spark, str(tmp_path), [order_line(), order_line(order_id="1002")], [shipment_line()])
    (row,) = runs.load_feeds_report(spark, second, wh, feeds=("orders",)).collect()
    assert row["feed"] == "orders" and row["lines_loaded"] == 2
    assert runs.Warehouse(wh).raw(spark, "orders").count() == 2
    assert runs.Warehouse(wh).raw(spark, "fulfillment").count() == 2
    with pytest.raises(ValueError, match="non-empty subset"):
        runs.load_feeds_report(spark, second, wh, feeds=("invoices",))


def test_fulfillment_id_digits_is_a_parameter(spark, tmp_path):
    from fillwise.operators.audits import malformed_fulfillment_ids

    lines = spark.createDataFrame(
        [(1, 1, "F-123"), (1, 2, "F-1234"), (1, 3, "F-12345")], "file_id bigint, line_no bigint, fulfillment_id string"
    )
    assert [r["line_no"] for r in malformed_fulfillment_ids(lines).collect()] == [1]
    assert sorted(r["line_no"] for r in malformed_fulfillment_ids(lines, min_digits=5).collect()) == [1, 2]


def test_late_arriving_lines_and_lateness_parameter(spark, tmp_path):
    import datetime as dt

    from fillwise.sources.exports import FULFILLMENT_COLUMNS, ORDER_COLUMNS

    files = [
        (1, "orders", "o.csv", dt.datetime(2025, 1, 1, 6), list(ORDER_COLUMNS)),
        (2, "fulfillment", "f.csv", dt.datetime(2025, 1, 20, 6, 30), list(FULFILLMENT_COLUMNS)),
    ]
    shipments = [
        shipment_line(fulfillment_id="F-0001", ship_date="2025-01-10"),
        shipment_line(fulfillment_id=" F-0002", ship_date="2025-1-14"),
        shipment_line(fulfillment_id="F-0003", ship_date="01/05/2025"),
    ]
    data = write_exports(spark, str(tmp_path), [order_line()], shipments, files)
    late = {r["fulfillment_id"]: r["days_late"] for r in feeds.late_arriving_shipments(spark, data).collect()}
    assert late == {"F-0001": 10}
    late5 = {r["fulfillment_id"]: r["days_late"] for r in feeds.late_arriving_shipments(spark, data, 5).collect()}
    assert late5 == {"F-0001": 10, "F-0002": 6}
