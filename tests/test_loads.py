"""Loads from CSV folders, the column contract and the warnings of a load. Rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from fillwise.operators.validation import ContractError
from fillwise.plans import runs
from fillwise.plans.models import Feeds
from fillwise.sources import read_table
from fillwise.sources.exports import FULFILLMENT_COLUMNS, ORDER_COLUMNS
from tests.builders import order_line, shipment_line, write_exports


def csv_file(path, header, *lines):
    path.parent.mkdir(exist_ok=True)
    quoted = [",".join(f'"{line.get(c) or ""}"' for c in header) for line in lines]
    path.write_text("\n".join([",".join(header), *quoted]) + "\n", encoding="utf-8")


def test_folder_of_files_with_their_own_headers(spark, tmp_path):
    backwards = ["batch", *reversed(ORDER_COLUMNS)]
    csv_file(tmp_path / "orders/1.csv", ORDER_COLUMNS, order_line(order_id="11", ordered_qty="2"))
    csv_file(
        tmp_path / "orders/2.csv",
        backwards,
        order_line(order_id="12", ordered_qty="3", customer_name="Two\nlines, one field"),
        order_line(order_id="x"),
    )
    csv_file(tmp_path / "orders/3.csv", backwards)
    no_flag = [c for c in FULFILLMENT_COLUMNS if c != "delivery_confirmed"]
    csv_file(tmp_path / "shipments/4.csv", no_flag, *[shipment_line(shipped_qty="5")] * 3)
    folders = {"orders": str(tmp_path / "orders"), "fulfillment": str(tmp_path / "shipments")}
    report = runs.load_csv_folders(spark, folders, str(tmp_path / "wh"))
    assert sorted(tuple(r) for r in report.collect()) == [
        (1, "orders", 1, 1, 0, 2, None),
        (2, "orders", 2, 1, 1, 3, 2),
        (3, "orders", 0, 0, 0, 0, None),
        (4, "fulfillment", 3, 3, 0, 15, None),
    ]
    loaded = {r.order_id: r for r in runs.Warehouse(f"{tmp_path}/wh").raw(spark, "orders").collect()}
    assert loaded[12].customer_name == "Two\nlines, one field"
    assert loaded[11].region == loaded[12].region == "MIDWEST"
    (bad,) = runs.Warehouse(f"{tmp_path}/wh").quarantine(spark, "orders").collect()
    assert tuple(bad) == (2, 2, "x", "order_id_not_integer")
    warned = read_table(spark, f"{tmp_path}/wh/warnings/fulfillment").collect()
    assert sorted(tuple(r) for r in warned) == [("F-2001", 2), ("F-2001", 3)]


def test_undeclared_column_stops_the_load(spark, tmp_path):
    data = write_exports(spark, str(tmp_path), [order_line()], [shipment_line()])
    wh = runs.Warehouse(str(tmp_path / "wh"))
    feeds = Feeds.read(spark, data)
    runs.load_feed(spark, feeds, "orders", wh)
    feeds.raw_orders = feeds.raw_orders.withColumn("surprise", F.lit(1))
    with pytest.raises(ContractError, match="undeclared column surprise"):
        runs.load_feed(spark, feeds, "orders", wh)
    assert wh.raw(spark, "orders").count() == 1


def test_each_line_is_checked_in_one_write(spark, tmp_path):
    """Raw rows and quarantined lines are parts of one table version, whatever the lines are like."""
    for name, lines in {"good": [order_line()], "bad": [order_line(order_id="")], "none": []}.items():
        data = write_exports(spark, str(tmp_path), lines, [])
        wh, (result,) = runs.load_feeds(spark, data, str(tmp_path / "wh"), ("orders",))
        assert (result.lines_loaded, result.lines_quarantined) == (int(name == "good"), int(name == "bad"))
        assert (wh.raw(spark, "orders").count(), wh.quarantine(spark, "orders").count()) == (
            result.lines_loaded, result.lines_quarantined
        )
