"""CSV feed reading, header checks and publishing."""

import datetime as dt

import pytest

from fillwise.plans import feeds, runs
from fillwise.sources import (
    HeaderError,
    publish_layers,
    read_fulfillment_csv,
    read_orders_csv,
    read_table,
    replace_table,
)
from fillwise.sources.exports import FULFILLMENT_COLUMNS, ORDER_COLUMNS
from tests.builders import order_line, shipment_line, write_exports
from tests.compare import spark_rows


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_orders_csv_binds_columns_by_header_name(spark, tmp_path):
    # Made-up feed files: one in declared order, one reordered with an extra column.
    a = write(
        tmp_path / "a.csv",
        ",".join(ORDER_COLUMNS) + "\n"
        '1001,CU-00041877,"Acme, ""The"" Corp",MSH-207-LG,"Graft\nsecond line",5,2024-01-15,,SOUTH,REP-12\n',
    )
    header = ["region", "order_id", "export_batch"] + [c for c in ORDER_COLUMNS if c not in ("region", "order_id")]
    b = write(
        tmp_path / "b.csv",
        ",".join(header) + "\n" + "WEST,1002,B7,CUST-002,Beta,AB-1,Desc,3,1/5/2024,,REP-1\n",
    )
    rows = {r["order_id"]: r for r in read_orders_csv(spark, [a, b]).collect()}
    assert rows["1001"]["customer_name"] == 'Acme, "The" Corp'
    assert rows["1001"]["product_description"] == "Graft\nsecond line"
    assert rows["1001"]["requested_ship_date"] is None
    assert rows["1002"]["region"] == "WEST" and rows["1002"]["customer_code"] == "CUST-002"


def test_fulfillment_csv_tolerates_missing_flag_column_only(spark, tmp_path):
    cols = [c for c in FULFILLMENT_COLUMNS if c != "delivery_confirmed"]
    ok = write(tmp_path / "f.csv", ",".join(cols) + "\nF-2001,1001,ACC-1,MSH207LG,5,2024-01-20,FedEx,\n")
    (row,) = read_fulfillment_csv(spark, ok).collect()
    assert row["delivery_confirmed"] is None and row["fulfillment_id"] == "F-2001"
    bad_cols = [c for c in cols if c != "sku"]
    bad = write(tmp_path / "g.csv", ",".join(bad_cols) + "\nF-2001,1001,ACC-1,5,2024-01-20,FedEx,\n")
    with pytest.raises(HeaderError, match="g.csv lacks required columns: sku"):
        read_fulfillment_csv(spark, bad)


def test_header_check_and_scan_failure(spark, tmp_path):
    files = [
        (1, "orders", "o.csv", dt.datetime(2025, 1, 1), list(ORDER_COLUMNS) + ["export_batch"]),
        (2, "fulfillment", "f.csv", dt.datetime(2025, 1, 1), [c for c in FULFILLMENT_COLUMNS if c != "delivery_confirmed"]),
        (3, "orders", "bad.csv", dt.datetime(2025, 1, 2), [c for c in ORDER_COLUMNS if c != "region"]),
    ]
    data = write_exports(spark, str(tmp_path), [order_line()], [shipment_line(file_id=2, delivery_confirmed="yes")], files)
    report = {r["file_id"]: r for r in feeds.check_feed_headers(spark, data).collect()}
    assert report[1]["extra"] == ["export_batch"] and report[1]["accepted"]
    assert report[2]["missing"] == [] and report[2]["accepted"]
    assert report[3]["missing"] == ["region"] and not report[3]["accepted"]
    with pytest.raises(HeaderError, match="bad.csv"):
        feeds.scan_order_export(spark, data)
    # A file without the flag column reads it as NULL on every line.
    (line,) = feeds.scan_shipment_export(spark, data).collect()
    assert line["delivery_confirmed"] is None


def test_publish_layers_replaces_and_counts(spark, tmp_path):
    df1 = spark.range(3).withColumnRenamed("id", "x")
    df2 = spark.range(5).withColumnRenamed("id", "x")
    loc = str(tmp_path / "pub")
    publish_layers(spark, {("staging", "t1"): df1}, location=loc)
    out = publish_layers(spark, {("staging", "t1"): df2}, location=loc).collect()
    assert [(r["namespace"], r["relation"], r["row_count"]) for r in out] == [("staging", "t1", 5)]
    assert spark.table("staging.t1").count() == 5
    durable = publish_layers(spark, {("marts", "t2"): df1}, durable=True).collect()
    assert durable[0]["row_count"] == 3 and spark.table("marts.t2").count() == 3


def test_daily_run_reports_55_checks_and_rerun_changes_nothing(spark, tmp_path, sf_small):
    wh = str(tmp_path / "wh")
    first = spark_rows(runs.daily_reconciliation_run(spark, sf_small, wh))
    raw = spark_rows(runs.Warehouse(wh).raw(spark, "fulfillment"))
    again = runs.daily_reconciliation_run(spark, sf_small, wh)
    assert spark_rows(again) == first and sum(first.values()) == 55
    assert spark_rows(runs.Warehouse(wh).raw(spark, "fulfillment")) == raw
    checks = {(r["check_name"], r["relation"], r["column_name"]): r for r in again.collect()}
    assert checks[("raw_row_count", "raw_orders", None)]["passed"]
    assert checks[("fill_rate_not_above_one", "mart_fill_rate", "fill_rate_pct")]["severity"] == "warn"
    assert spark.catalog.tableExists("staging.stg_fulfillment")


def test_build_withholds_relations_below_a_failed_test(spark, tmp_path):
    orders = [order_line(order_id="1"), order_line(order_id="1")]
    data = write_exports(spark, str(tmp_path), orders, [shipment_line(order_ref="1")])
    spark.sql("DROP VIEW IF EXISTS marts.mart_fill_rate")
    runs.build_reconciliation_models(spark, data)
    assert not spark.catalog.tableExists("marts.mart_fill_rate")


def test_relations_switch_between_view_and_table(spark):
    for rows, durable in enumerate([True, True, False, False, True], start=1):
        out = publish_layers(spark, {("marts", "switching"): spark.range(rows)}, durable=durable).first()
        assert out["row_count"] == spark.table("marts.switching").count() == rows


def test_failed_write_leaves_the_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(9).selectExpr("if(id = 8, raise_error('made to fail'), id) AS id"), path)
    assert read_table(spark, path).count() == 3
    replace_table(spark.range(4), path)
    assert read_table(spark, path).count() == 4


def test_every_bad_file_is_named(spark, tmp_path):
    bad = [(i, "orders", f"bad-{i:02d}.csv", None, ["order_id"]) for i in range(1, 13)]
    data = write_exports(spark, str(tmp_path), [order_line()], [], bad)
    with pytest.raises(HeaderError) as error:
        feeds.scan_order_export(spark, data)
    assert all(f"bad-{i:02d}.csv" in str(error.value) for i in range(1, 13))


def test_replaced_tables_are_written_with_the_closer_compression(spark, tmp_path):
    replace_table(spark.range(10), str(tmp_path / "t"))
    files = read_table(spark, str(tmp_path / "t")).inputFiles()
    assert files and all(".zstd." in f for f in files)
