"""The declared data tests over relations with faults planted in them."""

import pytest

from fillwise.operators import quality
from fillwise.plans import checks
from fillwise.sources import publish_layers, read_table
from tests.builders import order_line, shipment_line, write_exports

# Made-up relations: the first row of each is sound, the others have what a test looks for.
RELATIONS = {
    "raw_orders": (
        "order_id long, customer_code string, product_code string, ordered_qty long, order_date string",
        [(1, "C", "P", 1, "2025-01-01"), (1, None, None, None, None), (None, "C", "P", 1, "2025-01-01")],
    ),
    "raw_fulfillment": ("fulfillment_id string, sku string, shipped_qty long", [("F", "P", 1), (None, None, None)]),
    "stg_orders": (
        "order_id long, customer_code string, product_code string, canonical_sku string, ordered_qty long, "
        "order_date string, region string",
        [(1, "C", "P", "P", 1, "d", "WEST"), (None, None, None, None, None, None, None), (2, "C", "P", "P", 1, "d", "MOON"),
         (3, "C", "P", "P", 1, "d", "MOON"), (3, "C", "P", "P", 1, "d", "west")],
    ),
    "stg_fulfillment": (
        "fulfillment_id string, raw_sku string, canonical_sku string, shipped_qty long, ship_date string, carrier string",
        [("F", "P", "P", 1, "d", "UPS"), ("F", "P", "P", 1, "d", "Bike"), (None, None, None, None, None, None)],
    ),
    "int_order_match_map": ("match_type string", [("direct",), ("guessed",), (None,)]),
    "int_orders_fulfillment_joined": ("match_type string, fill_qty long", [("direct", 1), ("other", None), (None, None)]),
    "mart_fill_rate": (
        "fill_rate_id string, product_code string, region string, total_ordered_qty long, total_shipped_qty long, "
        "fill_rate_pct double",
        [("a", "P", "WEST", 1, 1, 1.0), ("a", "P", "WEST", 1, 1, -0.5), ("b", None, None, None, None, 1.5), (None,) * 6],
    ),
    "mart_unfulfilled_orders": (
        "order_id long, qty_at_risk long, customer_code string, product_code string, region string",
        [(1, 5, "C", "P", "WEST"), (2, 0, "C", "P", "WEST"), (2, -3, "C", "P", "WEST"), (None,) * 5],
    ),
    "mart_unmatched_fulfillments": (
        "fulfillment_id string, sku string, shipped_qty long, volume_at_risk long",
        [("F", "P", 1, 1), ("G", "P", 1, 1), ("G", None, None, None), (None, "P", 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def relations(spark):
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in RELATIONS.items()}


def observed(report):
    return {(r.relation, r.column_name, r.check_name): r.observed for r in report.collect()}


def test_every_declared_test_finds_its_planted_fault(relations):
    report = observed(quality.quality_report(relations))
    assert len(report) == 51 and all(report.values())
    assert report == {
        **observed(quality.not_null_checks(relations)),
        **observed(quality.unique_checks(relations)),
        **observed(quality.accepted_values_checks(relations)),
        **observed(quality.fill_rate_bounds_checks(relations["mart_fill_rate"])),
        **observed(quality.qty_at_risk_check(relations["mart_unfulfilled_orders"])),
    }
    assert report["stg_orders", "region", "accepted_values"] == 2  # MOON and west, each once
    assert report["stg_fulfillment", "carrier", "accepted_values"] == 1
    assert report["mart_fill_rate", "fill_rate_pct", "no_negative_fill_rate"] == 1
    assert report["mart_fill_rate", "fill_rate_pct", "fill_rate_not_above_one"] == 1
    assert report["mart_unfulfilled_orders", "qty_at_risk", "qty_at_risk_positive"] == 2


def test_unique_values_are_counted_in_one_wide_shuffle(relations):
    report = quality.unique_checks(relations)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert observed(report) == {
        (relation, column, "unique"): sum(
            row["count"] > 1 and row[column] is not None for row in relations[relation].groupBy(column).count().collect()
        )
        for relation, column in quality.UNIQUE_TESTS
    }
    none = quality.unique_checks({name: df.limit(0) for name, df in relations.items()}).collect()
    assert [(r.observed, r.passed) for r in none] == [(0, True)] * 6


def test_run_checks_count_missing_keys_and_empty_tables(relations):
    names = ("raw_orders", "raw_fulfillment", "stg_orders", "stg_fulfillment")
    report = quality.run_checks(relations["raw_orders"].limit(0), *(relations[n] for n in names[1:])).collect()
    found = {(r.relation, r.check_name): (r.observed, r.passed) for r in report}
    assert found == {
        ("raw_orders", "raw_row_count"): (0, False),
        ("raw_fulfillment", "raw_row_count"): (2, True),
        ("stg_orders", "no_null_key"): (1, False),
        ("stg_fulfillment", "no_null_key"): (1, False),
    }


def test_the_report_saves_which_relations_are_blocked(spark, tmp_path):
    data = write_exports(spark, str(tmp_path), [order_line(order_id="1")] * 2, [shipment_line(order_ref="1")])
    report = checks.quality_report(spark, data, str(tmp_path / "wh"))
    assert report.count() == 51
    blocked = {r.relation: r.blocked_by for r in read_table(spark, f"{tmp_path}/wh/models/blocked_relations").collect()}
    assert "raw_orders.order_id.unique" in blocked["mart_fill_rate"] and blocked["stg_fulfillment"] == []


def test_a_failed_relation_leaves_the_whole_earlier_set_published(spark, tmp_path):
    names = [("marts", "first_of_set"), ("marts", "second_of_set")]
    publish_layers(spark, {n: spark.range(2) for n in names}, location=str(tmp_path))
    broken = spark.range(9).selectExpr("if(id = 8, raise_error('made to fail'), id) AS id")
    with pytest.raises(Exception, match="made to fail"):
        publish_layers(spark, {names[0]: spark.range(5), names[1]: broken}, location=str(tmp_path))
    assert [spark.table(".".join(n)).count() for n in names] == [2, 2]
