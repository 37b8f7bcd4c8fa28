"""Data tests counted file by file against the same tests over all rows."""

from pyspark.sql import functions as F

from fillwise.operators import delivery_checks, quality

# Made-up staged orders: file 1 is sound; files 2 and 3 share an unknown region and lack values.
ROWS = [
    (1, 1, "C", "P", "P", 1, "d", "WEST"),
    (2, 2, "C", None, None, 1, "d", "MOON"),
    (2, None, "C", "P", "P", 1, None, "MARS"),
    (3, 3, None, "P", "P", None, "d", "MOON"),
    (3, None, "C", "P", "P", 1, "d", None),
]
SCHEMA = (
    "file_id long, order_id long, customer_code string, product_code string, canonical_sku string, "
    "ordered_qty long, order_date string, region string"
)


def outcomes(report):
    return {(r.relation, r.column_name, r.check_name): (r.observed, r.passed) for r in report.collect()}


def test_faults_of_files_add_up_to_a_full_run(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    parts = [delivery_checks.file_faults(rows.where(F.col("file_id") == i), "stg_orders") for i in (1, 2, 3)]
    faults = parts[0].unionByName(parts[1]).unionByName(parts[2])
    tests = [quality.not_null(c) for c in quality.NOT_NULL_TESTS["stg_orders"]]
    tests += quality.accepted_value_tests()["stg_orders"]
    tests.append(quality.count_where("no_null_key", "order_id", F.col("order_id").isNull()))
    whole = outcomes(quality.aggregate_checks(rows, "stg_orders", tests))
    combined = outcomes(delivery_checks.combined_report(faults))
    assert {k: v for k, v in combined.items() if k[0] == "stg_orders"} == whole
    assert whole["stg_orders", "region", "accepted_values"] == (2, False)
    files = spark.createDataFrame([(1, "orders"), (2, "orders"), (4, "fulfillment")], "file_id long, feed string")
    report = delivery_checks.report_by_file(files, faults)
    found = {(r.file_id, r.column_name, r.check_name): r.observed for r in report.where("observed > 0").collect()}
    assert found == {
        (2, "order_id", "not_null"): 1,
        (2, "order_id", "no_null_key"): 1,
        (2, "product_code", "not_null"): 1,
        (2, "canonical_sku", "not_null"): 1,
        (2, "order_date", "not_null"): 1,
        (2, "region", "accepted_values"): 2,
    }
    assert {r.relation for r in report.where("file_id = 4").collect()} == {"raw_fulfillment"}
