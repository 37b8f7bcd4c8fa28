"""Physical plans: no Python in the hot path, no pair explosion, no windows over keys."""

import re

import pytest

from fillwise.plans import feeds, reconcile
from fillwise.plans.models import Feeds, Models

JOBS = [
    ("stage_shipments", reconcile.stage_shipments),
    ("match_map", reconcile.match_map),
    ("reconciled_lines", reconcile.reconciled_lines),
    ("fill_rate_by_sku_region", reconcile.fill_rate_by_sku_region),
    ("inference_candidates", reconcile.inference_candidates),
    ("gate_order_feed", feeds.gate_order_feed),
    # The jobs above read staged relations and links from files; these plans have every step.
    ("match_map in one plan", lambda spark, data_dir: Models.read(spark, data_dir).match_map),
    ("fill_rate_by_sku_region in one plan", lambda spark, data_dir: Models.read(spark, data_dir).fill_rate),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS)
def test_plan_has_no_python_or_pair_explosion(spark, sf_small, name, job):
    plan = plan_of(job(spark, sf_small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plan contains {banned}"


def test_deduplication_is_a_partial_aggregate_not_a_window(spark, sf_small):
    plan = plan_of(reconcile.stage_shipments(spark, sf_small))
    assert "partial_max" in plan and "partial_count" in plan
    assert "Window" not in plan


def test_inference_counts_per_sku_before_joining_shipments(spark, sf_small):
    plan = plan_of(reconcile.inference_candidates(spark, sf_small))
    assert "partial_count(distinct order_id" in plan or "count(distinct order_id" in plan


def test_rule_filter_is_not_pushed_into_the_scan(spark, sf_small):
    df = Feeds.read(spark, sf_small).raw_orders
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "isnull(rule" in optimized.replace(" ", "")


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = feeds.malformed_fulfillment_ids(spark, sf_small)
    plan = plan_of(df)
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,fulfillment_id:string>" in plan or (
        "notes" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_file_filter_of_incremental_loads_reaches_the_scan(spark, sf_small):
    from pyspark.sql import functions as F

    from fillwise.operators.validation import check_order_lines
    from fillwise.plans.models import Feeds, Models

    feeds = Feeds.read(spark, sf_small)
    lines = feeds.order_lines.where(F.col("file_id").isin([1, 2]))
    plan = plan_of(check_order_lines(lines).where(F.col("rule").isNull()))
    assert "PushedFilters: [In(file_id" in plan or "PushedFilters: [IsNotNull(file_id), In(file_id" in plan


def test_cleaning_is_short_enough_for_the_jvm_to_compile(spark, sf_small, capsys):
    """The JVM interprets methods of more than 8000 bytes for ever, which takes several times as long."""
    Models.read(spark, sf_small).stg_orders.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
