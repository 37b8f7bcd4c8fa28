"""Data-quality checks on the models.

A check reports ``(check_name, relation, column_name, severity, observed,
passed)``. Checks over the same relation share one aggregate (NULL counts,
out-of-list values, range violations); all uniqueness tests share one grouped
count. Every check is reported whether it passes or not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fillwise.operators.matching import MATCH_TYPES
from fillwise.operators.validation import CARRIERS, DEFAULT_REGION, REGIONS

CHECK_SCHEMA = (
    "check_name string, relation string, column_name string, severity string, "
    "observed bigint, passed boolean"
)
ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class AggCheck:
    """A check answered by one aggregate expression over its relation."""

    check_name: str
    column_name: str | None
    observed: Column
    severity: str = ERROR


def not_null(column: str) -> AggCheck:
    """Rows where ``column`` is NULL."""
    return AggCheck("not_null", column, F.count_if(F.col(column).isNull()))


def accepted_values(column: str, values, where: Column | None = None) -> AggCheck:
    """Distinct values outside ``values``; NULL passes; optional row filter."""
    outside = ~F.col(column).isin(*values)
    if where is not None:
        outside = where & outside
    return AggCheck(
        "accepted_values", column, F.count_distinct(F.when(outside, F.col(column)))
    )


def count_where(check_name: str, column: str, condition: Column, severity: str = ERROR) -> AggCheck:
    """Rows meeting ``condition`` (a violation)."""
    return AggCheck(check_name, column, F.count_if(condition), severity)


def row_count(check_name: str = "raw_row_count") -> AggCheck:
    """Row count; passes when the relation is not empty."""
    return AggCheck(check_name, None, F.count(F.lit(1)))


def aggregate_checks(df: DataFrame, relation: str, checks: list[AggCheck]) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregate; one row per check.

    A check passes when its observed count is 0, except ``raw_row_count``,
    which passes when it is above 0.
    """
    values = df.agg(*[c.observed.cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)])
    stacked = F.stack(
        F.lit(len(checks)),
        *[
            part
            for i, c in enumerate(checks)
            for part in (
                F.lit(c.check_name),
                F.lit(c.column_name).cast("string"),
                F.lit(c.severity),
                F.col(f"c{i}"),
            )
        ],
    ).alias("check_name", "column_name", "severity", "observed")
    return values.select(stacked).select(
        "check_name",
        F.lit(relation).alias("relation"),
        "column_name",
        "severity",
        "observed",
        F.when(F.col("check_name") == "raw_row_count", F.col("observed") > 0)
        .otherwise(F.col("observed") == 0)
        .alias("passed"),
    )


# Declared not-null tests per relation.
NOT_NULL_TESTS = {
    "raw_orders": ("order_id", "customer_code", "product_code", "ordered_qty", "order_date"),
    "raw_fulfillment": ("fulfillment_id", "sku", "shipped_qty"),
    "stg_orders": (
        "order_id",
        "customer_code",
        "product_code",
        "canonical_sku",
        "ordered_qty",
        "order_date",
        "region",
    ),
    "stg_fulfillment": ("fulfillment_id", "raw_sku", "canonical_sku", "shipped_qty", "ship_date"),
    "int_order_match_map": ("match_type",),
    "int_orders_fulfillment_joined": ("match_type", "fill_qty"),
    "mart_fill_rate": (
        "fill_rate_id",
        "product_code",
        "region",
        "total_ordered_qty",
        "total_shipped_qty",
        "fill_rate_pct",
    ),
    "mart_unfulfilled_orders": ("order_id", "qty_at_risk", "customer_code", "product_code", "region"),
    "mart_unmatched_fulfillments": ("fulfillment_id", "sku", "shipped_qty", "volume_at_risk"),
}

# Declared uniqueness tests: (relation, column).
UNIQUE_TESTS = (
    ("raw_orders", "order_id"),
    ("stg_orders", "order_id"),
    ("stg_fulfillment", "fulfillment_id"),
    ("mart_fill_rate", "fill_rate_id"),
    ("mart_unfulfilled_orders", "order_id"),
    ("mart_unmatched_fulfillments", "fulfillment_id"),
)


def accepted_value_tests() -> dict[str, list[AggCheck]]:
    """Declared accepted-value tests per relation."""
    return {
        "stg_orders": [accepted_values("region", (*REGIONS, DEFAULT_REGION))],
        "stg_fulfillment": [
            accepted_values("carrier", CARRIERS, where=F.col("carrier").isNotNull())
        ],
        "int_order_match_map": [accepted_values("match_type", MATCH_TYPES)],
        "int_orders_fulfillment_joined": [accepted_values("match_type", MATCH_TYPES)],
    }


def fill_rate_bounds() -> list[AggCheck]:
    """No negative rate (error); no rate above 1.0 (warning only)."""
    rate = F.col("fill_rate_pct")
    return [
        count_where("no_negative_fill_rate", "fill_rate_pct", rate < 0),
        count_where("fill_rate_not_above_one", "fill_rate_pct", rate > 1.0, WARN),
    ]


def qty_at_risk_positive() -> list[AggCheck]:
    """Every unfulfilled order carries a positive quantity at risk (NULL not counted)."""
    return [count_where("qty_at_risk_positive", "qty_at_risk", F.col("qty_at_risk") <= 0)]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_checks(relations: dict[str, DataFrame]) -> DataFrame:
    """The declared not-null tests, one aggregate per relation."""
    return _union(
        [
            aggregate_checks(relations[rel], rel, [not_null(c) for c in cols])
            for rel, cols in NOT_NULL_TESTS.items()
        ]
    )


def unique_checks(relations: dict[str, DataFrame]) -> DataFrame:
    """The declared uniqueness tests: distinct non-NULL values that occur on more than one row."""
    return repeated_values(relations, UNIQUE_TESTS)


def repeated_values(relations: dict[str, DataFrame], keys: tuple[tuple[str, str], ...]) -> DataFrame:
    """One uniqueness check for each (relation, column) of ``keys``, counted together.

    The values of all columns go through one shuffle, each with the number of
    its test and nothing else of its row. Whole numbers stay numbers there;
    other values are compared as text.
    """
    values = []
    for test, (relation, column) in enumerate(keys):
        df = relations[relation].where(F.col(column).isNotNull())
        whole = isinstance(df.schema[column].dataType, IntegralType)
        values.append(
            df.select(
                F.lit(test).alias("test"),
                (F.col(column) if whole else F.lit(None)).cast("bigint").alias("number"),
                (F.lit(None) if whole else F.col(column)).cast("string").alias("text"),
            )
        )
    repeated = _union(values).groupBy("test", "number", "text").count().where("count > 1")
    checks = [
        F.struct(
            F.lit("unique").alias("check_name"),
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.lit(ERROR).alias("severity"),
            F.count_if(F.col("test") == test).alias("observed"),
        )
        for test, (relation, column) in enumerate(keys)
    ]
    return (
        repeated.agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .withColumn("passed", F.col("observed") == 0)
    )


def accepted_values_checks(relations: dict[str, DataFrame]) -> DataFrame:
    """The declared accepted-value tests."""
    return _union(
        [aggregate_checks(relations[rel], rel, checks) for rel, checks in accepted_value_tests().items()]
    )


def fill_rate_bounds_checks(fill_rate: DataFrame) -> DataFrame:
    return aggregate_checks(fill_rate, "mart_fill_rate", fill_rate_bounds())


def qty_at_risk_check(unfulfilled: DataFrame) -> DataFrame:
    return aggregate_checks(unfulfilled, "mart_unfulfilled_orders", qty_at_risk_positive())


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """Every declared model test, one aggregate per relation plus one for all unique keys.

    Not-null, accepted-value and range tests of a relation share its
    aggregate, so each relation is scanned once for them.
    """
    per_relation: dict[str, list[AggCheck]] = {}
    for rel, cols in NOT_NULL_TESTS.items():
        per_relation.setdefault(rel, []).extend(not_null(c) for c in cols)
    for rel, checks in accepted_value_tests().items():
        per_relation.setdefault(rel, []).extend(checks)
    per_relation["mart_fill_rate"].extend(fill_rate_bounds())
    per_relation["mart_unfulfilled_orders"].extend(qty_at_risk_positive())
    frames = [aggregate_checks(relations[rel], rel, checks) for rel, checks in per_relation.items()]
    return _union([*frames, unique_checks(relations)])


# Relations each model is built from.
UPSTREAM = {
    "raw_orders": (),
    "raw_fulfillment": (),
    "stg_orders": ("raw_orders",),
    "stg_fulfillment": ("raw_fulfillment",),
    "int_order_match_map": ("stg_orders", "stg_fulfillment"),
    "int_orders_fulfillment_joined": ("int_order_match_map", "stg_orders", "stg_fulfillment"),
    "mart_fill_rate": ("int_orders_fulfillment_joined",),
    "mart_unfulfilled_orders": ("int_orders_fulfillment_joined",),
    "mart_unmatched_fulfillments": ("int_orders_fulfillment_joined",),
}


def ancestors(relation: str) -> set[str]:
    seen: set[str] = set()
    todo = list(UPSTREAM.get(relation, ()))
    while todo:
        r = todo.pop()
        if r not in seen:
            seen.add(r)
            todo.extend(UPSTREAM.get(r, ()))
    return seen


def withheld_relations(failed_error_relations: set[str]) -> set[str]:
    """Relations built downstream of a relation with a failed error-severity test.

    A relation's own failing test does not withhold it: it has been built
    when its tests run; what depends on it is withheld.
    """
    return {rel for rel in UPSTREAM if ancestors(rel) & failed_error_relations}


def failed_error_relations(report_rows) -> set[str]:
    """Relations with a failed error-severity test, from collected report rows."""
    return {r["relation"] for r in report_rows if r["severity"] == ERROR and not r["passed"]}


def blocked_relations(report: DataFrame) -> DataFrame:
    """Each built relation with the failed error tests upstream of it, which keep it from being published.

    ``blocked_by`` lists relation.column.check in ascending order. A relation's
    own tests and warnings never block it.
    """
    built = [(r, u) for r, direct in UPSTREAM.items() if direct for u in sorted(ancestors(r))]
    pairs = report.sparkSession.createDataFrame(built, "built string, relation string")
    failed = report.where((F.col("severity") == ERROR) & ~F.col("passed")).select(
        "relation", F.concat_ws(".", "relation", "column_name", "check_name").alias("test")
    )
    return (
        pairs.join(failed, "relation", "left")
        .groupBy(F.col("built").alias("relation"))
        .agg(F.array_sort(F.collect_set("test")).alias("blocked_by"))
        .select("relation", (F.size("blocked_by") > 0).alias("blocked"), "blocked_by")
    )


def run_checks(
    raw_orders: DataFrame,
    raw_fulfillment: DataFrame,
    stg_orders: DataFrame,
    stg_fulfillment: DataFrame,
) -> DataFrame:
    """The four run checks: raw tables not empty, staged keys never NULL."""
    return _union(
        [
            aggregate_checks(raw_orders, "raw_orders", [row_count()]),
            aggregate_checks(raw_fulfillment, "raw_fulfillment", [row_count()]),
            aggregate_checks(
                stg_orders, "stg_orders", [count_where("no_null_key", "order_id", F.col("order_id").isNull())]
            ),
            aggregate_checks(
                stg_fulfillment,
                "stg_fulfillment",
                [count_where("no_null_key", "fulfillment_id", F.col("fulfillment_id").isNull())],
            ),
        ]
    )
