"""Load rules for the two feeds, the gates built on them, and raw-table contracts.

A rule is a named condition that a line breaks. Rules are checked in a fixed
order and each line is charged with the first rule it breaks, so one scan of
the lines answers every rule at once; nothing about a line depends on any
other line, so the check is a narrow projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.functions import (
    blank_to_null,
    empty_to_null,
    normalize_date,
    parse_flag,
    strict_long,
)

# Regions an order may name on input (exact, case-sensitive).
REGIONS = ("SOUTH", "NORTHEAST", "MIDWEST", "WEST", "SOUTHEAST")
# Region given to staged orders that name none; valid only after staging.
DEFAULT_REGION = "UNKNOWN"
# Carriers a shipment may name (exact, case-sensitive).
CARRIERS = ("FedEx", "UPS")
# Fewest digits after "F-" in a fulfillment id.
FULFILLMENT_ID_DIGITS = 4


def fulfillment_id_pattern(min_digits: int = FULFILLMENT_ID_DIGITS) -> str:
    return rf"^F-[0-9]{{{min_digits},}}$"


@dataclass(frozen=True)
class Rule:
    """A load rule: ``broken`` is true (never NULL) on lines that break it."""

    name: str
    broken: Column


class FeedRejected(ValueError):
    """A feed broke load rules; the message names each rule with its lowest key."""


def _is(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# Cleaned fields computed once per line before the rules read them, so each
# regular expression runs once per field however many rules use it.
ORDER_FIELDS = {
    "_order_id": lambda: blank_to_null("order_id"),
    "_customer_code": lambda: blank_to_null("customer_code"),
    "_product_code": lambda: blank_to_null("product_code"),
    "_qty": lambda: strict_long("ordered_qty"),
    "_order_date": lambda: blank_to_null("order_date"),
    "_requested": lambda: blank_to_null("requested_ship_date"),
    "_region": lambda: blank_to_null("region"),
}
ORDER_PARSED = {
    "_order_id_long": lambda: strict_long(F.col("_order_id"), strip=False),
    "_order_date_parsed": lambda: normalize_date(F.col("_order_date")),
    "_requested_parsed": lambda: normalize_date(F.col("_requested")),
}
SHIPMENT_FIELDS = {
    "_fulfillment_id": lambda: blank_to_null("fulfillment_id"),
    "_sku": lambda: blank_to_null("sku"),
    "_qty": lambda: strict_long("shipped_qty"),
    "_carrier": lambda: blank_to_null("carrier"),
}


def _with_fields(lines: DataFrame, *stages: dict) -> DataFrame:
    for stage in stages:
        lines = lines.withColumns({name: make() for name, make in stage.items()})
    return lines


def prepare_order_lines(lines: DataFrame) -> DataFrame:
    """Orders lines with their cleaned and parsed fields as ``_``-prefixed columns."""
    return _with_fields(lines, ORDER_FIELDS, ORDER_PARSED)


def prepare_shipment_lines(lines: DataFrame) -> DataFrame:
    """Shipment lines with their cleaned fields as ``_``-prefixed columns."""
    return _with_fields(lines, SHIPMENT_FIELDS)


def order_rules() -> list[Rule]:
    """Load rules of the orders feed, in order, over :func:`prepare_order_lines` columns."""
    qty = F.col("_qty")
    order_date = F.col("_order_date")
    requested = F.col("_requested")
    region = F.col("_region")
    return [
        Rule("order_id_blank", F.col("_order_id").isNull()),
        Rule("order_id_not_integer", F.col("_order_id_long").isNull()),
        Rule("customer_code_blank", F.col("_customer_code").isNull()),
        Rule("product_code_blank", F.col("_product_code").isNull()),
        Rule("ordered_qty_not_integer", qty.isNull()),
        Rule("ordered_qty_not_positive", _is(qty <= 0)),
        Rule("order_date_format", order_date.isNotNull() & F.col("_order_date_parsed").isNull()),
        Rule(
            "requested_ship_date_format",
            requested.isNotNull() & F.col("_requested_parsed").isNull(),
        ),
        Rule("region_not_allowed", region.isNotNull() & ~_is(region.isin(*REGIONS))),
        Rule("order_date_blank", order_date.isNull()),
    ]


def shipment_rules(min_digits: int = FULFILLMENT_ID_DIGITS) -> list[Rule]:
    """Load rules of the fulfillment feed, in order, over :func:`prepare_shipment_lines` columns.

    A repeated fulfillment_id is not a violation; it is reported as a warning.
    """
    fid = F.col("_fulfillment_id")
    carrier = F.col("_carrier")
    qty = F.col("_qty")
    ship_date = F.col("ship_date")
    return [
        Rule("fulfillment_id_blank", fid.isNull()),
        Rule("fulfillment_id_pattern", ~_is(fid.rlike(fulfillment_id_pattern(min_digits)))),
        Rule("sku_blank", F.col("_sku").isNull()),
        Rule("shipped_qty_not_integer", qty.isNull()),
        Rule("shipped_qty_not_positive", _is(qty <= 0)),
        Rule("carrier_not_allowed", carrier.isNotNull() & ~_is(carrier.isin(*CARRIERS))),
        Rule("ship_date_missing", ship_date.isNull() | (ship_date == "")),
    ]


def first_broken_rule(rules: list[Rule]) -> Column:
    """Name of the first rule a line breaks, or NULL when it breaks none.

    The expression reads the task's split id, which makes it
    nondeterministic, so the optimizer keeps filters on the rule above the
    projection that computes it. Otherwise it would push such a filter down
    to the scan with every cleaned field substituted in: each check would
    run once per reference, and before the lines are spread over tasks.
    """
    first = F.coalesce(*[F.when(r.broken, F.lit(r.name)) for r in rules])
    return F.when(F.spark_partition_id() >= 0, first)


def with_rule(lines: DataFrame, rules: list[Rule], name: str = "rule") -> DataFrame:
    """Attach each line's first broken rule (NULL for lines that pass).

    ``lines`` must carry the prepared columns the rules read.
    """
    return lines.withColumn(name, first_broken_rule(rules))


def check_order_lines(lines: DataFrame) -> DataFrame:
    """Orders lines, prepared, with their first broken ``rule``."""
    return with_rule(prepare_order_lines(lines), order_rules())


def check_shipment_lines(lines: DataFrame, min_digits: int = FULFILLMENT_ID_DIGITS) -> DataFrame:
    """Shipment lines, prepared, with their first broken ``rule``."""
    return with_rule(prepare_shipment_lines(lines), shipment_rules(min_digits))


def reject_if_any(violating: DataFrame, feed: str) -> None:
    """Raise :class:`FeedRejected` when any line breaks a rule.

    One aggregate gives, per broken rule, its line count and lowest
    (file_id, line_no); only that summary, one row per rule, reaches the
    driver.
    """
    summary = (
        violating.groupBy("rule")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(F.struct("file_id", "line_no")).alias("first"),
        )
        .orderBy("rule")
        .collect()
    )
    if summary:
        parts = [
            f"{r['rule']} on {r['lines']} lines, first at file {r['first']['file_id']}"
            f" line {r['first']['line_no']}"
            for r in summary
        ]
        raise FeedRejected(f"{feed} feed rejected: " + "; ".join(parts))


def order_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw orders from prepared lines that pass the rules.

    Identifiers, codes, dates and region are stripped (blank becomes NULL);
    the name, description and rep id stay exactly as written; order_id and
    ordered_qty become 64-bit integers. Dates stay text. ``keep`` names
    line columns (such as file_id) carried in front.
    """
    return lines.select(
        *keep,
        F.col("_order_id_long").alias("order_id"),
        F.col("_customer_code").alias("customer_code"),
        empty_to_null("customer_name").alias("customer_name"),
        F.col("_product_code").alias("product_code"),
        empty_to_null("product_description").alias("product_description"),
        F.col("_qty").alias("ordered_qty"),
        F.col("_order_date").alias("order_date"),
        F.col("_requested").alias("requested_ship_date"),
        F.col("_region").alias("region"),
        empty_to_null("rep_id").alias("rep_id"),
    )


def shipment_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw shipments from prepared lines that pass the rules.

    fulfillment_id, sku and carrier are stripped; order_ref, account_id,
    ship_date and notes stay as written; shipped_qty becomes a 64-bit
    integer and delivery_confirmed a three-valued boolean. ``keep`` names
    line columns carried in front.
    """
    return lines.select(
        *keep,
        F.col("_fulfillment_id").alias("fulfillment_id"),
        empty_to_null("order_ref").alias("order_ref"),
        empty_to_null("account_id").alias("account_id"),
        F.col("_sku").alias("sku"),
        F.col("_qty").alias("shipped_qty"),
        empty_to_null("ship_date").alias("ship_date"),
        F.col("_carrier").alias("carrier"),
        parse_flag("delivery_confirmed").alias("delivery_confirmed"),
        empty_to_null("notes").alias("notes"),
    )


# Declared raw-table contracts: (column, type, nullable), in table order.
RAW_ORDERS_CONTRACT = (
    ("order_id", "bigint", False),
    ("customer_code", "string", False),
    ("customer_name", "string", True),
    ("product_code", "string", False),
    ("product_description", "string", True),
    ("ordered_qty", "bigint", False),
    ("order_date", "string", False),
    ("requested_ship_date", "string", True),
    ("region", "string", True),
    ("rep_id", "string", True),
)
RAW_FULFILLMENT_CONTRACT = (
    ("fulfillment_id", "string", False),
    ("order_ref", "string", True),
    ("account_id", "string", True),
    ("sku", "string", False),
    ("shipped_qty", "bigint", False),
    ("ship_date", "string", False),
    ("carrier", "string", True),
    ("delivery_confirmed", "boolean", True),
    ("notes", "string", True),
)


class ContractError(ValueError):
    """A table has an undeclared column or a declared column of another type."""


def check_schema(df: DataFrame, relation: str, contract) -> None:
    """Raise :class:`ContractError` on an undeclared or missing column or another type; reads no data."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = {c: t for c, t, _ in contract}
    faults = [f"undeclared column {c}" for c in actual if c not in declared]
    faults += [f"{c} is {actual[c]}, declared {t}" for c, t in declared.items() if actual.get(c, t) != t]
    faults += [f"missing column {c}" for c in declared if c not in actual]
    if faults:
        raise ContractError(f"{relation} breaks its contract: {'; '.join(faults)}")


def enforce_contract(df: DataFrame, relation: str, contract) -> DataFrame:
    """Check a table against its declared columns, types and nullability.

    Raises :class:`ContractError` on an undeclared column, a missing one or a
    type mismatch (a schema check, no data read). Otherwise returns one row
    per declared column with its NULL count, from a single aggregate;
    ``passed`` is false only for a NOT NULL column holding NULLs.
    """
    check_schema(df, relation, contract)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _, _ in contract])
    rows = F.stack(
        F.lit(len(contract)),
        *[
            part
            for c, t, nullable in contract
            for part in (F.lit(c), F.lit(t), F.lit(nullable), F.col(c))
        ],
    ).alias("column_name", "declared_type", "nullable", "null_count")
    return counts.select(rows).select(
        F.lit(relation).alias("relation"),
        "column_name",
        "declared_type",
        "nullable",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("nullable") | (F.col("null_count") == 0)).alias("passed"),
    )
