"""Line-level audits of the export feeds and tallies of their spellings.

Each audit is a projection over the export lines (no shuffle) or a grouped
count with partial aggregation. They report what the load gate would
reject, one finding per field, so a feed owner can fix the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.functions import (
    blank_to_null,
    date_format_label,
    normalize_date,
    normalize_sku,
    parse_flag,
    parse_iso_date,
    strict_long,
    strip_edges,
)
from fillwise.operators.validation import (
    CARRIERS,
    FULFILLMENT_ID_DIGITS,
    REGIONS,
    fulfillment_id_pattern,
)

FINDING = "feed string, file_id bigint, line_no bigint, column_name string"


def _findings(lines: DataFrame, feed: str, checks: list[tuple[str, Column, Column | None]]) -> DataFrame:
    """One row per line and failing field.

    ``checks`` holds (column_name, failing condition, reported value). The
    failing fields of a line are gathered into an array and exploded, so
    the lines are read once whatever the number of checks.
    """
    found = F.filter(
        F.array(
            *[
                F.when(
                    F.coalesce(cond, F.lit(False)),
                    F.struct(
                        F.lit(name).alias("column_name"),
                        (value if value is not None else F.lit(None)).cast("string").alias("value"),
                    ),
                )
                for name, cond, value in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        lines.select("file_id", "line_no", F.explode(found).alias("f"))
        .select(
            F.lit(feed).alias("feed"),
            "file_id",
            "line_no",
            F.col("f.column_name").alias("column_name"),
            F.col("f.value").alias("value"),
        )
    )


def missing_required_fields(order_lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Lines whose required key or code fields are blank after stripping."""
    def blank(c: str) -> Column:
        return blank_to_null(c).isNull()

    orders = _findings(
        order_lines,
        "orders",
        [(c, blank(c), None) for c in ("order_id", "customer_code", "product_code")],
    )
    shipments = _findings(
        shipment_lines, "fulfillment", [(c, blank(c), None) for c in ("fulfillment_id", "sku")]
    )
    return orders.unionByName(shipments).drop("value")


def non_integer_fields(order_lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Integer fields that are not plain 64-bit integers; blank order ids are skipped."""
    oid = blank_to_null("order_id")
    orders = _findings(
        order_lines,
        "orders",
        [
            ("order_id", oid.isNotNull() & strict_long(oid).isNull(), F.col("order_id")),
            ("ordered_qty", strict_long("ordered_qty").isNull(), F.col("ordered_qty")),
        ],
    )
    shipments = _findings(
        shipment_lines,
        "fulfillment",
        [("shipped_qty", strict_long("shipped_qty").isNull(), F.col("shipped_qty"))],
    )
    return orders.unionByName(shipments)


def non_positive_quantities(order_lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Quantities that are plain integers of zero or less."""
    orders = _findings(
        order_lines, "orders", [("ordered_qty", strict_long("ordered_qty") <= 0, strict_long("ordered_qty"))]
    )
    shipments = _findings(
        shipment_lines,
        "fulfillment",
        [("shipped_qty", strict_long("shipped_qty") <= 0, strict_long("shipped_qty"))],
    )
    return orders.unionByName(shipments).select(
        "feed", "file_id", "line_no", "column_name", F.col("value").cast("bigint").alias("qty")
    )


def out_of_domain_values(order_lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Regions and carriers outside their allowed sets (exact case; blank passes)."""
    region = blank_to_null("region")
    carrier = blank_to_null("carrier")
    orders = _findings(order_lines, "orders", [("region", ~region.isin(*REGIONS), region)])
    shipments = _findings(
        shipment_lines, "fulfillment", [("carrier", ~carrier.isin(*CARRIERS), carrier)]
    )
    return orders.unionByName(shipments)


def malformed_fulfillment_ids(
    shipment_lines: DataFrame, min_digits: int = FULFILLMENT_ID_DIGITS
) -> DataFrame:
    """Non-blank fulfillment ids that are not ``F-`` and ``min_digits`` or more ASCII digits."""
    fid = blank_to_null("fulfillment_id")
    return shipment_lines.where(
        fid.isNotNull() & ~fid.rlike(fulfillment_id_pattern(min_digits))
    ).select("file_id", "line_no", fid.alias("fulfillment_id"))


def invalid_order_dates(order_lines: DataFrame) -> DataFrame:
    """Non-blank order dates that are not real M/D/YYYY or YYYY-M-D dates."""
    checks = []
    for c in ("order_date", "requested_ship_date"):
        v = blank_to_null(c)
        checks.append((c, v.isNotNull() & normalize_date(v).isNull(), v))
    return _findings(order_lines, "orders", checks).drop("feed")


def parse_delivery_flags(shipment_lines: DataFrame) -> DataFrame:
    """Each distinct delivery confirmation text (NULL included), its reading and line count."""
    return shipment_lines.groupBy(F.col("delivery_confirmed").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("lines")
    ).select("raw_value", parse_flag("raw_value").alias("confirmed"), "lines")


def parse_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text of loaded orders, its parsed date, format and uses."""
    texts = raw_orders.select(
        F.explode(F.array("order_date", "requested_ship_date")).alias("raw_value")
    ).where(F.col("raw_value").isNotNull())
    counted = texts.groupBy("raw_value").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select(
        "raw_value",
        normalize_date("raw_value").alias("parsed"),
        date_format_label("raw_value").alias("format"),
        "lines",
    )


def sku_crosswalk(raw_orders: DataFrame, raw_shipments: DataFrame) -> DataFrame:
    """Every product code spelling in either feed, its canonical SKU and line count."""
    codes = raw_orders.select(F.lit("orders").alias("feed"), F.col("product_code").alias("raw_code")).unionByName(
        raw_shipments.select(F.lit("fulfillment").alias("feed"), F.col("sku").alias("raw_code"))
    )
    return (
        codes.groupBy("feed", "raw_code")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("feed", "raw_code", normalize_sku("raw_code").alias("canonical_sku"), "lines")
    )


def duplicate_order_ids(raw_orders: DataFrame) -> DataFrame:
    """order_ids on more than one loaded row, with how many distinct versions they have."""
    others = [c for c in raw_orders.columns if c != "order_id"]
    per_version = raw_orders.groupBy("order_id", *others).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("order_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("rows") > 1)
        .select(
            "order_id",
            F.col("rows").cast("bigint").alias("rows"),
            "distinct_versions",
            (F.col("distinct_versions") == 1).alias("identical"),
        )
    )


def duplicate_shipment_warnings(passing_lines: DataFrame, columns) -> DataFrame:
    """Repeated fulfillment ids among lines that pass the load rules.

    Ids compare after stripping; one warning per extra occurrence;
    ``distinct_versions`` counts distinct lines over ``columns`` as written.
    """
    keyed = passing_lines.select(strip_edges("fulfillment_id").alias("_fid"), *columns)
    per_version = keyed.groupBy("_fid", *columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(F.col("_fid").alias("fulfillment_id"))
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("occurrences") > 1)
        .select(
            "fulfillment_id",
            "occurrences",
            (F.col("occurrences") - 1).alias("warnings"),
            "distinct_versions",
        )
    )


DAY = 86_400_000_000  # microseconds


def _since_ship_date(exported_at: str = "exported_at") -> Column:
    """Microseconds from the start of the ship date (UTC) to the export; NULL without a real date."""
    return F.unix_micros(exported_at) - F.unix_date(parse_iso_date("ship_date")).cast("bigint") * F.lit(DAY)


def _export_times(feed_files: DataFrame) -> DataFrame:
    return feed_files.select("file_id", F.col("exported_at").cast("timestamp").alias("exported_at"))


def late_arriving_lines(
    passing_lines: DataFrame, feed_files: DataFrame, lateness_days: int = 7
) -> DataFrame:
    """Shipment lines exported more than ``lateness_days`` after their ship date.

    ``days_late`` counts whole days, rounded down.
    """
    joined = passing_lines.join(_export_times(feed_files), "file_id")
    return joined.where(_since_ship_date() > F.lit(lateness_days * DAY)).select(
        "file_id",
        "line_no",
        strip_edges("fulfillment_id").alias("fulfillment_id"),
        parse_iso_date("ship_date").alias("ship_date"),
        "exported_at",
        F.floor(_since_ship_date() / F.lit(DAY)).cast("bigint").alias("days_late"),
    )


def lines_in_time(passing_lines: DataFrame, feed_files: DataFrame, lateness_days: int = 7) -> DataFrame:
    """The shipment lines that :func:`late_arriving_lines` leaves out, all columns kept."""
    late = F.coalesce(_since_ship_date() > F.lit(lateness_days * DAY), F.lit(False))
    return passing_lines.join(_export_times(feed_files), "file_id", "left").where(~late).drop("exported_at")
