"""The export tables: every line of every delivered CSV export, as text.

Three tables make up a delivery history:

* ``order_export``    - one row per data line of an orders export file,
* ``shipment_export`` - one row per data line of a warehouse shipment file,
* ``feed_files``      - one row per delivered file, with its header fields.

Business columns are text exactly as written; ``file_id`` and ``line_no``
locate each line. The scans here bind the business columns by name and check
every file's header against its feed's declared columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Declared columns of the orders feed, in file order.
ORDER_COLUMNS = (
    "order_id",
    "customer_code",
    "customer_name",
    "product_code",
    "product_description",
    "ordered_qty",
    "order_date",
    "requested_ship_date",
    "region",
    "rep_id",
)

# Declared columns of the fulfillment (shipment) feed, in file order.
FULFILLMENT_COLUMNS = (
    "fulfillment_id",
    "order_ref",
    "account_id",
    "sku",
    "shipped_qty",
    "ship_date",
    "carrier",
    "delivery_confirmed",
    "notes",
)

# Columns a fulfillment file may leave out of its header.
FULFILLMENT_OPTIONAL = ("delivery_confirmed",)

FEEDS = {
    "orders": (ORDER_COLUMNS, ()),
    "fulfillment": (FULFILLMENT_COLUMNS, FULFILLMENT_OPTIONAL),
}


class HeaderError(ValueError):
    """A delivered file lacks a required column of its feed."""


@dataclass
class ExportTables:
    """The three export tables of one delivery history, read from a directory."""

    order_export: DataFrame
    shipment_export: DataFrame
    feed_files: DataFrame
    _audit: dict | None = None

    def header_audit(self) -> dict:
        """Per feed: names of the files missing a required column, and how
        many files lack an optional column. One small aggregate, run once."""
        if self._audit is None:
            self._audit = audit_headers(self.feed_files)
        return self._audit

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ExportTables":
        base = data_dir.rstrip("/")
        return cls(
            order_export=spark.read.parquet(f"{base}/order_export.parquet"),
            shipment_export=spark.read.parquet(f"{base}/shipment_export.parquet"),
            feed_files=spark.read.parquet(f"{base}/feed_files.parquet"),
        )


def _text_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def check_feed_headers(feed_files: DataFrame) -> DataFrame:
    """One row per file: the required columns its header lacks and the extra ones it adds.

    Names compare exactly, case included; order does not matter. ``accepted``
    is true when nothing required is missing; extra columns never block a file.
    Files of an unknown feed are reported with every column of no feed, so
    they are never accepted silently.
    """
    required = F.when(F.col("feed") == "orders", _text_array(ORDER_COLUMNS)).when(
        F.col("feed") == "fulfillment",
        _text_array([c for c in FULFILLMENT_COLUMNS if c not in FULFILLMENT_OPTIONAL]),
    )
    declared = F.when(F.col("feed") == "orders", _text_array(ORDER_COLUMNS)).when(
        F.col("feed") == "fulfillment", _text_array(FULFILLMENT_COLUMNS)
    )
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(F.coalesce(required, F.array().cast("array<string>")), header))
    extra = F.array_sort(F.array_except(header, F.coalesce(declared, F.array().cast("array<string>"))))
    return feed_files.select(
        "file_id",
        "feed",
        missing.alias("missing"),
        extra.alias("extra"),
        ((F.size(missing) == 0) & declared.isNotNull()).alias("accepted"),
    )


def audit_headers(feed_files: DataFrame) -> dict:
    """For each feed: (names of all files with a missing required column;
    count of files lacking an optional column). One aggregate over the
    file list, one row per feed to the driver."""
    checked = check_feed_headers(feed_files).join(
        feed_files.select("file_id", "file_name", "header"), "file_id"
    )
    optional = _text_array(FULFILLMENT_OPTIONAL)
    lacks_optional = (F.col("feed") == "fulfillment") & ~F.forall(
        optional, lambda c: F.array_contains(F.col("header"), c)
    )
    rows = checked.groupBy("feed").agg(
        F.array_sort(F.collect_set(F.when(~F.col("accepted"), F.col("file_name")))).alias("names"),
        F.count_if(lacks_optional).alias("lacking"),
    ).collect()
    audit = {feed: ([], 0) for feed in FEEDS}
    for r in rows:
        audit[r["feed"]] = (list(r["names"]), int(r["lacking"]))
    return audit


def _require_headers(exports: "ExportTables", feed: str) -> int:
    bad, lacking = exports.header_audit().get(feed, ([], 0))
    if bad:
        raise HeaderError(f"{feed} export files lack required columns: {', '.join(bad)}")
    return lacking


def scan_order_export(exports: ExportTables) -> DataFrame:
    """Every orders export line with its ten business columns, text as written.

    Fails, naming the files, when any orders file's header lacks a declared
    column. Header order and extra header columns do not matter.
    """
    _require_headers(exports, "orders")
    return exports.order_export.select("file_id", "line_no", *ORDER_COLUMNS)


def scan_shipment_export(exports: ExportTables) -> DataFrame:
    """Every shipment export line with its nine business columns, text as written.

    ``delivery_confirmed`` may be absent from a file's header; every line of
    such a file reads it as NULL. Any other missing column fails the scan,
    naming the files.
    """
    lacking = _require_headers(exports, "fulfillment")
    feed_files = exports.feed_files
    lines = exports.shipment_export.select("file_id", "line_no", *FULFILLMENT_COLUMNS)
    if lacking == 0:
        return lines
    # Files without the optional column: a per-file list, small next to the lines.
    without = (
        feed_files.where(
            (F.col("feed") == "fulfillment")
            & ~F.array_contains(F.col("header"), "delivery_confirmed")
        )
        .select("file_id", F.lit(True).alias("_no_flag_column"))
    )
    joined = lines.join(without, "file_id", "left")
    return joined.select(
        "file_id",
        "line_no",
        *[
            F.when(F.col("_no_flag_column"), F.lit(None).cast("string"))
            .otherwise(F.col(c))
            .alias(c)
            if c == "delivery_confirmed"
            else F.col(c)
            for c in FULFILLMENT_COLUMNS
        ],
    )
