"""Readers, header checks, table sinks and layer publishing."""

from fillwise.sources.exports import (
    FULFILLMENT_COLUMNS,
    FULFILLMENT_OPTIONAL,
    ORDER_COLUMNS,
    ExportTables,
    HeaderError,
    check_feed_headers,
    scan_order_export,
    scan_shipment_export,
)
from fillwise.sources.csv import read_feed_csv, read_fulfillment_csv, read_orders_csv
from fillwise.sources.tables import publish_layers, read_table, replace_table, scratch_dir

__all__ = [
    "FULFILLMENT_COLUMNS",
    "FULFILLMENT_OPTIONAL",
    "ORDER_COLUMNS",
    "ExportTables",
    "HeaderError",
    "check_feed_headers",
    "scan_order_export",
    "scan_shipment_export",
    "read_feed_csv",
    "read_fulfillment_csv",
    "read_orders_csv",
    "publish_layers",
    "read_table",
    "replace_table",
    "scratch_dir",
]
