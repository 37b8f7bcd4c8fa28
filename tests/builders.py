"""Build small export tables for tests.

Rows are made up for the tests: order and shipment lines written the way
the feeds write them, with only the fields a test cares about filled in.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from fillwise.sources.exports import FULFILLMENT_COLUMNS, ORDER_COLUMNS

# A valid orders line; tests override single fields.
ORDER = {
    "order_id": "48213",
    "customer_code": "CU-00041877",
    "customer_name": "Lindholm Day Clinic",
    "product_code": "MSH-207-LG",
    "product_description": "Mesh, large",
    "ordered_qty": "9",
    "order_date": "2025-06-08",
    "requested_ship_date": "2025-06-13",
    "region": "MIDWEST",
    "rep_id": "SR-083",
}

# A valid shipment line; tests override single fields.
SHIPMENT = {
    "fulfillment_id": "F-2001",
    "order_ref": "48213",
    "account_id": "AC-55120",
    "sku": "MSH207LG",
    "shipped_qty": "9",
    "ship_date": "2025-06-13",
    "carrier": "FedEx",
    "delivery_confirmed": "true",
    "notes": None,
}

ORDER_SCHEMA = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in ORDER_COLUMNS)
SHIPMENT_SCHEMA = "file_id bigint, line_no bigint, " + ", ".join(
    f"{c} string" for c in FULFILLMENT_COLUMNS
)
FILES_SCHEMA = "file_id bigint, feed string, file_name string, exported_at timestamp, header array<string>"

ORDERS_FILE = 1
SHIPMENTS_FILE = 2


def order_line(**fields) -> dict:
    return {**ORDER, **fields}


def shipment_line(**fields) -> dict:
    return {**SHIPMENT, **fields}


def write_exports(
    spark,
    base: str,
    orders: list[dict],
    shipments: list[dict],
    files: list[tuple] | None = None,
) -> str:
    """Write the three export tables under a new folder in ``base``; return it.

    Lines may carry ``file_id`` and ``line_no``; otherwise they get one file
    per feed and consecutive line numbers.
    """
    out = os.path.join(base, f"exports-{uuid.uuid4().hex[:8]}")

    def rows(lines, columns, default_file):
        result = []
        for i, line in enumerate(lines, start=1):
            result.append(
                (line.get("file_id", default_file), line.get("line_no", i), *[line.get(c) for c in columns])
            )
        return result

    spark.createDataFrame(rows(orders, ORDER_COLUMNS, ORDERS_FILE), ORDER_SCHEMA).write.parquet(
        f"{out}/order_export.parquet"
    )
    spark.createDataFrame(
        rows(shipments, FULFILLMENT_COLUMNS, SHIPMENTS_FILE), SHIPMENT_SCHEMA
    ).write.parquet(f"{out}/shipment_export.parquet")
    if files is None:
        files = [
            (ORDERS_FILE, "orders", "orders.csv", dt.datetime(2025, 1, 1, 6), list(ORDER_COLUMNS)),
            (
                SHIPMENTS_FILE,
                "fulfillment",
                "fulfillment.csv",
                dt.datetime(2025, 1, 1, 7),
                list(FULFILLMENT_COLUMNS),
            ),
        ]
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{out}/feed_files.parquet")
    return out
