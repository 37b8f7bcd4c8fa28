"""Matching and metric quirks on a small hand-built fixture.

Orders 1 to 7 and shipments F-0001 to F-0009 cover: split shipments,
overfills, inference from a missing or non-numeric reference, ambiguous
SKUs, dangling references, a direct match across SKUs, a closed order and
a deduplicated shipment.
"""

import pytest

from fillwise.plans import reconcile
from tests.builders import order_line, shipment_line, write_exports

ORDERS = [
    order_line(order_id="1", product_code="AB-1", ordered_qty="10", region="WEST"),
    order_line(order_id="2", product_code="AB-2", ordered_qty="5", region=None),
    order_line(order_id="3", product_code="AB-3", ordered_qty="4", region="SOUTH"),
    order_line(order_id="4", product_code="AB-4", ordered_qty="2", region="WEST"),
    order_line(order_id="5", product_code="AB-4", ordered_qty="3", region="WEST"),
    order_line(order_id="6", product_code="AB-6", ordered_qty="7", region="MIDWEST"),
    order_line(order_id="7", product_code="AB-7", ordered_qty="6", region="WEST"),
]


def ship(fid, ref, sku, qty, date, notes=None):
    return shipment_line(fulfillment_id=fid, order_ref=ref, sku=sku, shipped_qty=str(qty), ship_date=date, notes=notes)


SHIPMENTS = [
    ship("F-0001", "1", "AB1", 4, "2025-03-01", "PARTIAL"),
    ship("F-0002", "1", "AB1", 6, "2025-03-02"),
    ship("F-0003", "2", "AB2", 8, "2025-03-01"),
    ship("F-0004", None, "ab3", 1, "2025-03-01"),
    ship("F-0005", "n/a", "AB3", 2, "2025-03-01"),
    ship("F-0006", None, "AB4", 2, "2025-03-01"),
    ship("F-0007", "999", "AB6", 7, "2025-03-01"),
    ship("F-0008", "7", "ZZ9", 6, "2025-03-01", "partial"),
    ship("F-0008", "7", "ZZ9", 3, "2025-03-02", "reship"),
    ship("F-0009", None, "AB1", 1, "2025-03-03"),
]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("edge")), ORDERS, SHIPMENTS)


def test_match_map(spark, edge):
    rows = sorted(
        (r["match_type"], r["order_id"] or 0, r["fulfillment_id"] or "")
        for r in reconcile.match_map(spark, edge).collect()
    )
    assert rows == sorted(
        [
            ("direct", 1, "F-0001"),
            ("direct", 1, "F-0002"),
            ("direct", 2, "F-0003"),
            ("direct", 7, "F-0008"),
            ("inferred", 3, "F-0004"),
            ("inferred", 3, "F-0005"),
            ("unmatched_order", 4, ""),
            ("unmatched_order", 5, ""),
            ("unmatched_order", 6, ""),
            ("unmatched_fulfillment", 0, "F-0006"),
            ("unmatched_fulfillment", 0, "F-0007"),
            ("unmatched_fulfillment", 0, "F-0009"),
        ]
    )


def test_fill_rate_mart(spark, edge):
    rows = {
        (r["product_code"], r["region"]): (r["total_ordered_qty"], r["total_shipped_qty"], r["fill_rate_pct"])
        for r in reconcile.fill_rate_by_sku_region(spark, edge).collect()
    }
    assert rows == {
        ("AB1", "WEST"): (20, 10, 0.5),
        ("AB2", "UNKNOWN"): (5, 8, 1.0),
        ("AB3", "SOUTH"): (8, 3, 0.375),
        ("AB7", "WEST"): (6, 3, 0.5),
    }


def test_line_metrics(spark, edge):
    lines = {r["fulfillment_id"]: r for r in reconcile.reconciled_lines(spark, edge).collect() if r["fulfillment_id"]}
    assert lines["F-0003"]["fill_rate"] == 1.6 and lines["F-0003"]["is_overfilled"]
    assert lines["F-0001"]["is_partial_shipment"] is True
    assert lines["F-0002"]["is_partial_shipment"] is None
    assert lines["F-0008"]["is_partial_shipment"] is False and lines["F-0008"]["_is_duplicate"]
    for fid in ("F-0006", "F-0007", "F-0009"):
        assert lines[fid]["canonical_sku"] is None
        assert lines[fid]["fill_rate"] is None and lines[fid]["is_overfilled"]
    unmatched_orders = [r for r in reconcile.reconciled_lines(spark, edge).collect() if r["match_type"] == "unmatched_order"]
    assert all(r["fill_rate"] == 0.0 and r["is_overfilled"] is False for r in unmatched_orders)


def test_unmatched_reasons_and_reference_status(spark, edge):
    reasons = {r["fulfillment_id"]: (r["reason"], r["candidates"]) for r in reconcile.unmatched_shipment_reasons(spark, edge).collect()}
    assert reasons == {
        "F-0006": ("several_candidates", 2),
        "F-0007": ("dangling_reference", None),
        "F-0009": ("no_candidate", 0),
    }
    status = {r["fulfillment_id"]: r["status"] for r in reconcile.order_ref_status(spark, edge).collect()}
    assert status["F-0004"] == "missing"
    assert status["F-0005"] == "not_numeric"
    assert status["F-0007"] == "dangling"
    assert status["F-0001"] == "resolved"


def test_marts_and_conservation(spark, edge):
    unfulfilled = sorted(r["order_id"] for r in reconcile.unfulfilled_orders(spark, edge).collect())
    assert unfulfilled == [4, 5, 6]
    unmatched = reconcile.unmatched_shipments(spark, edge).collect()
    assert sorted(r["fulfillment_id"] for r in unmatched) == ["F-0006", "F-0007", "F-0009"]
    (c,) = reconcile.shipped_qty_conservation(spark, edge).collect()
    assert (c["staged_shipped"], c["linked_shipped"], c["unmatched_shipped"], c["balanced"]) == (34, 24, 10, True)
    split = {r["order_id"]: r for r in reconcile.split_shipment_orders(spark, edge).collect()}
    assert set(split) == {1, 3}
    assert (split[3]["inferred_shipments"], split[3]["shipped_qty"]) == (2, 3)
    losses = reconcile.shipment_dedup_losses(spark, edge).collect()
    assert [(r["fulfillment_id"], r["shipped_qty"], r["kept_shipped_qty"], r["lost_partial"]) for r in losses] == [
        ("F-0008", 6, 3, True)
    ]


def test_repeated_order_rows_multiply_lines(spark, tmp_path):
    orders = [order_line(order_id="1", product_code="AB-1"), order_line(order_id="1", product_code="AB-1"),
              order_line(order_id="2", product_code="AB-2"), order_line(order_id="2", product_code="AB-2"),
              order_line(order_id="3", product_code="AB-3"), order_line(order_id="3", product_code="AB-3")]
    shipments = [ship("F-0001", "1", "AB1", 1, "2025-01-01"), ship("F-0002", None, "AB2", 1, "2025-01-01")]
    data = write_exports(spark, str(tmp_path), orders, shipments)
    kinds = [r["match_type"] for r in reconcile.match_map(spark, data).collect()]
    assert sorted(kinds) == ["direct", "direct", "inferred", "inferred", "unmatched_order", "unmatched_order"]
    lines = [r["match_type"] for r in reconcile.reconciled_lines(spark, data).collect()]
    assert sorted(lines) == ["direct"] * 4 + ["inferred"] * 4 + ["unmatched_order"] * 4
    (c,) = reconcile.shipped_qty_conservation(spark, data).collect()
    assert c["surplus"] == 6 and not c["balanced"]


def test_staging_fails_on_a_surviving_ship_date_that_is_not_a_date(spark, tmp_path):
    shipments = [
        ship("F-0001", "1", "AB1", 1, "2025-01-05"),
        ship("F-0002", "1", "AB1", 1, "01/05/2025"),
    ]
    data = write_exports(spark, str(tmp_path), [order_line(order_id="1")], shipments)
    with pytest.raises(Exception, match="ship_date is not a YYYY-M-D date: 01/05/2025"):
        reconcile.stage_shipments(spark, data).collect()
    # An older, discarded version of a shipment does not fail the job.
    shipments = [ship("F-0001", "1", "AB1", 1, "2025-01-05"), ship("F-0001", "1", "AB1", 1, "01/05/2025")]
    data = write_exports(spark, str(tmp_path), [order_line(order_id="1")], shipments)
    (row,) = reconcile.stage_shipments(spark, data).collect()
    assert str(row["ship_date"]) == "2025-01-05"


def test_inference_counts_every_row_of_an_order(spark, tmp_path):
    """Order 5 is open and has a row of each of two products; a shipment of one links to both rows."""
    orders = [order_line(order_id="5", product_code="AA-1"), order_line(order_id="5", product_code="BB-1")]
    data = write_exports(spark, str(tmp_path), orders, [ship("F-0001", None, "AA1", 5, "2025-03-01")])
    assert [tuple(r) for r in reconcile.inferred_matches(spark, data).collect()] == [(5, "F-0001", "inferred")] * 2


def test_carrier_confirmation_rate(spark, tmp_path):
    """Repeated order rows do not count a shipment twice; the untraced shipment is left out."""
    cases = [("1", "UPS", "yes"), ("1", "UPS", "no"), ("1", "UPS", None), ("1", "UPS", "1"), ("1", None, None), ("9", "UPS", "no")]
    shipments = [
        shipment_line(fulfillment_id=f"F-000{i}", order_ref=ref, carrier=carrier, delivery_confirmed=flag)
        for i, (ref, carrier, flag) in enumerate(cases)
    ]
    data = write_exports(spark, str(tmp_path), [order_line(order_id="1")] * 2, shipments)
    rows = {r["carrier"]: tuple(r)[1:] for r in reconcile.carrier_confirmation_rate(spark, data).collect()}
    assert rows == {"UPS": (4, 2, 1, 1, 0.5, 0.25, 0.25), None: (1, 0, 0, 1, 0.0, 0.0, 1.0)}


def test_export_lines_are_cleaned_once_for_the_whole_match(spark, tmp_path):
    data = write_exports(spark, str(tmp_path), [order_line(order_id="1")], [shipment_line(order_ref="1")])
    for job in (reconcile.match_map, reconcile.reconciled_lines, reconcile.late_shipment_fill_impact):
        assert not [f for f in job(spark, data).inputFiles() if "_export.parquet" in f]
    assert [r.match_type for r in reconcile.match_map(spark, data).collect()] == ["direct"]
