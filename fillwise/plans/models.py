"""The reconciliation models of one delivery history, composed lazily.

``Feeds`` turns the export tables into raw tables (lines that pass the load
rules) and quarantines; ``Models`` turns raw tables into staged relations,
the match, reconciled lines and marts. Both build plans only; nothing runs
until a result is read or written. Each relation is built once per object,
so relations that share inputs share one plan and Spark can reuse their
exchanges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.operators import marts, matching, staging
from fillwise.operators.validation import (
    FULFILLMENT_ID_DIGITS,
    check_order_lines,
    check_shipment_lines,
    order_rows,
    shipment_rows,
)
from fillwise.sources.exports import ExportTables, scan_order_export, scan_shipment_export


class Feeds:
    """Export lines checked against the load rules, split into raw rows and quarantine."""

    def __init__(self, exports: ExportTables | None, min_id_digits: int = FULFILLMENT_ID_DIGITS):
        self.exports = exports
        self.min_id_digits = min_id_digits

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        return cls(ExportTables.read(spark, data_dir))

    @classmethod
    def from_lines(cls, order_lines: DataFrame | None, shipment_lines: DataFrame | None) -> "Feeds":
        """Feeds over lines whose columns are already bound by header."""
        feeds = cls(None)
        feeds.order_lines, feeds.shipment_lines = order_lines, shipment_lines
        return feeds

    @cached_property
    def order_lines(self) -> DataFrame:
        return scan_order_export(self.exports)

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return scan_shipment_export(self.exports)

    @cached_property
    def checked_orders(self) -> DataFrame:
        return check_order_lines(self.order_lines)

    @cached_property
    def checked_shipments(self) -> DataFrame:
        return check_shipment_lines(self.shipment_lines, self.min_id_digits)

    @cached_property
    def passing_orders(self) -> DataFrame:
        return self.checked_orders.where(F.col("rule").isNull())

    @cached_property
    def passing_shipments(self) -> DataFrame:
        return self.checked_shipments.where(F.col("rule").isNull())

    @cached_property
    def raw_orders(self) -> DataFrame:
        return order_rows(self.passing_orders)

    @cached_property
    def raw_shipments(self) -> DataFrame:
        return shipment_rows(self.passing_shipments)

    @cached_property
    def order_quarantine(self) -> DataFrame:
        return self.checked_orders.where(F.col("rule").isNotNull()).select(
            "file_id", "line_no", "order_id", "rule"
        )

    @cached_property
    def shipment_quarantine(self) -> DataFrame:
        return self.checked_shipments.where(F.col("rule").isNotNull()).select(
            "file_id", "line_no", "fulfillment_id", "rule"
        )


class Models:
    """Staged relations, the match, reconciled lines and marts over two raw tables."""

    def __init__(
        self,
        raw_orders: DataFrame,
        raw_shipments: DataFrame,
        cut: Callable[[DataFrame], DataFrame] | None = None,
        cut_lines: bool = True,
    ):
        """``cut``, when given, materialises the staged relations, the links
        and the reconciled lines (for example ``cut_lineage``), so jobs that
        read them many times compute each once. Without ``cut_lines`` the
        reconciled lines are left out, for jobs that read them once."""
        self.raw_orders = raw_orders
        self.raw_shipments = raw_shipments
        self._cut = cut or (lambda df: df)
        self._cut_lines = self._cut if cut_lines else (lambda df: df)

    @classmethod
    def from_feeds(cls, feeds: Feeds, cut=None, cut_lines: bool = True) -> "Models":
        return cls(feeds.raw_orders, feeds.raw_shipments, cut, cut_lines)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, cut=None, cut_lines: bool = True) -> "Models":
        return cls.from_feeds(Feeds.read(spark, data_dir), cut, cut_lines)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._cut(staging.stage_orders(self.raw_orders))

    @cached_property
    def latest_shipments(self) -> DataFrame:
        return staging.latest_shipments(self.raw_shipments)

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return self._cut(staging.type_shipments(self.latest_shipments))

    @cached_property
    def links(self) -> DataFrame:
        return self._cut(matching.shipment_links(self.stg_orders, self.stg_shipments))

    @cached_property
    def match_map(self) -> DataFrame:
        return matching.match_map_from_links(self.stg_orders, self.links)

    @cached_property
    def lines(self) -> DataFrame:
        return self._cut_lines(matching.reconciled_lines_from_links(self.stg_orders, self.links))

    @cached_property
    def fill_rate(self) -> DataFrame:
        return marts.fill_rate_by_sku_region(self.lines)

    @cached_property
    def unfulfilled(self) -> DataFrame:
        return marts.unfulfilled_orders(self.lines)

    @cached_property
    def unmatched(self) -> DataFrame:
        return marts.unmatched_shipments(self.lines)

    def relations(self) -> dict[str, DataFrame]:
        """Every tested relation under its model name."""
        return {
            "raw_orders": self.raw_orders,
            "raw_fulfillment": self.raw_shipments,
            "stg_orders": self.stg_orders,
            "stg_fulfillment": self.stg_shipments,
            "int_order_match_map": self.match_map,
            "int_orders_fulfillment_joined": self.lines,
            "mart_fill_rate": self.fill_rate,
            "mart_unfulfilled_orders": self.unfulfilled,
            "mart_unmatched_fulfillments": self.unmatched,
        }
