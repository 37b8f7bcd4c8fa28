"""Jobs that write tables: feed loads, the model build and the daily run.

A warehouse folder holds everything a run writes::

    loads/orders, loads/fulfillment             checked lines, replaced whole: the raw table and the quarantine
    warnings/fulfillment                        repeated shipment ids, a row for each extra occurrence
    lines/orders, lines/fulfillment             lines of loaded CSV files, as text
    models/<relation>                           materialised models of a build, its test outcomes and blocked relations
    published/<namespace>/<relation>            files behind published views

Every write replaces its table, so a rerun on the same input leaves the same
tables. Materialising the models between steps cuts their lineage: the
checks, the marts and publishing read finished tables instead of
recomputing the match, and a lost executor only costs the current step.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fillwise.operators import marts, matching, quality
from fillwise.operators.validation import (
    RAW_FULFILLMENT_CONTRACT,
    RAW_ORDERS_CONTRACT,
    check_schema,
    order_rows,
    reject_if_any,
    shipment_rows,
)
from fillwise.plans.models import Feeds, Models
from fillwise.sources.csv import bind_records, csv_records, feed_headers
from fillwise.sources.exports import FULFILLMENT_COLUMNS, FULFILLMENT_OPTIONAL, ORDER_COLUMNS
from fillwise.sources.tables import publish_layers as publish
from fillwise.sources.tables import current_version, cut_lineage, read_table, replace_table, scratch_dir

log = logging.getLogger(__name__)

RAW_CONTRACTS = {"orders": RAW_ORDERS_CONTRACT, "fulfillment": RAW_FULFILLMENT_CONTRACT}
FEED_NAMES = ("orders", "fulfillment")
KEYS = {"orders": "order_id", "fulfillment": "fulfillment_id"}
STAGING = "staging"
MARTS = "marts"
# Published name of each relation: (namespace, name).
PUBLISHED = {
    "stg_orders": (STAGING, "stg_orders"),
    "stg_fulfillment": (STAGING, "stg_fulfillment"),
    "mart_fill_rate": (MARTS, "mart_fill_rate"),
    "mart_unfulfilled_orders": (MARTS, "mart_unfulfilled_orders"),
    "mart_unmatched_fulfillments": (MARTS, "mart_unmatched_fulfillments"),
}


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    def loads(self, feed: str) -> str:
        return f"{self.root}/loads/{feed}"

    def _part(self, spark: SparkSession, feed: str, quarantined: bool) -> DataFrame:
        columns = ", ".join(f"{name} {kind}" for name, kind, _ in RAW_CONTRACTS[feed])
        schema = f"file_id bigint, line_no bigint, line_key string, rule string, {columns}, quarantined boolean"
        lines = spark.read.schema(schema).parquet(current_version(spark, self.loads(feed)))
        return lines.where(F.col("quarantined") == quarantined)

    def raw(self, spark: SparkSession, feed: str) -> DataFrame:
        """The raw table of a feed: the rows of its last load."""
        return self._part(spark, feed, False).select(*(name for name, _, _ in RAW_CONTRACTS[feed]))

    def quarantine(self, spark: SparkSession, feed: str) -> DataFrame:
        """The lines that the last load of a feed rejected, each with the rule it breaks."""
        return self._part(spark, feed, True).select("file_id", "line_no", F.col("line_key").alias(KEYS[feed]), "rule")

    def warnings(self, feed: str) -> str:
        return f"{self.root}/warnings/{feed}"

    def lines(self, feed: str) -> str:
        return f"{self.root}/lines/{feed}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    @property
    def published(self) -> str:
        return f"{self.root}/published"


def open_warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse((warehouse or scratch_dir(spark, "warehouse")).rstrip("/"))


@dataclass(frozen=True)
class LoadResult:
    feed: str
    lines_loaded: int
    lines_quarantined: int


def load_feed(
    spark: SparkSession,
    feeds: Feeds,
    feed: str,
    warehouse: Warehouse,
    reject: bool = False,
) -> LoadResult:
    """Load one feed into its raw table, replacing it whole.

    Lines that break a load rule go to the feed's quarantine with their rule.
    One write has both, so each line is cleaned once, and the two always belong
    to the same load. With ``reject`` the load is all-or-nothing instead: any breaking
    line raises ``FeedRejected`` (naming each rule and its lowest key)
    before anything is written, so the previous raw table stays. So does a
    column or type that the raw table does not declare. Each extra occurrence
    of a fulfillment_id gives one row of the feed's warnings; it is loaded.
    """
    checked = feeds.checked_orders if feed == "orders" else feeds.checked_shipments
    check_schema(feeds.raw_orders if feed == "orders" else feeds.raw_shipments, f"raw_{feed}", RAW_CONTRACTS[feed])
    if reject:
        reject_if_any(checked.where(F.col("rule").isNotNull()), feed)
    typed = order_rows if feed == "orders" else shipment_rows
    lines = typed(
        checked.withColumn("line_key", F.col(KEYS[feed])), keep=("file_id", "line_no", "line_key", "rule")
    ).withColumn("quarantined", F.col("rule").isNotNull())
    counts = Observation(f"load of {feed}")
    replace_table(
        lines.observe(counts, F.count_if(~F.col("quarantined")).alias("loaded"), F.count_if("quarantined").alias("rejected")),
        warehouse.loads(feed),
        partition_by="quarantined",
    )
    result = LoadResult(feed, int(counts.get["loaded"]), int(counts.get["rejected"]))
    log.info("%s: %d lines loaded, %d quarantined", feed, result.lines_loaded, result.lines_quarantined)
    if feed == "fulfillment":
        repeated = warehouse.raw(spark, feed).groupBy("fulfillment_id").count().where("count > 1")
        extra = repeated.selectExpr("fulfillment_id", "explode(sequence(2, count)) AS occurrence")
        warned = replace_table(extra, warehouse.warnings(feed))
        if warned:
            log.warning("%d repeated fulfillment ids, listed in %s", warned, warehouse.warnings(feed))
    return result


def load_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    feeds: tuple[str, ...] = FEED_NAMES,
    reject: bool = False,
) -> tuple[Warehouse, list[LoadResult]]:
    """Load the chosen feeds, orders first; other raw tables are untouched."""
    unknown = set(feeds) - set(FEED_NAMES)
    if not feeds or unknown:
        raise ValueError(f"feeds must be a non-empty subset of {FEED_NAMES}, got {feeds}")
    wh = open_warehouse(spark, warehouse)
    source = Feeds.read(spark, data_dir)
    results = [load_feed(spark, source, f, wh, reject) for f in FEED_NAMES if f in feeds]
    return wh, results


def load_csv_folders(
    spark: SparkSession,
    folders: dict[str, str],
    warehouse: str | None = None,
    file_id: str = r"(\d+)\.csv$",
) -> DataFrame:
    """Load the CSV files of each feed's folder into its raw table; report per file.

    ``file_id`` is the pattern that finds a file's number in its path. The
    lines, bound by each file's own header, are written first and then pass
    the same rules as every load. ``first_bad_line`` is the position of the
    first quarantined line among the file's data lines, from 1.
    """
    wh = open_warehouse(spark, warehouse)
    number = F.regexp_extract("source_file", file_id, 1).cast("bigint").alias("file_id")
    columns = {"orders": (ORDER_COLUMNS, ()), "fulfillment": (FULFILLMENT_COLUMNS, FULFILLMENT_OPTIONAL)}
    lines, files = {}, {}
    for feed, folder in folders.items():
        records = csv_records(spark, folder)
        bound = bind_records(records, *columns[feed]).withColumnRenamed("position", "line_no")
        replace_table(bound.select(number, "*").drop("source_file"), wh.lines(feed))
        lines[feed] = read_table(spark, wh.lines(feed))
        files[feed] = feed_headers(records).select(number, F.lit(feed).alias("feed"))
    feeds = Feeds.from_lines(lines.get("orders"), lines.get("fulfillment"))
    reports = []
    for feed in folders:
        load_feed(spark, feeds, feed, wh)
        checked = feeds.checked_orders if feed == "orders" else feeds.checked_shipments
        good = F.col("rule").isNull()
        counts = checked.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(good).alias("lines_loaded"),
            F.count_if(~good).alias("lines_quarantined"),
            F.sum(F.when(good, F.col("_qty"))).alias("units_loaded"),
            F.min(F.when(~good, F.col("line_no"))).alias("first_bad_line"),
        )
        reports.append(files[feed].join(counts, "file_id", "left"))
    counted = ["lines_read", "lines_loaded", "lines_quarantined", "units_loaded"]
    return reduce(DataFrame.unionByName, reports).fillna(0, counted)


def load_order_feed(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the orders feed, quarantine included, and return the raw table it wrote."""
    wh, _ = load_feeds(spark, data_dir, warehouse, ("orders",))
    return wh.raw(spark, "orders")


def load_shipment_feed(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the shipment feed, quarantine and warnings included, and return the raw table it wrote."""
    wh, _ = load_feeds(spark, data_dir, warehouse, ("fulfillment",))
    return wh.raw(spark, "fulfillment")


def load_feeds_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    feeds: tuple[str, ...] = FEED_NAMES,
) -> DataFrame:
    """Load one or both feeds and report lines read, loaded and quarantined per feed.

    Key statistics come from the written raw table: distinct keys loaded and
    key values loaded more than once.
    """
    wh, results = load_feeds(spark, data_dir, warehouse, feeds)
    files = Feeds.read(spark, data_dir).exports.feed_files
    file_counts = {
        r["feed"]: r["n"] for r in files.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = []
    for r in results:
        key = KEYS[r.feed]
        per_key = wh.raw(spark, r.feed).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        stats = per_key.agg(
            F.count(F.col(key)).alias("distinct_keys"),
            F.count_if(F.col("n") > 1).alias("repeated"),
        ).first()
        rows.append(
            (
                r.feed,
                int(file_counts.get(r.feed, 0)),
                r.lines_loaded + r.lines_quarantined,
                r.lines_loaded,
                r.lines_quarantined,
                int(stats["distinct_keys"]),
                int(stats["repeated"]),
            )
        )
    return spark.createDataFrame(
        rows,
        "feed string, files_read bigint, lines_read bigint, lines_loaded bigint, "
        "lines_quarantined bigint, distinct_keys_loaded bigint, repeated_keys bigint",
    )


def materialise_models(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """Build every model from the raw tables, writing each stage before the next.

    Staged relations are written and read back before matching, and the
    reconciled lines before the marts, so each step reads finished tables.
    """
    raw_orders = wh.raw(spark, "orders")
    raw_fulfillment = wh.raw(spark, "fulfillment")
    first = Models(raw_orders, raw_fulfillment)

    def write(name: str, df: DataFrame) -> DataFrame:
        replace_table(df, wh.model(name))
        return read_table(spark, wh.model(name))

    stg_orders = write("stg_orders", first.stg_orders)
    stg_fulfillment = write("stg_fulfillment", first.stg_shipments)
    links = write("shipment_links", matching.shipment_links(stg_orders, stg_fulfillment))
    match_map = write("int_order_match_map", matching.match_map_from_links(stg_orders, links))
    lines = write("int_orders_fulfillment_joined", matching.reconciled_lines_from_links(stg_orders, links))
    return {
        "raw_orders": raw_orders,
        "raw_fulfillment": raw_fulfillment,
        "stg_orders": stg_orders,
        "stg_fulfillment": stg_fulfillment,
        "int_order_match_map": match_map,
        "int_orders_fulfillment_joined": lines,
        "mart_fill_rate": write("mart_fill_rate", marts.fill_rate_by_sku_region(lines)),
        "mart_unfulfilled_orders": write("mart_unfulfilled_orders", marts.unfulfilled_orders(lines)),
        "mart_unmatched_fulfillments": write(
            "mart_unmatched_fulfillments", marts.unmatched_shipments(lines)
        ),
    }


def save_quality_report(spark: SparkSession, relations: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Write the outcome of every declared test, and which relations may be published; return the outcomes.

    ``models/blocked_relations`` marks each relation that a failed error test
    upstream keeps from being published, with the tests to blame.
    """
    replace_table(quality.quality_report(relations), wh.model("quality_report"))
    report = read_table(spark, wh.model("quality_report"))
    replace_table(quality.blocked_relations(report), wh.model("blocked_relations"))
    return report


@dataclass(frozen=True)
class Build:
    """Outcome of a model build."""

    relations: dict[str, DataFrame]
    report: DataFrame
    published: list[str]
    withheld: list[str]


def build_models(
    spark: SparkSession, wh: Warehouse, durable: bool = False
) -> Build:
    """Build, test and publish the models of a warehouse's raw tables.

    The quality report (51 rows) is evaluated on the materialised models.
    Relations downstream of a failed error-severity test are not
    republished and keep their previous published version; warnings never
    block. The match map and reconciled lines are never published.
    """
    relations = materialise_models(spark, wh)
    report = save_quality_report(spark, relations, wh)
    withheld = quality.withheld_relations(quality.failed_error_relations(report.collect()))
    chosen = {
        PUBLISHED[name]: relations[name] for name in PUBLISHED if name not in withheld
    }
    for namespace in (STAGING, MARTS):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    if chosen:
        publish(spark, chosen, durable=durable, location=None if durable else wh.published)
    return Build(
        relations,
        report,
        [name for name in PUBLISHED if name not in withheld],
        sorted(name for name in PUBLISHED if name in withheld),
    )


def build_reconciliation_models(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, durable: bool = False
) -> DataFrame:
    """Model-build entry point: stage, match, derive the marts, test, publish.

    Without ``warehouse`` both feeds are first loaded into a fresh one;
    with it, the raw tables already loaded there are built. Returns the
    reconciled lines.
    """
    if warehouse is None:
        wh, _ = load_feeds(spark, data_dir)
    else:
        wh = open_warehouse(spark, warehouse)
    return build_models(spark, wh, durable).relations["int_orders_fulfillment_joined"]


def daily_reconciliation_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, durable: bool = False
) -> DataFrame:
    """Scheduled run: load orders, then shipments, build, test, publish, report.

    Returns the 51 model tests plus four run checks (raw tables not empty,
    staged keys never NULL); run checks report but never block.
    """
    wh, _ = load_feeds(spark, data_dir, warehouse)
    build = build_models(spark, wh, durable)
    r = build.relations
    run = quality.run_checks(r["raw_orders"], r["raw_fulfillment"], r["stg_orders"], r["stg_fulfillment"])
    replace_table(run, wh.model("run_checks"))
    return build.report.unionByName(read_table(spark, wh.model("run_checks")))


def publish_layers(
    spark: SparkSession, data_dir: str, durable: bool = False, location: str | None = None
) -> DataFrame:
    """Publish the staged relations and marts under ``staging`` and ``marts``.

    The five relations share their upstream layers, which are checkpointed
    once rather than recomputed for each written relation.
    """
    models = Models.read(spark, data_dir, cut=cut_lineage)
    relations = models.relations()
    chosen = {PUBLISHED[name]: relations[name] for name in PUBLISHED}
    return publish(spark, chosen, durable=durable, location=location)
