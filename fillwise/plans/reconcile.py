"""Jobs over the staged models: staging, matching, marts and roll-ups.

The match reads the staged relations and the links several times, so these are
written to scratch files once, and the export lines are checked and cleaned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.operators import audits, dedup, marts, matching, tracking
from fillwise.operators.validation import shipment_rows
from fillwise.plans.models import Feeds, Models
from fillwise.sources.exports import FULFILLMENT_COLUMNS
from fillwise.sources.tables import written

# Probabilities reported by the fill-rate quantile job.
QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Rank accuracy of the quantile summary: the relative rank error is its inverse.
QUANTILE_ACCURACY = 10_000
# log2 of the register count of the distinct-customer sketch (about 1.6% error).
CUSTOMER_SKETCH_LG_K = 12


def _write(df: DataFrame) -> DataFrame:
    return written(df, "models")


def _matched(spark: SparkSession, data_dir: str) -> Models:
    return Models.read(spark, data_dir, _write, cut_lines=False)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders: canonical SKU, parsed dates and default region on every raw row."""
    return Models.read(spark, data_dir).stg_orders


def stage_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged shipments: the latest row per fulfillment_id, typed and normalised."""
    return Models.read(spark, data_dir).stg_shipments


def flag_duplicate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw shipment row, flagged when its fulfillment_id is repeated."""
    return dedup.flag_duplicates(Feeds.read(spark, data_dir).raw_shipments, "fulfillment_id")


def latest_shipment_per_id(
    spark: SparkSession, data_dir: str, key: str = "fulfillment_id", order_by: str = "ship_date"
) -> DataFrame:
    """One raw shipment row per key: the one with the greatest ``order_by`` text."""
    return dedup.keep_latest(Feeds.read(spark, data_dir).raw_shipments, key, order_by)


def shipment_dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shipment rows discarded by deduplication, beside the survivor's values."""
    models = Models.read(spark, data_dir)
    survivors = models.latest_shipments.drop("_is_duplicate")
    lost = dedup.discarded_rows(models.raw_shipments, survivors, "fulfillment_id")

    def partial(c: str):
        return F.coalesce(F.lower(F.col(c)).contains("partial"), F.lit(False))

    return lost.select(
        "fulfillment_id",
        "ship_date",
        "shipped_qty",
        "notes",
        F.col("kept.ship_date").alias("kept_ship_date"),
        F.col("kept.shipped_qty").alias("kept_shipped_qty"),
        F.col("kept.notes").alias("kept_notes"),
        (partial("notes") & ~partial("kept.notes")).alias("lost_partial"),
    )


def direct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 1 links: shipment and order rows joined on the parsed reference."""
    m = _matched(spark, data_dir)
    return matching.direct_matches(m.stg_orders, m.stg_shipments)


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order rows with no direct shipment: the pool for inference."""
    m = _matched(spark, data_dir)
    return matching.open_orders(m.stg_orders, m.stg_shipments)


def inference_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders sharing the SKU of each shipment without a reference."""
    m = _matched(spark, data_dir)
    return matching.inference_candidates(m.stg_orders, m.stg_shipments)


def inferred_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 2 links: reference-less shipments to the single open order with their SKU."""
    m = _matched(spark, data_dir)
    return matching.inferred_matches(m.stg_orders, m.stg_shipments)


def match_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole tiered match, each row labelled with its class."""
    return _matched(spark, data_dir).match_map


def reconciled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and shipments through the match map, with per-line fill metrics."""
    return _matched(spark, data_dir).lines


def order_ref_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged shipment's reference: missing, not_numeric, dangling or resolved."""
    m = _matched(spark, data_dir)
    return matching.order_ref_status(m.links, m.latest_shipments)


def unmatched_shipment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each unmatched shipment found no order."""
    return matching.unmatched_shipment_reasons(_matched(spark, data_dir).links)


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, lines and units per match class."""
    m = _matched(spark, data_dir)
    return marts.match_summary(m.match_map, m.lines)


def split_shipment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders linked to two or more distinct shipments."""
    m = _matched(spark, data_dir)
    return marts.split_shipment_orders(m.links, m.stg_orders)


def fill_rate_by_sku_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: capped fill rate by canonical product and region, with a hashed row id."""
    return _matched(spark, data_dir).fill_rate


def unfulfilled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: orders with no shipment at all and the quantity at risk."""
    return _matched(spark, data_dir).unfulfilled


def unmatched_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart: shipments that trace to no order and the volume at risk."""
    return _matched(spark, data_dir).unmatched


def overfilled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked lines that shipped more than ordered."""
    return marts.overfilled_lines(_matched(spark, data_dir).lines)


def partial_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked lines whose notes declare a partial shipment."""
    return marts.partial_shipment_lines(_matched(spark, data_dir).lines)


def fill_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill-rate mart rolled up to regions."""
    return marts.fill_rate_by_region(_matched(spark, data_dir).lines)


def fill_rate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate and never-shipped orders per ordering customer."""
    return marts.fill_rate_by_customer(_matched(spark, data_dir).lines)


def fill_rate_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate, customers and never-shipped orders per sales representative."""
    return marts.fill_rate_by_rep(_matched(spark, data_dir).lines)


def backlog_by_sku_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfulfilled quantity at risk by canonical product and region."""
    return marts.backlog_by_sku_region(_matched(spark, data_dir).unfulfilled)


def unmatched_volume_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untraced shipment volume by the shipment's own canonical SKU."""
    m = _matched(spark, data_dir)
    return marts.unmatched_volume_by_sku(m.unmatched, m.stg_shipments)


def carrier_confirmation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of linked shipments per carrier with delivery confirmed, not confirmed and unknown."""
    return marts.carrier_confirmation_rate(_matched(spark, data_dir).links)


def order_fulfillment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order once, with what shipped, what is open and whether it was complete on time."""
    m = _matched(spark, data_dir)
    return tracking.order_fulfillment_status(m.stg_orders, m.links)


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units still unshipped at the end of each month."""
    m = _matched(spark, data_dir)
    return tracking.monthly_backlog(m.stg_orders, m.links)


def account_customer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering customers behind each warehouse account."""
    m = _matched(spark, data_dir)
    return tracking.account_customer_crosswalk(m.stg_orders, m.links)


def trace_unmatched_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order suggestions for shipments whose product several open orders share."""
    m = _matched(spark, data_dir)
    return tracking.trace_unmatched_shipments(m.stg_orders, m.stg_shipments, m.links)


def shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each shipment with the time span in which it was the latest known."""
    feeds = Feeds.read(spark, data_dir)
    times = feeds.exports.feed_files.select("file_id", F.col("exported_at").cast("timestamp").alias("exported_at"))
    rows = shipment_rows(feeds.passing_shipments.join(times, "file_id"), keep=("exported_at",))
    return dedup.version_history(rows, "fulfillment_id", "ship_date", "exported_at").select(
        "fulfillment_id", "version", "valid_from", "valid_to", "is_current", *FULFILLMENT_COLUMNS[1:]
    )


def late_shipment_fill_impact(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Fill-rate groups that change when shipment lines exported late are included."""
    feeds = Feeds.read(spark, data_dir)
    in_time = audits.lines_in_time(feeds.passing_shipments, feeds.exports.feed_files, lateness_days)
    restated = Models.from_feeds(feeds, _write, cut_lines=False)
    reported = Models(feeds.raw_orders, shipment_rows(in_time), _write, cut_lines=False)
    reported.stg_orders = restated.stg_orders
    return marts.fill_rate_changes(reported.fill_rate, restated.fill_rate)


def shipped_qty_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped units in staging against those the marts account for."""
    m = _matched(spark, data_dir)
    return marts.shipped_qty_conservation(m.stg_shipments, m.lines, m.unmatched)


def approx_customers_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per canonical product, with exact row counts.

    A mergeable HyperLogLog sketch per product keeps memory per group fixed
    however many customers order it; small sets are counted exactly by the
    sketch's list and set modes.
    """
    orders = Models.read(spark, data_dir).stg_orders
    return orders.groupBy("canonical_sku").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_code", CUSTOMER_SKETCH_LG_K))
        .cast("bigint")
        .alias("approx_customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_fill_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fill-rate quantiles per region over linked lines with a rate.

    Each region keeps a mergeable quantile summary, so the memory per group
    is bounded and every returned value is an actual line rate.
    """
    lines = marts.linked_lines(_matched(spark, data_dir).lines).where(
        F.col("fill_rate").isNotNull()
    )
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    per_region = lines.groupBy("region").agg(
        F.percentile_approx("fill_rate", probs, QUANTILE_ACCURACY).alias("_values"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_region.select(
        "region",
        F.explode(F.arrays_zip(probs.alias("p"), F.col("_values").alias("v"))).alias("_q"),
        "lines",
    ).select("region", F.col("_q.p").alias("p"), F.col("_q.v").alias("fill_rate_at_p"), "lines")
