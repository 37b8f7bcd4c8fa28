"""Reference SQL (DuckDB dialect) for the jobs, used to test the Spark plans.

Each statement reads the export tables registered as views named
``order_export``, ``shipment_export`` and ``feed_files``. Every shipment is
classified once (``shipment_class``); the match map and the reconciled lines
are outer joins of the staged orders with that relation. The Spark plans avoid
these joins for scale, so agreement checks their rewrites.
"""

from __future__ import annotations

# White space stripped from field edges: Python's str.strip() set, i.e. every
# Unicode white space character plus U+001C to U+001F.
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(x: str) -> str:
    return f"nullif({_strip(x)}, '')"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _date(x: str) -> str:
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def _sku(x: str) -> str:
    return f"upper(trim(replace({x}, '-', ''), ' '))"


# Export lines with cleaned fields and each line's first broken load rule,
# then the raw tables, the staged relations, the match and the marts.
MODELS_SQL = f"""
o_clean AS (
  SELECT *,
    {_blank('order_id')} AS t_order_id,
    {_blank('customer_code')} AS t_customer_code,
    {_blank('product_code')} AS t_product_code,
    {_strip('ordered_qty')} AS t_qty,
    {_blank('order_date')} AS t_order_date,
    {_blank('requested_ship_date')} AS t_requested,
    {_blank('region')} AS t_region
  FROM order_export
),
o_checked AS (
  SELECT *,
    CASE
      WHEN t_order_id IS NULL THEN 'order_id_blank'
      WHEN {_int('t_order_id')} IS NULL THEN 'order_id_not_integer'
      WHEN t_customer_code IS NULL THEN 'customer_code_blank'
      WHEN t_product_code IS NULL THEN 'product_code_blank'
      WHEN {_int('t_qty')} IS NULL THEN 'ordered_qty_not_integer'
      WHEN {_int('t_qty')} <= 0 THEN 'ordered_qty_not_positive'
      WHEN t_order_date IS NOT NULL AND {_date('t_order_date')} IS NULL THEN 'order_date_format'
      WHEN t_requested IS NOT NULL AND {_date('t_requested')} IS NULL THEN 'requested_ship_date_format'
      WHEN t_region IS NOT NULL AND t_region NOT IN ('SOUTH', 'NORTHEAST', 'MIDWEST', 'WEST', 'SOUTHEAST')
        THEN 'region_not_allowed'
      WHEN t_order_date IS NULL THEN 'order_date_blank'
    END AS rule
  FROM o_clean
),
raw_orders AS (
  SELECT CAST(t_order_id AS BIGINT) AS order_id, t_customer_code AS customer_code,
         nullif(customer_name, '') AS customer_name, t_product_code AS product_code,
         nullif(product_description, '') AS product_description, CAST(t_qty AS BIGINT) AS ordered_qty,
         t_order_date AS order_date, t_requested AS requested_ship_date, t_region AS region,
         nullif(rep_id, '') AS rep_id
  FROM o_checked WHERE rule IS NULL
),
f_clean AS (
  SELECT s.*,
    {_blank('s.fulfillment_id')} AS t_fulfillment_id,
    {_blank('s.sku')} AS t_sku,
    {_strip('s.shipped_qty')} AS t_qty,
    {_blank('s.carrier')} AS t_carrier,
    CASE WHEN s.file_id IN (SELECT file_id FROM feed_files
                            WHERE NOT list_contains(header, 'delivery_confirmed'))
         THEN NULL ELSE s.delivery_confirmed END AS t_flag
  FROM shipment_export s
),
f_checked AS (
  SELECT *,
    CASE
      WHEN t_fulfillment_id IS NULL THEN 'fulfillment_id_blank'
      WHEN NOT regexp_full_match(t_fulfillment_id, 'F-[0-9]{{4,}}') THEN 'fulfillment_id_pattern'
      WHEN t_sku IS NULL THEN 'sku_blank'
      WHEN {_int('t_qty')} IS NULL THEN 'shipped_qty_not_integer'
      WHEN {_int('t_qty')} <= 0 THEN 'shipped_qty_not_positive'
      WHEN t_carrier IS NOT NULL AND t_carrier NOT IN ('FedEx', 'UPS') THEN 'carrier_not_allowed'
      WHEN ship_date IS NULL OR ship_date = '' THEN 'ship_date_missing'
    END AS rule
  FROM f_clean
),
raw_fulfillment AS (
  SELECT t_fulfillment_id AS fulfillment_id, nullif(order_ref, '') AS order_ref,
         nullif(account_id, '') AS account_id, t_sku AS sku, CAST(t_qty AS BIGINT) AS shipped_qty,
         nullif(ship_date, '') AS ship_date, t_carrier AS carrier,
         CASE WHEN lower({_strip('t_flag')}) IN ('true', '1', 'yes') THEN true
              WHEN lower({_strip('t_flag')}) IN ('false', '0', 'no') THEN false END AS delivery_confirmed,
         nullif(notes, '') AS notes
  FROM f_checked WHERE rule IS NULL
),
stg_orders AS (
  SELECT order_id, customer_code, customer_name, product_code, {_sku('product_code')} AS canonical_sku,
         product_description, ordered_qty, {_date('order_date')} AS order_date,
         {_date('requested_ship_date')} AS requested_ship_date, coalesce(region, 'UNKNOWN') AS region, rep_id
  FROM raw_orders
),
f_repeated AS (
  SELECT fulfillment_id FROM raw_fulfillment GROUP BY fulfillment_id HAVING count(*) > 1
),
f_latest AS (
  SELECT * FROM raw_fulfillment
  QUALIFY row_number() OVER (
    PARTITION BY fulfillment_id
    ORDER BY ship_date DESC NULLS LAST, order_ref DESC NULLS LAST, account_id DESC NULLS LAST,
             sku DESC NULLS LAST, shipped_qty DESC NULLS LAST, carrier DESC NULLS LAST,
             delivery_confirmed DESC NULLS LAST, notes DESC NULLS LAST) = 1
),
stg_fulfillment AS (
  SELECT fulfillment_id, {_int(_strip('order_ref'))} AS order_ref, account_id, sku AS raw_sku,
         {_sku('sku')} AS canonical_sku, shipped_qty, CAST(strptime(ship_date, '%Y-%m-%d') AS DATE) AS ship_date,
         carrier, delivery_confirmed, notes, fulfillment_id IN (FROM f_repeated) AS _is_duplicate,
         contains(lower(notes), 'partial') AS is_partial_shipment
  FROM f_latest
),
order_state AS (  -- each order_id once: its number of staged rows, and whether a shipment names it
  SELECT order_id, count(*) AS copies,
         order_id IN (SELECT order_ref FROM stg_fulfillment WHERE order_ref IS NOT NULL) AS named
  FROM stg_orders GROUP BY order_id
),
sku_pool AS (
  SELECT canonical_sku, count(DISTINCT order_id) AS candidates, max(order_id) AS some_order
  FROM stg_orders SEMI JOIN (FROM order_state WHERE NOT named) USING (order_id)
  GROUP BY canonical_sku
),
shipment_class AS (
  SELECT f.*, coalesce(p.candidates, 0) AS candidates,
         CASE WHEN f.order_ref IS NULL AND p.candidates = 1 THEN p.some_order ELSE s.order_id END AS linked_order,
         CASE WHEN s.copies > 0 THEN 'direct'
              WHEN f.order_ref IS NULL AND p.candidates = 1 THEN 'inferred'
              ELSE 'unmatched_fulfillment' END AS match_type
  FROM stg_fulfillment f
  LEFT JOIN order_state s ON s.order_id = f.order_ref
  LEFT JOIN sku_pool p USING (canonical_sku)
),
match_map AS (
  SELECT o.order_id, c.fulfillment_id, coalesce(c.match_type, 'unmatched_order') AS match_type
  FROM stg_orders o FULL JOIN shipment_class c ON c.linked_order = o.order_id
),
reconciled_lines AS (  -- an order_id staged k times gives each of its map rows k lines
  SELECT coalesce(match_type, 'unmatched_order') AS match_type,
         o.*,
         c.fulfillment_id, raw_sku, shipped_qty, ship_date, carrier, delivery_confirmed, is_partial_shipment,
         _is_duplicate, notes, ifnull(shipped_qty, 0) AS fill_qty,
         ifnull(shipped_qty, 0)::DOUBLE / nullif(ordered_qty, 0) AS fill_rate,
         ifnull(shipped_qty, 0) > ifnull(ordered_qty, 0) AS is_overfilled
  FROM stg_orders o
  FULL JOIN shipment_class c ON c.linked_order = o.order_id
  LEFT JOIN (SELECT order_id AS again FROM stg_orders) k ON k.again = o.order_id
),
order_totals AS (
  SELECT order_id, max(ordered_qty) AS ordered_qty, min(order_date) AS order_date,
         max(requested_ship_date) AS requested_ship_date
  FROM stg_orders GROUP BY order_id
),
sent AS (
  SELECT linked_order AS order_id, ship_date, shipped_qty FROM shipment_class WHERE linked_order IS NOT NULL
),
crosswalk AS (
  SELECT account_id, customer_code, count(DISTINCT fulfillment_id) AS shipments
  FROM shipment_class c JOIN stg_orders o ON o.order_id = c.order_ref
  WHERE account_id IS NOT NULL GROUP BY ALL
),
mart_fill_rate AS (
  SELECT md5(coalesce(CAST(canonical_sku AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CAST(region AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS fill_rate_id,
         canonical_sku AS product_code, region,
         CAST(sum(ordered_qty) AS BIGINT) AS total_ordered_qty,
         CAST(sum(fill_qty) AS BIGINT) AS total_shipped_qty,
         CASE WHEN sum(ordered_qty) = 0 THEN 0.0
              ELSE least(CAST(sum(fill_qty) AS DOUBLE) / sum(ordered_qty), 1.0) END AS fill_rate_pct
  FROM reconciled_lines WHERE match_type IN ('direct', 'inferred')
  GROUP BY canonical_sku, region
),
mart_unfulfilled_orders AS (
  SELECT order_id, customer_code, customer_name, product_code, canonical_sku, region, ordered_qty,
         ordered_qty AS qty_at_risk, order_date, requested_ship_date, rep_id
  FROM reconciled_lines WHERE match_type = 'unmatched_order'
),
mart_unmatched_fulfillments AS (
  SELECT fulfillment_id, raw_sku AS sku, canonical_sku, shipped_qty, shipped_qty AS volume_at_risk,
         ship_date, carrier, notes
  FROM reconciled_lines WHERE match_type = 'unmatched_fulfillment'
)
"""

# Final SELECT of each job over the relations above.
SELECTS = {
    "gate_order_feed": "SELECT file_id, line_no, order_id, rule FROM o_checked WHERE rule IS NOT NULL",
    "gate_shipment_feed": "SELECT file_id, line_no, fulfillment_id, rule FROM f_checked WHERE rule IS NOT NULL",
    "load_order_feed": "SELECT * FROM raw_orders",
    "load_shipment_feed": "SELECT * FROM raw_fulfillment",
    "stage_orders": "SELECT * FROM stg_orders",
    "stage_shipments": "SELECT * FROM stg_fulfillment",
    "flag_duplicate_shipments": "SELECT *, fulfillment_id IN (FROM f_repeated) AS _is_duplicate FROM raw_fulfillment",
    "latest_shipment_per_id": "SELECT * FROM f_latest",
    "direct_matches": "SELECT * FROM match_map WHERE match_type = 'direct'",
    "open_orders": "SELECT * FROM stg_orders SEMI JOIN (FROM order_state WHERE NOT named) USING (order_id)",
    "inference_candidates": """
        SELECT fulfillment_id, canonical_sku, candidates, linked_order AS only_order_id
        FROM shipment_class WHERE order_ref IS NULL""",
    "inferred_matches": "SELECT * FROM match_map WHERE match_type = 'inferred'",
    "match_map": "SELECT * FROM match_map",
    "reconciled_lines": "SELECT * FROM reconciled_lines",
    "fill_rate_by_sku_region": "SELECT * FROM mart_fill_rate",
    "unfulfilled_orders": "SELECT * FROM mart_unfulfilled_orders",
    "unmatched_shipments": "SELECT * FROM mart_unmatched_fulfillments",
    "overfilled_lines": """
        SELECT order_id, fulfillment_id, match_type, canonical_sku, ordered_qty, shipped_qty,
               shipped_qty - ordered_qty AS excess_qty, fill_rate
        FROM reconciled_lines WHERE match_type IN ('direct', 'inferred') AND is_overfilled""",
    "partial_shipment_lines": """
        SELECT order_id, fulfillment_id, match_type, ordered_qty, shipped_qty, fill_rate, notes
        FROM reconciled_lines WHERE match_type IN ('direct', 'inferred') AND is_partial_shipment""",
    "fill_rate_by_region": """
        SELECT region, count(DISTINCT canonical_sku) AS products,
               CAST(sum(ordered_qty) AS BIGINT) AS total_ordered_qty,
               CAST(sum(fill_qty) AS BIGINT) AS total_shipped_qty,
               CASE WHEN sum(ordered_qty) = 0 THEN 0.0
                    ELSE least(CAST(sum(fill_qty) AS DOUBLE) / sum(ordered_qty), 1.0) END AS fill_rate_pct
        FROM reconciled_lines WHERE match_type IN ('direct', 'inferred') GROUP BY region""",
    "fill_rate_by_customer": """
        SELECT customer_code, count(DISTINCT order_id) AS orders,
               count(DISTINCT CASE WHEN match_type = 'unmatched_order' THEN order_id END) AS unfulfilled_orders,
               CAST(coalesce(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN ordered_qty END), 0) AS BIGINT)
                 AS total_ordered_qty,
               CAST(coalesce(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN fill_qty END), 0) AS BIGINT)
                 AS total_shipped_qty,
               CASE WHEN coalesce(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN ordered_qty END), 0) = 0
                    THEN 0.0
                    ELSE least(CAST(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN fill_qty END) AS DOUBLE)
                               / sum(CASE WHEN match_type IN ('direct', 'inferred') THEN ordered_qty END), 1.0)
               END AS fill_rate_pct
        FROM reconciled_lines WHERE customer_code IS NOT NULL GROUP BY customer_code""",
    "fill_rate_by_rep": """
        SELECT rep_id, count(DISTINCT customer_code) AS customers, count(DISTINCT order_id) AS orders,
               count(DISTINCT CASE WHEN match_type = 'unmatched_order' THEN order_id END) AS unfulfilled_orders,
               CAST(coalesce(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN ordered_qty END), 0) AS BIGINT)
                 AS total_ordered_qty,
               CAST(coalesce(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN fill_qty END), 0) AS BIGINT)
                 AS total_shipped_qty,
               CASE WHEN coalesce(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN ordered_qty END), 0) = 0
                    THEN 0.0
                    ELSE least(CAST(sum(CASE WHEN match_type IN ('direct', 'inferred') THEN fill_qty END) AS DOUBLE)
                               / sum(CASE WHEN match_type IN ('direct', 'inferred') THEN ordered_qty END), 1.0)
               END AS fill_rate_pct
        FROM reconciled_lines WHERE order_id IS NOT NULL GROUP BY rep_id""",
    "backlog_by_sku_region": """
        SELECT canonical_sku, region, count(*) AS rows, count(DISTINCT order_id) AS orders,
               CAST(sum(qty_at_risk) AS BIGINT) AS qty_at_risk, min(order_date) AS oldest_order_date
        FROM mart_unfulfilled_orders GROUP BY canonical_sku, region""",
    "unmatched_volume_by_sku": """
        SELECT f.canonical_sku, count(*) AS shipments, CAST(sum(u.volume_at_risk) AS BIGINT) AS volume_at_risk,
               max(u.ship_date) AS latest_ship_date, count(f.order_ref) AS dangling_refs
        FROM mart_unmatched_fulfillments u JOIN stg_fulfillment f USING (fulfillment_id)
        GROUP BY f.canonical_sku""",
    "shipped_qty_conservation": """
        SELECT s AS staged_shipped, l AS linked_shipped, u AS unmatched_shipped,
               l + u - s AS surplus, l + u - s = 0 AS balanced
        FROM (SELECT
          (SELECT CAST(coalesce(sum(shipped_qty), 0) AS BIGINT) FROM stg_fulfillment) AS s,
          (SELECT CAST(coalesce(sum(fill_qty), 0) AS BIGINT) FROM reconciled_lines
             WHERE match_type IN ('direct', 'inferred')) AS l,
          (SELECT CAST(coalesce(sum(volume_at_risk), 0) AS BIGINT) FROM mart_unmatched_fulfillments) AS u)""",
    "match_summary": """
        SELECT m.match_type, m.map_rows, l.lines, l.ordered_qty, l.shipped_qty
        FROM (SELECT match_type, count(*) AS map_rows FROM match_map GROUP BY match_type) m
        JOIN (SELECT match_type, count(*) AS lines,
                     CAST(sum(coalesce(ordered_qty, 0)) AS BIGINT) AS ordered_qty,
                     CAST(sum(fill_qty) AS BIGINT) AS shipped_qty
              FROM reconciled_lines GROUP BY match_type) l USING (match_type)""",
    "split_shipment_orders": """
        SELECT p.order_id, p.shipments, p.direct_shipments, p.inferred_shipments, o.ordered_qty, s.shipped_qty
        FROM (SELECT order_id, count(DISTINCT fulfillment_id) AS shipments,
                     count(DISTINCT CASE WHEN match_type = 'direct' THEN fulfillment_id END) AS direct_shipments,
                     count(DISTINCT CASE WHEN match_type = 'inferred' THEN fulfillment_id END) AS inferred_shipments
              FROM match_map WHERE match_type IN ('direct', 'inferred')
              GROUP BY order_id HAVING count(DISTINCT fulfillment_id) >= 2) p
        JOIN (SELECT order_id, max(ordered_qty) AS ordered_qty FROM stg_orders GROUP BY order_id) o USING (order_id)
        JOIN (SELECT l.order_id, CAST(sum(f.shipped_qty) AS BIGINT) AS shipped_qty
              FROM (SELECT DISTINCT order_id, fulfillment_id FROM match_map
                    WHERE match_type IN ('direct', 'inferred')) l
              JOIN stg_fulfillment f USING (fulfillment_id)
              GROUP BY l.order_id) s USING (order_id)""",
    "unmatched_shipment_reasons": """
        SELECT fulfillment_id, canonical_sku,
               CASE WHEN order_ref IS NOT NULL THEN 'dangling_reference'
                    WHEN candidates = 0 THEN 'no_candidate' ELSE 'several_candidates' END AS reason,
               CASE WHEN order_ref IS NULL THEN candidates END AS candidates
        FROM shipment_class WHERE match_type = 'unmatched_fulfillment'""",
    "order_fulfillment_status": """
        SELECT order_id, order_date, requested_ship_date, ordered_qty, ifnull(n, 0) AS shipments,
               ifnull(q, 0)::BIGINT AS shipped_qty, greatest(ordered_qty - ifnull(q, 0), 0)::BIGINT AS open_qty,
               CASE WHEN n IS NULL THEN 'unfulfilled' WHEN q < ordered_qty THEN 'partial'
                    WHEN q = ordered_qty THEN 'complete' ELSE 'overfilled' END AS status,
               completed_on,
               CASE WHEN requested_ship_date IS NOT NULL
                    THEN ifnull(completed_on <= requested_ship_date, false) END AS on_time
        FROM order_totals
        LEFT JOIN (SELECT order_id, count(*) AS n, sum(shipped_qty) AS q FROM sent GROUP BY order_id)
          USING (order_id)
        LEFT JOIN (SELECT order_id, min(ship_date) AS completed_on
                   FROM (SELECT a.order_id, a.ship_date, sum(b.shipped_qty) AS by_then
                         FROM (SELECT DISTINCT order_id, ship_date FROM sent) a
                         JOIN sent b ON b.order_id = a.order_id AND b.ship_date <= a.ship_date GROUP BY ALL)
                   JOIN order_totals USING (order_id) WHERE by_then >= ordered_qty GROUP BY order_id)
          USING (order_id)""",
    "monthly_backlog": """
        SELECT last_day(m) AS month_end,
               count(*) FILTER (date_trunc('month', order_date) = m) AS orders_placed,
               ifnull(sum(ordered_qty) FILTER (date_trunc('month', order_date) = m), 0)::BIGINT AS units_ordered,
               count(*) FILTER (ordered_qty > q) AS open_orders,
               ifnull(sum(ordered_qty - q) FILTER (ordered_qty > q), 0)::BIGINT AS open_units
        FROM (SELECT m, o.order_id, order_date, ordered_qty, ifnull(sum(shipped_qty), 0) AS q
              FROM (SELECT unnest(generate_series(
                      date_trunc('month', min(order_date)),
                      date_trunc('month', greatest(max(order_date), (SELECT max(ship_date) FROM sent))),
                      INTERVAL 1 MONTH))::DATE AS m FROM order_totals)
              JOIN order_totals o ON o.order_date <= last_day(m)
              LEFT JOIN sent s ON s.order_id = o.order_id AND s.ship_date <= last_day(m)
              GROUP BY ALL)
        GROUP BY m""",
    "account_customer_crosswalk": """
        SELECT account_id, customer_code, shipments, shipments / total AS share,
               row_number() OVER (PARTITION BY account_id ORDER BY shipments DESC, customer_code) = 1 AS is_main
        FROM crosswalk JOIN (SELECT account_id, count(*) AS total FROM shipment_class
                             WHERE match_type = 'direct' GROUP BY account_id) USING (account_id)""",
    "trace_unmatched_shipments": """
        SELECT fulfillment_id, f.canonical_sku, f.account_id, f.shipped_qty, m.customer_code,
               count(DISTINCT o.order_id) AS candidates,
               CASE WHEN count(DISTINCT o.order_id) = 1 THEN min(o.order_id) END AS suggested_order_id
        FROM shipment_class f
        LEFT JOIN (SELECT account_id, customer_code FROM crosswalk
                   QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY shipments DESC, customer_code) = 1) m
          USING (account_id)
        LEFT JOIN (FROM stg_orders SEMI JOIN (FROM order_state WHERE NOT named) USING (order_id)) o
          ON o.canonical_sku = f.canonical_sku AND o.customer_code = m.customer_code
        WHERE f.order_ref IS NULL AND f.candidates > 1
        GROUP BY ALL""",
    "order_ref_status": """
        SELECT f.fulfillment_id, l.order_ref AS order_ref_text, f.order_ref,
               CASE WHEN l.order_ref IS NULL THEN 'missing'
                    WHEN f.order_ref IS NULL THEN 'not_numeric'
                    WHEN f.order_ref NOT IN (SELECT order_id FROM stg_orders) THEN 'dangling'
                    ELSE 'resolved' END AS status
        FROM stg_fulfillment f JOIN f_latest l USING (fulfillment_id)""",
    "duplicate_order_ids": """
        SELECT order_id, count(*) AS rows,
               count(DISTINCT (customer_code, customer_name, product_code, product_description, ordered_qty,
                               order_date, requested_ship_date, region, rep_id)) AS distinct_versions,
               count(DISTINCT (customer_code, customer_name, product_code, product_description, ordered_qty,
                               order_date, requested_ship_date, region, rep_id)) = 1 AS identical
        FROM raw_orders GROUP BY order_id HAVING count(*) > 1""",
    "sku_crosswalk": """
        SELECT 'orders' AS feed, product_code AS raw_code, {sku_p} AS canonical_sku, count(*) AS lines
        FROM raw_orders GROUP BY product_code
        UNION ALL
        SELECT 'fulfillment', sku, {sku_s}, count(*) FROM raw_fulfillment GROUP BY sku""".format(
        sku_p=_sku("product_code"), sku_s=_sku("sku")
    ),
    "parse_delivery_flags": """
        SELECT delivery_confirmed AS raw_value,
               CASE WHEN lower({s}) IN ('true', '1', 'yes') THEN true
                    WHEN lower({s}) IN ('false', '0', 'no') THEN false END AS confirmed,
               count(*) AS lines
        FROM shipment_export GROUP BY delivery_confirmed""".format(s=_strip("delivery_confirmed")),
    "malformed_fulfillment_ids": """
        SELECT file_id, line_no, t_fulfillment_id AS fulfillment_id FROM f_clean
        WHERE t_fulfillment_id IS NOT NULL AND NOT regexp_full_match(t_fulfillment_id, 'F-[0-9]{4,}')""",
    "blank_to_null_orders": """
        SELECT file_id, line_no, t_order_id AS order_id, t_customer_code AS customer_code, customer_name,
               t_product_code AS product_code, product_description, ordered_qty, t_order_date AS order_date,
               t_requested AS requested_ship_date, t_region AS region, rep_id
        FROM o_clean""",
    "missing_required_fields": """
        SELECT 'orders' AS feed, file_id, line_no, 'order_id' AS column_name FROM o_clean WHERE t_order_id IS NULL
        UNION ALL SELECT 'orders', file_id, line_no, 'customer_code' FROM o_clean WHERE t_customer_code IS NULL
        UNION ALL SELECT 'orders', file_id, line_no, 'product_code' FROM o_clean WHERE t_product_code IS NULL
        UNION ALL SELECT 'fulfillment', file_id, line_no, 'fulfillment_id' FROM f_clean WHERE t_fulfillment_id IS NULL
        UNION ALL SELECT 'fulfillment', file_id, line_no, 'sku' FROM f_clean WHERE t_sku IS NULL""",
    "non_integer_fields": """
        SELECT 'orders' AS feed, file_id, line_no, 'order_id' AS column_name, order_id AS value FROM o_clean
        WHERE t_order_id IS NOT NULL AND {int_oid} IS NULL
        UNION ALL SELECT 'orders', file_id, line_no, 'ordered_qty', ordered_qty FROM o_clean WHERE {int_oq} IS NULL
        UNION ALL SELECT 'fulfillment', file_id, line_no, 'shipped_qty', shipped_qty FROM f_clean
        WHERE {int_fq} IS NULL""".format(int_oid=_int("t_order_id"), int_oq=_int("t_qty"), int_fq=_int("t_qty")),
    "non_positive_quantities": """
        SELECT 'orders' AS feed, file_id, line_no, 'ordered_qty' AS column_name, {int_oq} AS qty FROM o_clean
        WHERE {int_oq} <= 0
        UNION ALL SELECT 'fulfillment', file_id, line_no, 'shipped_qty', {int_fq} FROM f_clean
        WHERE {int_fq} <= 0""".format(int_oq=_int("t_qty"), int_fq=_int("t_qty")),
    "out_of_domain_values": """
        SELECT 'orders' AS feed, file_id, line_no, 'region' AS column_name, t_region AS value FROM o_clean
        WHERE t_region NOT IN ('SOUTH', 'NORTHEAST', 'MIDWEST', 'WEST', 'SOUTHEAST')
        UNION ALL SELECT 'fulfillment', file_id, line_no, 'carrier', t_carrier FROM f_clean
        WHERE t_carrier NOT IN ('FedEx', 'UPS')""",
    "invalid_order_dates": """
        SELECT file_id, line_no, 'order_date' AS column_name, t_order_date AS value FROM o_clean
        WHERE t_order_date IS NOT NULL AND {d1} IS NULL
        UNION ALL SELECT file_id, line_no, 'requested_ship_date', t_requested FROM o_clean
        WHERE t_requested IS NOT NULL AND {d2} IS NULL""".format(d1=_date("t_order_date"), d2=_date("t_requested")),
    "duplicate_shipment_warnings": """
        SELECT fid AS fulfillment_id, count(*) AS occurrences, count(*) - 1 AS warnings,
               count(DISTINCT (fulfillment_id, order_ref, account_id, sku, shipped_qty, ship_date, carrier,
                               t_flag, notes)) AS distinct_versions
        FROM (SELECT *, {fid} AS fid FROM f_checked WHERE rule IS NULL)
        GROUP BY fid HAVING count(*) > 1""".format(fid=_strip("fulfillment_id")),
    "parse_order_dates": """
        SELECT raw_value, {d} AS parsed,
               CASE WHEN {us} IS NOT NULL THEN 'us' WHEN {iso} IS NOT NULL THEN 'iso' END AS format,
               count(*) AS lines
        FROM (SELECT order_date AS raw_value FROM raw_orders
              UNION ALL SELECT requested_ship_date FROM raw_orders)
        WHERE raw_value IS NOT NULL GROUP BY raw_value""".format(
        d=_date("raw_value"),
        us="CASE WHEN regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
        "THEN try_strptime(raw_value, '%m/%d/%Y') END",
        iso="CASE WHEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
        "THEN try_strptime(raw_value, '%Y-%m-%d') END",
    ),
    "late_arriving_shipments": """
        SELECT file_id, line_no, fid AS fulfillment_id, d AS ship_date, exported_at,
               CAST(floor((epoch_us(exported_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0) AS BIGINT)
                 AS days_late
        FROM (SELECT f.file_id, f.line_no, {fid} AS fid,
                     CASE WHEN regexp_full_match(f.ship_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                          THEN CAST(try_strptime(f.ship_date, '%Y-%m-%d') AS DATE) END AS d,
                     CAST(ff.exported_at AS TIMESTAMP) AS exported_at
              FROM f_checked f JOIN feed_files ff USING (file_id) WHERE f.rule IS NULL)
        WHERE d IS NOT NULL AND exported_at > CAST(d AS TIMESTAMP) + INTERVAL 7 DAY""".format(
        fid=_strip("f.fulfillment_id")
    ),
    "shipment_dedup_losses": """
        SELECT r.fulfillment_id, r.ship_date, r.shipped_qty, r.notes, k.ship_date AS kept_ship_date,
               k.shipped_qty AS kept_shipped_qty, k.notes AS kept_notes,
               coalesce(contains(lower(r.notes), 'partial'), false)
                 AND NOT coalesce(contains(lower(k.notes), 'partial'), false) AS lost_partial
        FROM (SELECT *, row_number() OVER (
                PARTITION BY fulfillment_id
                ORDER BY ship_date DESC NULLS LAST, order_ref DESC NULLS LAST, account_id DESC NULLS LAST,
                         sku DESC NULLS LAST, shipped_qty DESC NULLS LAST, carrier DESC NULLS LAST,
                         delivery_confirmed DESC NULLS LAST, notes DESC NULLS LAST) AS rn
              FROM raw_fulfillment) r
        JOIN f_latest k USING (fulfillment_id)
        WHERE r.rn > 1""",
    "check_feed_headers": """
        SELECT file_id, feed,
               list_sort(list_filter(req, lambda x: NOT list_contains(header, x))) AS missing,
               list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(decl, x)))) AS extra,
               len(list_filter(req, lambda x: NOT list_contains(header, x))) = 0 AS accepted
        FROM (SELECT *,
          CASE feed WHEN 'orders' THEN ['order_id', 'customer_code', 'customer_name', 'product_code',
                                         'product_description', 'ordered_qty', 'order_date',
                                         'requested_ship_date', 'region', 'rep_id']
                    ELSE ['fulfillment_id', 'order_ref', 'account_id', 'sku', 'shipped_qty', 'ship_date',
                          'carrier', 'notes'] END AS req,
          CASE feed WHEN 'orders' THEN ['order_id', 'customer_code', 'customer_name', 'product_code',
                                         'product_description', 'ordered_qty', 'order_date',
                                         'requested_ship_date', 'region', 'rep_id']
                    ELSE ['fulfillment_id', 'order_ref', 'account_id', 'sku', 'shipped_qty', 'ship_date',
                          'carrier', 'delivery_confirmed', 'notes'] END AS decl
          FROM feed_files)""",
}


# Declared data tests, stated once more for the reference statements.
_NOT_NULL = [
    ("raw_orders", ["order_id", "customer_code", "product_code", "ordered_qty", "order_date"]),
    ("raw_fulfillment", ["fulfillment_id", "sku", "shipped_qty"]),
    ("stg_orders", ["order_id", "customer_code", "product_code", "canonical_sku", "ordered_qty", "order_date", "region"]),
    ("stg_fulfillment", ["fulfillment_id", "raw_sku", "canonical_sku", "shipped_qty", "ship_date"]),
    ("match_map", ["match_type"]),
    ("reconciled_lines", ["match_type", "fill_qty"]),
    ("mart_fill_rate", ["fill_rate_id", "product_code", "region", "total_ordered_qty", "total_shipped_qty", "fill_rate_pct"]),
    ("mart_unfulfilled_orders", ["order_id", "qty_at_risk", "customer_code", "product_code", "region"]),
    ("mart_unmatched_fulfillments", ["fulfillment_id", "sku", "shipped_qty", "volume_at_risk"]),
]
_UNIQUE = [
    ("raw_orders", "order_id"),
    ("stg_orders", "order_id"),
    ("stg_fulfillment", "fulfillment_id"),
    ("mart_fill_rate", "fill_rate_id"),
    ("mart_unfulfilled_orders", "order_id"),
    ("mart_unmatched_fulfillments", "fulfillment_id"),
]
# Model names under which the checks report each relation.
_MODEL_NAME = {"match_map": "int_order_match_map", "reconciled_lines": "int_orders_fulfillment_joined"}
_LABELS = "('direct', 'inferred', 'unmatched_order', 'unmatched_fulfillment')"


def _check(check: str, relation: str, column: str, severity: str, observed: str) -> str:
    name = _MODEL_NAME.get(relation, relation)
    passed = "observed > 0" if check == "raw_row_count" else "observed = 0"
    col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{check}' AS check_name, '{name}' AS relation, {col} AS column_name, "
        f"'{severity}' AS severity, observed, {passed} AS passed "
        f"FROM (SELECT CAST(({observed}) AS BIGINT) AS observed)"
    )


_NOT_NULL_SQL = "\nUNION ALL ".join(
    _check("not_null", rel, c, "error", f"SELECT count(*) FROM {rel} WHERE {c} IS NULL")
    for rel, cols in _NOT_NULL
    for c in cols
)
_UNIQUE_SQL = "\nUNION ALL ".join(
    _check(
        "unique", rel, c, "error",
        f"SELECT count(*) FROM (SELECT {c} FROM {rel} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)",
    )
    for rel, c in _UNIQUE
)
_ACCEPTED_SQL = "\nUNION ALL ".join(
    [
        _check("accepted_values", "stg_orders", "region", "error",
               "SELECT count(DISTINCT region) FROM stg_orders WHERE region NOT IN "
               "('SOUTH', 'NORTHEAST', 'MIDWEST', 'WEST', 'SOUTHEAST', 'UNKNOWN')"),
        _check("accepted_values", "stg_fulfillment", "carrier", "error",
               "SELECT count(DISTINCT carrier) FROM stg_fulfillment WHERE carrier NOT IN ('FedEx', 'UPS')"),
        _check("accepted_values", "match_map", "match_type", "error",
               f"SELECT count(DISTINCT match_type) FROM match_map WHERE match_type NOT IN {_LABELS}"),
        _check("accepted_values", "reconciled_lines", "match_type", "error",
               f"SELECT count(DISTINCT match_type) FROM reconciled_lines WHERE match_type NOT IN {_LABELS}"),
    ]
)
_BOUNDS_SQL = "\nUNION ALL ".join(
    [
        _check("no_negative_fill_rate", "mart_fill_rate", "fill_rate_pct", "error",
               "SELECT count(*) FROM mart_fill_rate WHERE fill_rate_pct < 0"),
        _check("fill_rate_not_above_one", "mart_fill_rate", "fill_rate_pct", "warn",
               "SELECT count(*) FROM mart_fill_rate WHERE fill_rate_pct > 1.0"),
    ]
)
_QTY_SQL = _check("qty_at_risk_positive", "mart_unfulfilled_orders", "qty_at_risk", "error",
                  "SELECT count(*) FROM mart_unfulfilled_orders WHERE qty_at_risk <= 0")
_RUN_SQL = "\nUNION ALL ".join(
    [
        _check("raw_row_count", "raw_orders", None, "error", "SELECT count(*) FROM raw_orders"),
        _check("raw_row_count", "raw_fulfillment", None, "error", "SELECT count(*) FROM raw_fulfillment"),
        _check("no_null_key", "stg_orders", "order_id", "error",
               "SELECT count(*) FROM stg_orders WHERE order_id IS NULL"),
        _check("no_null_key", "stg_fulfillment", "fulfillment_id", "error",
               "SELECT count(*) FROM stg_fulfillment WHERE fulfillment_id IS NULL"),
    ]
)
_CONTRACT = [
    ("raw_orders", [("order_id", "bigint", False), ("customer_code", "string", False),
                    ("customer_name", "string", True), ("product_code", "string", False),
                    ("product_description", "string", True), ("ordered_qty", "bigint", False),
                    ("order_date", "string", False), ("requested_ship_date", "string", True),
                    ("region", "string", True), ("rep_id", "string", True)]),
    ("raw_fulfillment", [("fulfillment_id", "string", False), ("order_ref", "string", True),
                         ("account_id", "string", True), ("sku", "string", False),
                         ("shipped_qty", "bigint", False), ("ship_date", "string", False),
                         ("carrier", "string", True), ("delivery_confirmed", "boolean", True),
                         ("notes", "string", True)]),
]
_CONTRACT_SQL = "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, '{c}' AS column_name, '{t}' AS declared_type, {str(n).lower()} AS nullable, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"{str(n).lower()} OR count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {rel}"
    for rel, cols in _CONTRACT
    for c, t, n in cols
)
SELECTS["not_null_checks"] = _NOT_NULL_SQL
SELECTS["unique_checks"] = _UNIQUE_SQL
SELECTS["accepted_values_checks"] = _ACCEPTED_SQL
SELECTS["fill_rate_bounds_checks"] = _BOUNDS_SQL
SELECTS["qty_at_risk_check"] = _QTY_SQL
SELECTS["quality_report"] = "\nUNION ALL ".join([_NOT_NULL_SQL, _UNIQUE_SQL, _ACCEPTED_SQL, _BOUNDS_SQL, _QTY_SQL])
SELECTS["daily_reconciliation_run"] = SELECTS["quality_report"] + "\nUNION ALL " + _RUN_SQL
SELECTS["enforce_raw_contract"] = _CONTRACT_SQL
SELECTS["load_feeds_report"] = """
    SELECT 'orders' AS feed,
           (SELECT count(*) FROM feed_files WHERE feed = 'orders') AS files_read,
           (SELECT count(*) FROM o_checked) AS lines_read,
           (SELECT count(*) FROM o_checked WHERE rule IS NULL) AS lines_loaded,
           (SELECT count(*) FROM o_checked WHERE rule IS NOT NULL) AS lines_quarantined,
           (SELECT count(DISTINCT order_id) FROM raw_orders) AS distinct_keys_loaded,
           (SELECT count(*) FROM (SELECT order_id FROM raw_orders GROUP BY order_id HAVING count(*) > 1))
             AS repeated_keys
    UNION ALL
    SELECT 'fulfillment',
           (SELECT count(*) FROM feed_files WHERE feed = 'fulfillment'),
           (SELECT count(*) FROM f_checked),
           (SELECT count(*) FROM f_checked WHERE rule IS NULL),
           (SELECT count(*) FROM f_checked WHERE rule IS NOT NULL),
           (SELECT count(DISTINCT fulfillment_id) FROM raw_fulfillment),
           (SELECT count(*) FROM (SELECT fulfillment_id FROM raw_fulfillment GROUP BY fulfillment_id
                                  HAVING count(*) > 1))"""
SELECTS["build_reconciliation_models"] = "SELECT * FROM reconciled_lines"
SELECTS["scan_order_export"] = """
    SELECT file_id, line_no, order_id, customer_code, customer_name, product_code, product_description,
           ordered_qty, order_date, requested_ship_date, region, rep_id
    FROM order_export"""
SELECTS["scan_shipment_export"] = """
    SELECT file_id, line_no, fulfillment_id, order_ref, account_id, sku, shipped_qty, ship_date, carrier,
           t_flag AS delivery_confirmed, notes
    FROM f_clean"""
SELECTS["publish_layers"] = """
    SELECT 'staging' AS namespace, 'stg_orders' AS relation, (SELECT count(*) FROM stg_orders) AS row_count
    UNION ALL SELECT 'staging', 'stg_fulfillment', (SELECT count(*) FROM stg_fulfillment)
    UNION ALL SELECT 'marts', 'mart_fill_rate', (SELECT count(*) FROM mart_fill_rate)
    UNION ALL SELECT 'marts', 'mart_unfulfilled_orders', (SELECT count(*) FROM mart_unfulfilled_orders)
    UNION ALL SELECT 'marts', 'mart_unmatched_fulfillments', (SELECT count(*) FROM mart_unmatched_fulfillments)"""


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    return f"WITH {MODELS_SQL.strip()}\n{SELECTS[name].strip()}"


def reference_names() -> list[str]:
    return sorted(SELECTS)
