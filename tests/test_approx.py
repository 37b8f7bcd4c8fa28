"""Approximate summaries against exact answers computed in DuckDB."""

import math

from fillwise.plans import reconcile
from fillwise.plans.reference_sql import MODELS_SQL
from tests.compare import duckdb_rows


def exact(data_dir, select):
    # Values come back rounded to 9 decimal places.
    _, rows = duckdb_rows(data_dir, f"WITH {MODELS_SQL.strip()}\n{select}")
    return list(rows.elements())


def test_customers_per_sku_within_tolerance(spark, sf_mid):
    truth = {
        sku: (n, rows)
        for sku, n, rows in exact(
            sf_mid,
            "SELECT canonical_sku, count(DISTINCT customer_code), count(*) FROM stg_orders GROUP BY canonical_sku",
        )
    }
    got = {r["canonical_sku"]: r for r in reconcile.approx_customers_per_sku(spark, sf_mid).collect()}
    assert set(got) == set(truth)
    close = 0
    for sku, (n, rows) in truth.items():
        est = got[sku]["approx_customers"]
        assert got[sku]["orders"] == rows
        if n <= 100:
            assert est == n, sku
        assert abs(est - n) <= 0.15 * n
        close += abs(est - n) <= 0.05 * n
    assert close >= 0.95 * len(truth)


def test_fill_rate_quantiles_are_real_values_near_the_exact_rank(spark, sf_mid):
    values = {}
    for region, rate in exact(
        sf_mid,
        "SELECT region, fill_rate FROM reconciled_lines "
        "WHERE match_type IN ('direct', 'inferred') AND fill_rate IS NOT NULL",
    ):
        values.setdefault(region, []).append(rate)
    rows = reconcile.approx_fill_rate_quantiles(spark, sf_mid).collect()
    assert {r["region"] for r in rows} == set(values)
    assert len(rows) == 5 * len(values)
    for r in rows:
        ordered = sorted(values[r["region"]])
        n = len(ordered)
        assert r["lines"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - r["fill_rate_at_p"]) < 1e-8]
        assert ranks, "quantile is not an actual fill rate"
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
