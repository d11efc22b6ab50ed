"""Profiles, distributions and correlations against check SQL."""

from __future__ import annotations

import pytest

from clickscope.plans import profile as jobs
from tests.helpers import assert_matches_sql, run_sql

EXACT = [
    ("table_shape", "TABLE_SHAPE_SQL"),
    ("preview_clicks", "PREVIEW_CLICKS_SQL"),
    ("describe_numeric", "DESCRIBE_NUMERIC_SQL"),
    ("category_counts", "CATEGORY_COUNTS_SQL"),
    ("colour_counts", "COLOUR_COUNTS_SQL"),
    ("monthly_activity", "MONTHLY_ACTIVITY_SQL"),
    ("daily_activity", "DAILY_ACTIVITY_SQL"),
    ("top_countries", "TOP_COUNTRIES_SQL"),
    ("decode_click_codes", "DECODE_CLICK_CODES_SQL"),
    ("class_balance", "CLASS_BALANCE_SQL"),
    ("check_domains", "CHECK_DOMAINS_SQL"),
    ("value_histograms", "VALUE_HISTOGRAMS_SQL"),
    ("density_curves", "DENSITY_CURVES_SQL"),
    ("correlation_matrix", "CORRELATION_MATRIX_SQL"),
    ("correlated_pairs", "CORRELATED_PAIRS_SQL"),
]


@pytest.mark.parametrize("job,sql", EXACT)
def test_profile_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(getattr(jobs, job)(spark, odd_dir), odd_dir, getattr(jobs, sql))


def test_histograms_have_all_bins(spark, sf_small):
    rows = jobs.value_histograms(spark, sf_small).collect()
    assert len(rows) == 90
    per_series = {}
    for r in rows:
        per_series[r.series] = per_series.get(r.series, 0) + r.rows
    n_prices = run_sql(sf_small, jobs.PREVIEW_CLICKS_SQL.replace("SELECT * FROM clicks ORDER BY click_id LIMIT 5",
                                                              "SELECT count(price) AS n FROM clicks"))
    assert per_series["click_price"] == int(n_prices["n"][0])


def test_approx_median_is_within_rank_error(spark, odd_dir):
    row = jobs.approx_median_price(spark, odd_dir).first()
    counts = run_sql(
        odd_dir,
        jobs.PREVIEW_CLICKS_SQL.replace(
            "SELECT * FROM clicks ORDER BY click_id LIMIT 5",
            f"SELECT count(price) AS n, count(*) FILTER (WHERE price < {row.median_price}) AS below, "
            f"count(*) FILTER (WHERE price > {row.median_price}) AS above FROM clicks",
        ),
    )
    n = int(counts["n"][0])
    assert row.n_prices == n
    assert counts["below"][0] <= n / 2 + 0.01 * n and counts["above"][0] <= n / 2 + 0.01 * n


def test_approx_quartiles_within_rank_error(spark, odd_dir):
    for r in jobs.approx_price_quartiles(spark, odd_dir).collect():
        cat = "IS NULL" if r.page1_main_category is None else f"= {r.page1_main_category}"
        for q, value in [(0.25, r.q25), (0.5, r.median), (0.75, r.q75)]:
            sql = jobs.PREVIEW_CLICKS_SQL.replace(
                "SELECT * FROM clicks ORDER BY click_id LIMIT 5",
                f"SELECT count(price) AS n, count(*) FILTER (WHERE price < {value}) AS below, "
                f"count(*) FILTER (WHERE price > {value}) AS above FROM clicks "
                f"WHERE price IS NOT NULL AND page1_main_category {cat}",
            )
            c = run_sql(odd_dir, sql)
            n = int(c["n"][0])
            assert r.n == n
            assert c["below"][0] <= q * n + 0.01 * n and c["above"][0] <= (1 - q) * n + 0.01 * n


def test_prune_plan_drops_every_primary(spark, sf_small):
    plan = {r.column_name: (r.action, r.partners) for r in jobs.prune_plan(spark, sf_small).collect()}
    assert len(plan) == 20
    assert plan["year"][0] == "dropped_id" and plan["session_id"][0] == "dropped_id"
    for name, (action, partners) in plan.items():
        if action == "kept":
            assert partners == 0 or partners is None
        if action == "dropped_correlated":
            assert partners > 0


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from clickscope.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    a = np.concatenate([rng.integers(0, 5, 3000), rng.normal(100, 20, 500).round(1), [1e9]])
    b = rng.normal(0, 1, 7)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("a", None)]
    df = spark.createDataFrame(rows, "key string, v double")
    got = {(r.key, r.p): r.value for r in exact_quantiles(df, [0.1, 0.25, 0.5, 0.9], ranges=8).collect()}
    for key, data in [("a", a), ("b", b)]:
        for p in [0.1, 0.25, 0.5, 0.9]:
            assert got[(key, p)] == pytest.approx(float(np.quantile(data, p)), rel=1e-12)
