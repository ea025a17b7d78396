"""Approximate jobs stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans.layers import Layers
from strata.plans.settings import SNAPSHOT_RUN
from strata.sources.bronze import read_bronze


def _within(approx: int, exact: int) -> bool:
    if exact < 20:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_customers_per_month(spark, medium_dir, odd_dir, which):
    d = medium_dir if which == "medium" else odd_dir
    fact = Layers(spark, d, SNAPSHOT_RUN).fact_sales
    rows = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    exact = {
        r.month: (r.lines, r.customers)
        for r in rows.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_key").alias("customers"))
        .collect()
    }
    got = {r.month: (r.lines, r.approx_customers) for r in jobs.approx_customers_per_month(spark, d).collect()}
    assert set(got) == set(exact)
    for month, (lines, approx) in got.items():
        assert lines == exact[month][0]
        assert _within(approx, exact[month][1])


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_amount_quantiles_rank_bounds(spark, medium_dir, odd_dir, which):
    d = medium_dir if which == "medium" else odd_dir
    fact = Layers(spark, d, SNAPSHOT_RUN).fact_sales
    rows = fact.where(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull()).select(
        F.year("order_date").alias("y"), "sales_amount"
    )
    amounts: dict[int, list[int]] = {}
    for r in rows.collect():
        amounts.setdefault(r.y, []).append(r.sales_amount)
    got = jobs.approx_sales_amount_quantiles(spark, d).collect()
    assert {r.order_year for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.order_year])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Some position of v (ties may take any of theirs) must be within the rank bound.
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = q * n
            slack = 0.01 * n + 1
            assert first - slack <= target <= last + slack


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_frequent_products(spark, medium_dir, odd_dir, which):
    d = medium_dir if which == "medium" else odd_dir
    sales = read_bronze(spark, d, "crm_sales_details")
    n = sales.count()
    exact = {r.sls_prd_key: r["count"] for r in sales.where(F.col("sls_prd_key").isNotNull()).groupBy("sls_prd_key").count().collect()}
    got = {r.sls_prd_key: (r.approx_lines, r.share) for r in jobs.approx_frequent_products(spark, d).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, (approx, share) in got.items():
        assert abs(approx - exact[key]) <= 0.001 * n
        assert share == pytest.approx(approx / n)


def test_approximate_profile_matches_exact_counts(spark, odd_dir):
    exact = {(r.table_name, r.column_name): r for r in jobs.profile_bronze_columns(spark, odd_dir).collect()}
    approx = jobs.approx_profile_bronze_columns(spark, odd_dir).collect()
    assert {(r.table_name, r.column_name) for r in approx} == set(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.row_count, r.nulls) == (e.row_count, e.nulls)
        assert _within(r.approx_distinct, e.distinct_values)


def test_segments_cover_each_customer_once(spark, small_dir):
    seg = jobs.customer_segments(spark, small_dir)
    rows = seg.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    dated = [r for r in rows if r.recency_days is not None]
    assert {r.segment for r in dated} <= {1, 2, 3, 4}
    # Segment 1 has the highest mean spend.
    means = {}
    for r in dated:
        means.setdefault(r.segment, []).append(r.monetary)
    avg = {k: sum(v) / len(v) for k, v in means.items()}
    assert max(avg, key=avg.get) == 1
    # Frequency and spend agree with an exact per-customer aggregation of silver sales.
    sales = Layers(spark, small_dir, SNAPSHOT_RUN).sales
    exact = {
        r.sls_cust_id: (r.f, r.m)
        for r in sales.groupBy("sls_cust_id")
        .agg(F.count_distinct("sls_ord_num").alias("f"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("m"))
        .collect()
    }
    for r in rows:
        assert (r.frequency, r.monetary) == exact[r.customer_id]


def test_forecast_extends_each_category_history(spark, small_dir):
    fc = jobs.sales_forecast_monthly(spark, small_dir).collect()
    w = Layers(spark, small_dir, SNAPSHOT_RUN)
    last = {
        r.category: r.last
        for r in w.sales.join(
            w.dim_products.select(F.upper(F.rtrim("product_number")).alias("_pn"), "category"),
            F.upper(F.rtrim("sls_prd_key")) == F.col("_pn"),
            "left",
        )
        .where(F.col("sls_order_dt").isNotNull())
        .groupBy("category")
        .agg(F.max(F.trunc("sls_order_dt", "month")).alias("last"))
        .collect()
    }
    per_category: dict = {}
    for r in fc:
        per_category.setdefault(r.category, []).append(r.month)
        assert r.forecast_sales >= 0
    assert set(per_category) == set(last)
    for cat, months in per_category.items():
        assert len(months) == 3
        assert min(months) > last[cat]
