"""Physical plans: JVM-only operators, no all-pairs joins, pruned scans and pushed filters."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.sources import extracts
from strata.sources.bronze import read_table

CORE = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "dim_customers",
    "dim_products",
    "fact_sales",
    "check_fact_integrity",
    "report_customers",
    "report_products",
    "sales_by_country_year",
    "customer_cohorts_monthly",
    "product_pairs_in_orders",
    "parse_sales_extracts",
    "profile_bronze_columns",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_all_pairs_joins(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_fact_is_not_shuffled_when_dimensions_are_small(spark, small_dir):
    plan = _plan(jobs.fact_sales(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and all("BroadcastExchange" in line for line in exchanges)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.check_product_pk(spark, small_dir))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert read == "prd_id:bigint"
    plan = _plan(jobs.check_order_number_spaces(spark, small_dir))
    assert re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1) == "sls_ord_num:string"


def test_landed_line_filters_reach_the_scan(spark, small_dir):
    lines = read_table(spark, small_dir, "extract_lines").where(F.col("target_table") == "crm_sales_details")
    plan = _plan(extracts.checked_lines(lines, ("crm_sales_details",)))
    # The plan text abbreviates long lists, so look at what follows the label.
    pushed = plan[plan.index("PushedFilters: [") :].split("ReadSchema")[0]
    assert "EqualTo(target_table,crm_sales_details)" in pushed
    assert "GreaterTha" in pushed
