"""Every job with reference SQL must return exactly the SQL's rows (as a multiset).

The silver and gold tables are inputs of the SQL; their own rules are tested row by row elsewhere.
"""

from __future__ import annotations

import pytest

from strata import jobs
from strata.operators import profile_sql
from strata.operators.materialize import scratch_path
from strata.plans import analytics_sql, checks_sql, ingest_sql, loads_sql, reports_sql
from strata.sources import extracts_sql
from tests.compare import assert_same_rows

SQL_MODULES = (
    checks_sql,
    reports_sql,
    extracts_sql,
    ingest_sql,
    profile_sql,
    analytics_sql,
    loads_sql,
)

QUERIES = [
    "check_customer_pk",
    "check_customer_key_spaces",
    "profile_marital_status",
    "check_product_pk",
    "check_product_name_spaces",
    "check_product_cost",
    "profile_product_line",
    "check_product_date_order",
    "check_order_number_spaces",
    "check_repeated_sales_lines",
    "profile_gender",
    "profile_country",
    "check_category_spaces",
    "profile_maintenance",
    "orphan_erp_customers",
    "products_with_sales",
    "products_without_category",
    "sales_without_customer",
    "check_customer_key_unique",
    "check_product_key_unique",
    "check_fact_integrity",
    "check_dimension_fanout",
    "reconcile_fact_to_silver",
    "report_customers",
    "report_products",
    "report_sales_monthly",
    "sales_by_category_year",
    "sales_by_country_year",
    "top_products_by_category",
    "category_share_of_sales",
    "running_total_sales_monthly",
    "product_yearly_performance",
    "customer_demographic_sales",
    "order_fulfilment_monthly",
    "customer_cohorts_monthly",
    "repeat_customers_yearly",
    "parse_sales_extracts",
    "extract_rejects",
    "failed_extract_files",
    "sales_extract_lateness",
    "profile_bronze_columns",
    "text_length_violations",
    "product_pairs_in_orders",
    "report_customer_lifetime",
    "sales_by_product_line_month",
    "check_orphan_categories",
    "load_bronze",
    "load_silver",
    "publish_gold",
    "run_gold_checks",
]


def reference_sql(name: str) -> str:
    const = f"{name.upper()}_SQL"
    for module in SQL_MODULES:
        if hasattr(module, const):
            return getattr(module, const)
    raise KeyError(const)


LAYERS = (
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "silver_categories",
    "dim_customers",
    "dim_products",
    "fact_sales",
)


@pytest.fixture(scope="module")
def with_layers(spark):
    """The views that the SQL reads besides the bronze tables, for a folder of these."""
    stored = {}

    def views(source_dir: str) -> dict[str, str]:
        if source_dir not in stored:
            path = scratch_path(spark, "layers")
            for name in LAYERS:
                getattr(jobs, name)(spark, source_dir).write.parquet(f"{path}/{name}")
            stored[source_dir] = {name: f"{path.removeprefix('file:')}/{name}/*.parquet" for name in LAYERS}
        return stored[source_dir]

    return views


@pytest.mark.parametrize("name", QUERIES)
def test_small_tables(spark, small_dir, with_layers, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), reference_sql(name), small_dir, with_layers(small_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_odd_tables(spark, odd_dir, with_layers, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), reference_sql(name), odd_dir, with_layers(odd_dir))
