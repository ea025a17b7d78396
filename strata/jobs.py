"""Runnable jobs: each takes a Spark session and the folder holding the bronze tables.

The folder holds one Parquet table per bronze extract (``crm_cust_info.parquet``
and so on, plus ``extract_lines.parquet`` for landed files).  Every job returns a
DataFrame; only counts and other small summaries reach the driver.  Jobs that build the warehouse run
with the snapshot's as-of date and load stamp (2026-01-01).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strata.operators import profile
from strata.operators.materialize import scratch_path
from strata.plans import analytics, checks, ingest, loads, recommendations, reports, trends
from strata.plans.layers import Layers
from strata.plans.settings import SNAPSHOT_RUN
from strata.sources import extracts
from strata.sources.bronze import read_bronze, read_table
from strata.sources.contracts import BRONZE_TABLES, GOLD, SILVER
from strata.sources.tables import TableStore, new_run_id
from strata.streaming import sales_extracts


def _layers(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(spark, source_dir, SNAPSHOT_RUN)


# Silver ---------------------------------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest CRM row per customer id, names trimmed, codes decoded."""
    return _layers(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CRM product version with split key, decoded line, default cost and derived end date."""
    return _layers(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CRM sales line with converted dates and the amount rule as written."""
    return _layers(spark, source_dir).sales


def silver_sales_consistent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CRM sales line with the corrected amount rule."""
    return _layers(spark, source_dir).sales_consistent


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics aligned to CRM customer numbers, future birth dates removed."""
    return _layers(spark, source_dir).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with hyphen-free ids and standardised countries."""
    return _layers(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories copied unchanged with the load stamp."""
    return _layers(spark, source_dir).categories


# Gold -----------------------------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    return _layers(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-product dimension with categories and dense surrogate keys."""
    return _layers(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact at order-line grain with surrogate keys."""
    return _layers(spark, source_dir).fact_sales


# Checks and profiles --------------------------------------------------------------------------


def check_customer_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_pk(_layers(spark, source_dir).customers)


def check_customer_key_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_key_spaces(_layers(spark, source_dir).customers)


def profile_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_marital_status(_layers(spark, source_dir).customers)


def check_product_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_pk(_layers(spark, source_dir).products)


def check_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_name_spaces(_layers(spark, source_dir).products)


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_cost(_layers(spark, source_dir).products)


def profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_product_line(_layers(spark, source_dir).products)


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_date_order(_layers(spark, source_dir).products)


def check_raw_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_raw_due_date(_layers(spark, source_dir).bronze("crm_sales_details"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_date_order(_layers(spark, source_dir).sales)


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_consistency(_layers(spark, source_dir).sales)


def check_order_number_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_order_number_spaces(_layers(spark, source_dir).bronze("crm_sales_details"))


def check_repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_repeated_sales_lines(_layers(spark, source_dir).bronze("crm_sales_details"))


def sales_rule_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.sales_rule_differences(_layers(spark, source_dir).bronze("crm_sales_details"))


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_birthdate_range(_layers(spark, source_dir).demographics, SNAPSHOT_RUN.as_of)


def profile_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_gender(_layers(spark, source_dir).demographics)


def profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_country(_layers(spark, source_dir).locations)


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_category_spaces(_layers(spark, source_dir).categories)


def profile_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_maintenance(_layers(spark, source_dir).categories)


def orphan_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return checks.orphan_erp_customers(w.customers, w.demographics, w.locations)


def products_with_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return checks.products_with_sales(w.products, w.sales)


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return checks.products_without_category(w.products, w.categories)


def sales_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return checks.sales_without_customer(w.sales, w.customers)


def check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_key_unique(_layers(spark, source_dir).dim_customers)


def check_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_key_unique(_layers(spark, source_dir).dim_products)


def check_fact_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return checks.check_fact_integrity(w.fact_sales, w.dim_customers, w.dim_products)


def check_dimension_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return checks.check_dimension_fanout(w.dim_customers, w.dim_products)


def reconcile_fact_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return checks.reconcile_fact_to_silver(w.sales, w.fact_sales)


# Reports --------------------------------------------------------------------------------------


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.report_customers(w.fact_sales, w.dim_customers)


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.report_products(w.fact_sales, w.dim_products)


def report_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_sales_monthly(_layers(spark, source_dir).fact_sales)


def sales_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.sales_by_category_year(w.fact_sales, w.dim_products)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.sales_by_country_year(w.fact_sales, w.dim_customers)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.top_products_by_category(w.fact_sales, w.dim_products)


def category_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.category_share_of_sales(w.fact_sales, w.dim_products)


def running_total_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_total_sales_monthly(_layers(spark, source_dir).fact_sales)


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.product_yearly_performance(w.fact_sales, w.dim_products)


def customer_demographic_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _layers(spark, source_dir)
    return reports.customer_demographic_sales(w.fact_sales, w.dim_customers)


def order_fulfilment_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_fulfilment_monthly(_layers(spark, source_dir).fact_sales)


def customer_cohorts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_cohorts_monthly(_layers(spark, source_dir).fact_sales)


def repeat_customers_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_customers_yearly(_layers(spark, source_dir).fact_sales)


# Landed extracts ------------------------------------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "extract_lines")


def parse_sales_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted landed sales lines typed by position, with file and line of origin."""
    return extracts.parse_sales_extracts(_lines(spark, source_dir))


def extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed line that fails parsing, with the reason and whether its file fails."""
    return extracts.extract_rejects(_lines(spark, source_dir))


def failed_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files with more than ten rejected lines (they load nothing)."""
    return extracts.failed_extract_files(_lines(spark, source_dir))


# Loads ----------------------------------------------------------------------------------------


def _store(spark: SparkSession) -> TableStore:
    """A fresh store below the cluster's shared checkpoint folder."""
    return TableStore(spark, scratch_path(spark, "warehouse"))


def _given_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, source_dir, t) for t in BRONZE_TABLES}


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed file onto the given bronze extracts; one summary row per table."""
    return loads.load_bronze(_store(spark), _given_bronze(spark, source_dir), _lines(spark, source_dir))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the six given bronze tables into silver; one row per table with read and written counts."""
    return loads.load_silver(_store(spark), lambda t: read_bronze(spark, source_dir, t), SNAPSHOT_RUN)


def _published_silver(spark: SparkSession, source_dir: str) -> TableStore:
    store = _store(spark)
    loads.load_silver(store, lambda t: read_bronze(spark, source_dir, t), SNAPSHOT_RUN)
    return store


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the given bronze tables, then build and publish both dimensions and the fact."""
    store = _published_silver(spark, source_dir)
    return loads.publish_gold(store, lambda t: store.read("silver", t))


def run_silver_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending-row counts of every silver and raw-sales check, rows kept for inspection."""
    store = _published_silver(spark, source_dir)
    frames = loads.silver_check_frames(
        lambda t: store.read("silver", t), read_bronze(spark, source_dir, "crm_sales_details"), SNAPSHOT_RUN
    )
    return loads.run_checks(store, frames, "silver_checks")


def run_gold_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending-row counts of the gold key-uniqueness, integrity and fan-out checks."""
    store = _published_silver(spark, source_dir)
    loads.publish_gold(store, lambda t: store.read("silver", t))
    return loads.run_checks(store, loads.gold_check_frames(lambda t: store.read("gold", t)), "gold_checks")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files through bronze, silver, gold and checks in one resumable run; returns the fact."""
    store = _store(spark)
    return loads.refresh_warehouse(
        store, _given_bronze(spark, source_dir), _lines(spark, source_dir), SNAPSHOT_RUN, new_run_id()
    )


def upsert_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers seeded from the full extract, then merged with every landed customer file."""
    store = _store(spark)
    loads.initialise_customers(store, read_bronze(spark, source_dir, "crm_cust_info"), SNAPSHOT_RUN)
    return loads.upsert_customers(store, _lines(spark, source_dir), SNAPSHOT_RUN)


# Profiles -------------------------------------------------------------------------------------


def _each_bronze(spark: SparkSession, source_dir: str, build) -> DataFrame:
    frames = [build(read_bronze(spark, source_dir, t), t) for t in BRONZE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_bronze_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row, NULL and distinct counts and text lengths of every bronze column."""
    return _each_bronze(spark, source_dir, lambda df, t: profile.profile_columns(df, t))


def approx_profile_bronze_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and NULL counts with sketch-estimated distinct counts of every bronze column."""
    return _each_bronze(spark, source_dir, lambda df, t: profile.profile_columns(df, t, approximate=True))


def text_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze text values over the 50-character contract limit, per table and column."""
    return _each_bronze(spark, source_dir, profile.text_length_violations)


# Approximate and advanced analytics -----------------------------------------------------------


def approx_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_customers_per_month(_layers(spark, source_dir).fact_sales)


def approx_sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_sales_amount_quantiles(_layers(spark, source_dir).fact_sales)


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_frequent_products(read_bronze(spark, source_dir, "crm_sales_details"))


def product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_pairs_in_orders(_layers(spark, source_dir).fact_sales)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency/frequency/spend segments of customers found with k-means."""
    w = _layers(spark, source_dir)
    return analytics.customer_segments(w.sales, w.dim_customers)


def sales_forecast_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next months' sales per category from a trend-and-seasonality fit of the monthly history."""
    w = _layers(spark, source_dir)
    return analytics.sales_forecast_monthly(w.sales, w.dim_products)


# Landed sales lines and streams ---------------------------------------------------------------


def sales_extract_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted landed sales lines by arrival day and days late."""
    return ingest.sales_extract_lateness(_lines(spark, source_dir))


def stream_sales_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed lines table through the ingestion job and return every accepted, cleaned line."""
    root = scratch_path(spark, "sales-stream")
    return sales_extracts.run_sales_ingestion(
        spark, f"{source_dir}/extract_lines.parquet", f"{root}/output", f"{root}/checkpoint"
    )


def stream_daily_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed lines table through the running daily totals and return the totals."""
    root = scratch_path(spark, "sales-totals-stream")
    return sales_extracts.run_daily_totals(
        spark, f"{source_dir}/extract_lines.parquet", f"{root}/output", f"{root}/checkpoint"
    )


# Further reports ------------------------------------------------------------------------------


def report_customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifespan, ordering rhythm and average order value, to spot churn risk."""
    w = _layers(spark, source_dir)
    return reports.report_customer_lifetime(w.fact_sales, w.dim_customers)


def sales_by_product_line_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per decoded product line."""
    w = _layers(spark, source_dir)
    return reports.sales_by_product_line_month(w.fact_sales, w.dim_products)


def check_orphan_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP category rows that no product version uses."""
    w = _layers(spark, source_dir)
    return checks.check_orphan_categories(w.categories, w.products)


def sales_by_customer_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and customers per ten years of age at the as-of date."""
    w = _layers(spark, source_dir)
    return reports.sales_by_customer_age_band(w.fact_sales, w.dim_customers, SNAPSHOT_RUN.as_of)


def late_shipments_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each product's shipped lines that left after their due date."""
    w = _layers(spark, source_dir)
    return reports.late_shipments_by_product(w.fact_sales, w.dim_products)


def product_margin_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly margin per product, at the cost in force on each order date."""
    w = _layers(spark, source_dir)
    return reports.product_margin_yearly(w.sales, w.products)


def customer_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose ERP location rows disagree on the country."""
    return checks.customer_country_conflicts(_layers(spark, source_dir).locations)


def resent_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file in full."""
    return ingest.resent_extract_files(_lines(spark, source_dir))


def customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the landed customer files change in the cleaned customers, value by value."""
    return checks.customer_changes(_layers(spark, source_dir).customers, upsert_customers(spark, source_dir))


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer, product and monthly reports from one gold layer; one row per report."""
    store = _published_silver(spark, source_dir)
    loads.publish_gold(store, lambda t: store.read("silver", t))
    return loads.publish_reports(store, lambda t: store.read("gold", t))


def load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze and silver and report rows and seconds per table, source system and layer."""
    store, run_id = _store(spark), new_run_id()
    loads.load_bronze(store, _given_bronze(spark, source_dir), _lines(spark, source_dir), run_id)
    loads.load_silver(store, lambda t: store.read("bronze", t), SNAPSHOT_RUN, run_id)
    return loads.load_report(store, run_id)


def check_published_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of every silver and gold table, held to the declared layouts, with their over-long texts."""
    w = _layers(spark, source_dir)
    silver = dict(zip(SILVER, (w.customers, w.products, w.sales, w.demographics, w.locations, w.categories), strict=True))
    gold = {"dim_customers": w.dim_customers, "dim_products": w.dim_products, "fact_sales": w.fact_sales}
    found = [checks.published_layout(df, SILVER[t], "silver", t) for t, df in silver.items()]
    found += [checks.published_layout(df, GOLD[t], "gold", t) for t, df in gold.items()]
    return reduce(DataFrame.unionByName, found)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products per customer that they haven't bought, learned from all purchases."""
    w = _layers(spark, source_dir)
    return recommendations.product_recommendations(w.fact_sales, w.dim_customers)


def customer_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers keep buying, per year of their first order."""
    return trends.customer_survival(_layers(spark, source_dir).fact_sales, SNAPSHOT_RUN.as_of)


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price periods of each product in the cleaned sales."""
    return trends.product_price_history(_layers(spark, source_dir).sales)


def sales_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each product's monthly sales moved to a lastingly different level."""
    w = _layers(spark, source_dir)
    return trends.sales_level_shifts(w.fact_sales, w.dim_products)
