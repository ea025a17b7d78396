"""Lazily built bronze, silver and gold layers over one folder of bronze tables.

Each layer is derived once per ``Layers`` object; gold dimensions are
materialised by their surrogate-key step, so every model built from the same
object shares the same keys.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.functions.measures import AS_WRITTEN, CONSISTENT
from strata.plans import gold, silver
from strata.plans.settings import RunSettings
from strata.sources.bronze import read_bronze


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str, settings: RunSettings):
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings

    def bronze(self, table: str) -> DataFrame:
        return read_bronze(self.spark, self.source_dir, table)

    # Silver ---------------------------------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze("crm_cust_info"), self.settings)

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.bronze("crm_prd_info"), self.settings)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.bronze("crm_sales_details"), self.settings, AS_WRITTEN)

    @cached_property
    def sales_consistent(self) -> DataFrame:
        return silver.silver_sales(self.bronze("crm_sales_details"), self.settings, CONSISTENT)

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.bronze("erp_cust_az12"), self.settings)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.bronze("erp_loc_a101"), self.settings)

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.bronze("erp_px_cat_g1v2"), self.settings)

    # Gold -----------------------------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        products, customers = self.dimensions()
        return gold.fact_sales(self.sales, products, customers)

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Both dimensions, built concurrently: they share no input, and each build's
        small jobs leave most of the cluster idle on their own."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            products = pool.submit(lambda: self.dim_products)
            customers = pool.submit(lambda: self.dim_customers)
            return products.result(), customers.result()
