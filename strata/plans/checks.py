"""The warehouse's data-quality checks and value profiles.

Checks run over silver (and, for two of them, raw bronze sales) and over gold.
Each returns its offending rows; profiles return distinct values for review by
eye.  ``run_checks`` evaluates a set of them and reports offending row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import match_key
from strata.functions.measures import AS_WRITTEN, CONSISTENT, repair_sales
from strata.operators.joins import flag_matches, is_small, rows_matching, rows_not_matching
from strata.operators.materialize import stored
from strata.operators.quality import distinct_values, leading_space_rows, repeated_keys, rows_where
from strata.sources.contracts import over_text_limit, require_layout, string_columns

OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
RAW_DUE_DATE_RANGE = (19000101, 20500101)

SALES_COLUMNS = [
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]
PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]


# Silver customers ---------------------------------------------------------------------------


def check_customer_pk(customers: DataFrame) -> DataFrame:
    """Repeated or NULL ``cst_id`` with its row count."""
    return repeated_keys(customers, "cst_id", "row_count")


def check_customer_key_spaces(customers: DataFrame) -> DataFrame:
    """Customer rows whose ``cst_key`` starts with a space."""
    return leading_space_rows(customers, ["cst_key"], ["cst_id", "cst_key"])


def profile_marital_status(customers: DataFrame) -> DataFrame:
    return distinct_values(customers, ["cst_marital_status"])


# Silver products ----------------------------------------------------------------------------


def check_product_pk(products: DataFrame) -> DataFrame:
    """Repeated or NULL ``prd_id`` with its row count."""
    return repeated_keys(products, "prd_id", "row_count")


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    return leading_space_rows(products, ["prd_nm"], ["prd_id", "prd_nm"])


def check_product_cost(products: DataFrame) -> DataFrame:
    """Negative or missing costs."""
    return rows_where(products, (F.col("prd_cost") < 0) | F.col("prd_cost").isNull(), ["prd_id", "prd_cost"])


def profile_product_line(products: DataFrame) -> DataFrame:
    return distinct_values(products, ["prd_line"])


def check_product_date_order(products: DataFrame) -> DataFrame:
    """Versions that end before they start (two versions of a key sharing a start)."""
    return rows_where(products, F.col("prd_end_dt") < F.col("prd_start_dt"), PRODUCT_COLUMNS)


# Sales --------------------------------------------------------------------------------------


def check_raw_due_date(bronze_sales: DataFrame) -> DataFrame:
    """Raw due dates that are <= 0, not eight digits or outside 1900-01-01..2050-01-01 (0 shown as NULL).

    Whether the day exists is not tested.
    """
    due = F.col("sls_due_dt")
    lo, hi = RAW_DUE_DATE_RANGE
    # Within the range a number has eight digits.
    return bronze_sales.where(~due.between(lo, hi)).select(F.nullif(due, F.lit(0)).alias("sls_due_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Lines ordered after their ship date or after their due date."""
    order = F.col("sls_order_dt")
    return rows_where(sales, (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")), SALES_COLUMNS)


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (amount, quantity, price) that disagree, are missing or are not positive."""
    amount, quantity, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    good = (F.least(amount, quantity, price) > 0) & (amount == quantity.cast("bigint") * price)
    complete = amount.isNotNull() & quantity.isNotNull() & price.isNotNull()
    return distinct_values(sales.where(~(complete & good)), ["sls_sales", "sls_quantity", "sls_price"])


def check_order_number_spaces(bronze_sales: DataFrame) -> DataFrame:
    return leading_space_rows(bronze_sales, ["sls_ord_num"], ["sls_ord_num"])


def check_repeated_sales_lines(bronze_sales: DataFrame) -> DataFrame:
    """Raw lines that occur more than once with every value equal, with the number of copies.

    Most lines occur once, so counting them before the shuffle would only hold each
    task's lines in memory.  They are shuffled first and counted in small partitions.
    """
    counted = bronze_sales.repartition(*SALES_COLUMNS).groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def sales_rule_differences(bronze_sales: DataFrame) -> DataFrame:
    """Raw lines where the amount rule as written and the corrected rule disagree."""
    as_written = repair_sales("sls_sales", "sls_quantity", "sls_price", AS_WRITTEN)
    consistent = repair_sales("sls_sales", "sls_quantity", "sls_price", CONSISTENT)
    return bronze_sales.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("raw_quantity"),
        F.col("sls_price").alias("raw_price"),
        as_written.alias("sales_as_written"),
        consistent.alias("sales_consistent"),
    ).where(~F.col("sales_as_written").eqNullSafe(F.col("sales_consistent")))


# ERP ----------------------------------------------------------------------------------------


def check_birthdate_range(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after ``as_of``."""
    b = F.col("bdate")
    return distinct_values(demographics.where((b < F.lit(OLDEST_BIRTHDATE)) | (b > F.lit(as_of))), ["bdate"])


def profile_gender(demographics: DataFrame) -> DataFrame:
    return distinct_values(demographics, ["gen"])


def profile_country(locations: DataFrame) -> DataFrame:
    return distinct_values(locations, ["cntry"])


def check_category_spaces(categories: DataFrame) -> DataFrame:
    return leading_space_rows(categories, ["cat", "subcat", "maintenance"], ["id", "cat", "subcat", "maintenance"])


def profile_maintenance(categories: DataFrame) -> DataFrame:
    return distinct_values(categories, ["maintenance"])


def orphan_erp_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP rows whose customer number matches no CRM customer (NULL ids included)."""
    def orphans(df: DataFrame, source: str) -> DataFrame:
        missing = rows_not_matching(df.select("cid"), customers, match_key("cid"), match_key("cst_key"))
        return missing.select(F.lit(source).alias("source"), "cid")

    return orphans(demographics, "erp_cust_az12").unionByName(orphans(locations, "erp_loc_a101"))


# Cross-table ------------------------------------------------------------------------------


def products_with_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product versions whose number appears on at least one sales line."""
    return rows_matching(products, sales, match_key("prd_key"), match_key("sls_prd_key")).select(*PRODUCT_COLUMNS)


def products_without_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions whose derived category id is not in the category extract."""
    missing = rows_not_matching(products, categories, match_key("cat_id"), match_key("id"))
    return missing.select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_start_dt", "prd_end_dt")


def sales_without_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines whose customer id is not among the cleaned customers (NULL ids reported)."""
    missing = rows_not_matching(sales, customers, F.col("sls_cust_id"), F.col("cst_id"))
    return missing.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales")


# Gold ---------------------------------------------------------------------------------------


def check_customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    return repeated_keys(dim_customers, "customer_key", "duplicate_count", include_null=False)


def check_product_key_unique(dim_products: DataFrame) -> DataFrame:
    return repeated_keys(dim_products, "product_key", "duplicate_count", include_null=False)


def check_fact_integrity(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows whose product or customer key reaches no dimension row, with a flag per side.

    Repeated dimension keys cannot multiply fact rows.  With a large dimension, the
    fact's distinct keys are tested instead of its rows, which are not shuffled.
    """
    sides = {"missing_product": (dim_products, "product_key"), "missing_customer": (dim_customers, "customer_key")}
    if not all(is_small(dim) for dim, _ in sides.values()):
        fact = stored(fact)
    flagged = fact
    for name, (dim, key) in sides.items():
        if is_small(dim):
            flagged = flag_matches(flagged, dim, F.col(key), F.col(key)).withColumn(name, F.col("_matched").isNull()).drop("_matched")
        else:
            unmatched = fact.select(key).where(F.col(key).isNotNull()).distinct().join(dim.select(key), key, "left_anti")
            flagged = flag_matches(flagged, unmatched, F.col(key), F.col(key)).withColumn(name, F.col("_matched").isNotNull() | F.col(key).isNull()).drop("_matched")
    return flagged.where(F.col("missing_product") | F.col("missing_customer"))


def check_dimension_fanout(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Natural keys held by more than one dimension row (they multiply fact rows)."""
    cust = repeated_keys(
        dim_customers.select(F.col("customer_id").cast("string").alias("natural_key")), "natural_key", "row_count"
    ).where(F.col("row_count") > 1)
    prod = repeated_keys(
        dim_products.select(F.col("product_number").alias("natural_key")), "natural_key", "row_count"
    ).where(F.col("row_count") > 1)
    return cust.select(F.lit("dim_customers").alias("dimension"), "natural_key", "row_count").unionByName(
        prod.select(F.lit("dim_products").alias("dimension"), "natural_key", "row_count")
    )


def reconcile_fact_to_silver(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing silver sales with the fact: counts, totals and rows missing a dimension.

    Both inputs are tagged and unioned so one partially aggregated pass produces
    every figure.
    """
    silver = sales.select(
        F.lit(True).alias("_silver"),
        F.col("sls_sales").alias("_amount"),
        F.lit(None).cast("bigint").alias("_pk"),
        F.lit(None).cast("bigint").alias("_ck"),
    )
    facts = fact.select(
        F.lit(False).alias("_silver"),
        F.col("sales_amount").alias("_amount"),
        F.col("product_key").alias("_pk"),
        F.col("customer_key").alias("_ck"),
    )
    in_silver, in_fact = F.col("_silver"), ~F.col("_silver")
    totals = silver.unionByName(facts).agg(
        F.count_if(in_silver).alias("silver_lines"),
        F.count_if(in_fact).alias("fact_lines"),
        F.sum(F.when(in_silver, F.col("_amount"))).cast("bigint").alias("silver_sales_total"),
        F.sum(F.when(in_fact, F.col("_amount"))).cast("bigint").alias("fact_sales_total"),
        F.count_if(in_fact & F.col("_pk").isNull()).alias("missing_product"),
        F.count_if(in_fact & F.col("_ck").isNull()).alias("missing_customer"),
    )
    return totals.select("*", (F.col("fact_lines") - F.col("silver_lines")).alias("extra_fact_lines"))


def check_orphan_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Category rows whose id no product version derives (repeats kept; NULL ids reported)."""
    missing = rows_not_matching(categories, products, match_key("id"), match_key("cat_id"))
    return missing.select("id", "cat", "subcat", "maintenance")


def customer_country_conflicts(locations: DataFrame) -> DataFrame:
    """Customer numbers whose location rows name several countries, with the rows of each."""
    per_country = (
        locations.where(F.col("cid").isNotNull())
        .groupBy(match_key("cid").alias("customer_number"), F.col("cntry").alias("country"))
        .agg(F.count(F.lit(1)).alias("location_rows"))
    )
    # One row per customer and country, so a customer with many location rows is no hot key.
    countries = F.count(F.lit(1)).over(Window.partitionBy("customer_number"))
    return per_country.withColumn("_countries", countries).where("_countries > 1").drop("_countries")


def published_layout(df: DataFrame, schema: T.StructType, layer: str, table: str) -> DataFrame:
    """One row per column of a table that has its declared layout: position, type and over-long texts.

    A table that departs from the layout is an error.
    """
    require_layout(df, schema, f"{layer}.{table}")
    text = string_columns(schema)
    counts = df.agg(*[(F.count_if(over_text_limit(F.col(f.name))) if f.name in text else F.lit(0).cast("bigint")).alias(f.name) for f in schema.fields])
    columns = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(k).alias("position"), F.lit(f.dataType.simpleString()).alias("column_type"), F.col(f.name).alias("too_long"))
        for k, f in enumerate(schema.fields, 1)
    ]
    return counts.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline(F.array(*columns)))


CUSTOMER_VALUES = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date")


def customer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Values that differ between two versions of the cleaned customers, as text, one row each.

    Both versions have one row per id; the NULL id counts as one customer.
    """
    old = before.select(F.col("cst_id").alias("_id"), F.struct(*CUSTOMER_VALUES).alias("_old"))
    values = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value")) for c in CUSTOMER_VALUES
    ]
    pairs = after.join(old, F.col("cst_id").eqNullSafe(F.col("_id")), "left").select("cst_id", F.col("_old").isNull().alias("is_new"), F.inline(F.array(*values)))
    return pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select("cst_id", "column_name", "is_new", "old_value", "new_value")
