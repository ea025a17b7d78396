"""Gold star schema: customer and product dimensions and the sales fact.

Dimensions are numbered with dense ordered surrogate keys (materialised once, so
a fact built in the same run references exactly those keys).  String natural keys
match with trailing spaces removed and case ignored.  Every join keeps every
matching pair, so repeated natural keys on the right multiply rows; that is the
model's documented behaviour and ``check_dimension_fanout`` reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key, source_precedence
from strata.operators.joins import is_small, skew_safe_left_join
from strata.operators.keys import with_surrogate_key
from strata.operators.materialize import known_rows, with_known_rows

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance_required",
    "cost",
    "product_line",
    "start_date",
]

FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach ERP birth date, gender and country on customer number; ERP-only ids are dropped."""
    base = customers.withColumn("_cust_mk", match_key("cst_key"))
    demo = demographics.select(match_key("cid").alias("_demo_mk"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(match_key("cid").alias("_loc_mk"), "cntry")
    with_demo = skew_safe_left_join(base, demo, "_cust_mk", "_demo_mk")
    return skew_safe_left_join(with_demo, loc, "_cust_mk", "_loc_mk")


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per (customer, demographics match, location match), keyed 1..N by customer id."""
    enriched = enrich_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        source_precedence("cst_gndr", "_erp_gen", "Unknown").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return with_surrogate_key(enriched, CUSTOMER_COLUMNS, "customer_key")


def current_versions(products: DataFrame) -> DataFrame:
    """Product versions without an end date, i.e. the current version of each raw key."""
    return products.where(F.col("prd_end_dt").isNull())


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category hierarchy, keyed 1..N by start date and number.

    Filtering happens before numbering, so the keys have no gaps.
    """
    current = current_versions(products).withColumn("_cat_mk", match_key("cat_id"))
    cats = categories.select(match_key("id").alias("_cat_id_mk"), "cat", "subcat", "maintenance")
    joined = skew_safe_left_join(current, cats, "_cat_mk", "_cat_id_mk").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance").alias("maintenance_required"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = ["start_date", "product_number"] + [c for c in PRODUCT_COLUMNS if c not in ("start_date", "product_number")]
    keyed = with_surrogate_key(joined, order, "product_key")
    return with_known_rows(keyed.select("product_key", *PRODUCT_COLUMNS), known_rows(keyed))


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with the surrogate keys of the current product and the customer.

    Unmatched lines stay once with a NULL key; natural keys are not output.
    """
    products_small, customers_small = is_small(products), is_small(customers)
    prod_keys = products.select(match_key("product_number").alias("_dim_pn"), "product_key")
    cust_keys = customers.select(F.col("customer_id").alias("_dim_cid"), "customer_key")
    lines = sales.withColumn("_sls_pn", match_key("sls_prd_key"))
    with_product = skew_safe_left_join(lines, prod_keys, "_sls_pn", "_dim_pn", right_is_small=products_small)
    with_customer = skew_safe_left_join(
        with_product, cust_keys, "sls_cust_id", "_dim_cid", right_is_small=customers_small
    )
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )

