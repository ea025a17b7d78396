"""Silver models: one cleaning function per bronze table.

Each function is ``bronze DataFrame -> silver DataFrame`` and applies its rules in
a single projection over the *raw* columns (the sales repairs and the product
window read raw values even where an output column reuses the name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    extract_category_id,
    extract_product_number,
    fill_null,
    int_to_date,
    normalize_country,
    null_future_date,
    remove_separator,
    repair_price,
    repair_sales,
    strip_prefix,
    timestamp_to_date,
    trim_spaces,
)
from strata.functions.measures import AS_WRITTEN
from strata.operators.history import keep_latest, with_version_end
from strata.plans.settings import RunSettings
from strata.sources.contracts import AUDIT_COLUMN

CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def silver_customers(crm_cust_info: DataFrame, settings: RunSettings) -> DataFrame:
    """Newest row per ``cst_id`` (NULL ids are one group), names trimmed, codes decoded.

    Newest means the latest ``cst_create_date`` with NULL dates last; ties go to
    the smallest remaining columns in binary order, NULLs first.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK]
    latest = keep_latest(crm_cust_info, ["cst_id"], order)
    return latest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        settings.load_ts_column().alias(AUDIT_COLUMN),
    )


def silver_products(crm_prd_info: DataFrame, settings: RunSettings) -> DataFrame:
    """Every product version with its key split, line decoded, cost defaulted and end date derived.

    A version ends the day before the next version of the same *raw* key starts
    (ordered by start, then ``prd_id``, NULLs first); the source end date is ignored.
    """
    order = [F.col(c).asc_nulls_first() for c in ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    with_end = with_version_end(crm_prd_info, "prd_start_dt", "prd_key", order, "_end")
    return with_end.select(
        "prd_id",
        extract_category_id("prd_key").alias("cat_id"),
        extract_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        fill_null("prd_cost").alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        settings.load_ts_column().alias(AUDIT_COLUMN),
    )


def silver_sales(crm_sales_details: DataFrame, settings: RunSettings, rule: str = AS_WRITTEN) -> DataFrame:
    """Every sales line, dates converted and amount and price repaired; nothing is filtered."""
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price", rule).alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        settings.load_ts_column().alias(AUDIT_COLUMN),
    )


def silver_demographics(erp_cust_az12: DataFrame, settings: RunSettings) -> DataFrame:
    """ERP ids aligned with CRM customer numbers, future birth dates removed, gender decoded."""
    return erp_cust_az12.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_date("bdate", settings.as_of).alias("bdate"),
        decode_erp_gender("gen").alias("gen"),
        settings.load_ts_column().alias(AUDIT_COLUMN),
    )


def silver_locations(erp_loc_a101: DataFrame, settings: RunSettings) -> DataFrame:
    """Hyphens removed from ids, country codes and blanks standardised."""
    return erp_loc_a101.select(
        remove_separator("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        settings.load_ts_column().alias(AUDIT_COLUMN),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, settings: RunSettings) -> DataFrame:
    """The category extract unchanged, stamped with the load time."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", settings.load_ts_column().alias(AUDIT_COLUMN))


# Bronze table -> its cleaning function; silver tables keep their bronze names.
SILVER_MODELS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}
