"""Declared schemas of the bronze, silver and gold tables.

Schemas are fixed and never inferred; every column is nullable and no key is
declared.  Text columns are limited to ``TEXT_LIMIT`` characters by contract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_LIMIT = 50


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _schema(ddl: str) -> T.StructType:
    """Build a schema from ``"name type, ..."`` without needing a running session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


# Bronze tables, in the field order of their source extracts.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

BRONZE_TABLES = tuple(BRONZE)

# Landed extract files, one row per raw line.
EXTRACT_LINES = _schema(
    "file_name string, target_table string, line_no bigint, line string, arrived_at timestamp_ntz"
)

STORED = {**BRONZE, "extract_lines": EXTRACT_LINES}

AUDIT_COLUMN = "dwh_create_date"

SILVER = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, birthdate date, "
        "create_date date"
    ),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance_required string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the contract's column names, order and types.

    Columns are bound by name; a missing column is an error rather than a silent NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from input: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require_layout(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """``df`` itself if its column names, order and types are those declared; else an error."""
    found, declared = ([(f.name, f.dataType.simpleString()) for f in s.fields] for s in (df.schema, schema))
    if found != declared:
        raise ValueError(f"{table} has columns {found}, but {declared} are declared")
    return df


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def over_text_limit(c: Column, limit: int = TEXT_LIMIT) -> Column:
    """True when a value is longer than the stored-text limit (trailing spaces ignored)."""
    return F.char_length(F.rtrim(c)) > F.lit(limit)
