"""Jobs return exactly the declared layouts: names, order and types."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.sources.contracts import GOLD, SILVER

SILVER_JOBS = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_sales_consistent": "crm_sales_details",
    "silver_demographics": "erp_cust_az12",
    "silver_locations": "erp_loc_a101",
    "silver_categories": "erp_px_cat_g1v2",
}

REPORT_LAYOUTS = {
    "customer_cohorts_monthly": "cohort_month:date,months_since:int,customers:bigint",
    "repeat_customers_yearly": "order_year:int,customers:bigint,repeat_customers:bigint,repeat_share:double",
    "sales_by_category_year": "level:string,category:string,order_year:int,total_sales:bigint,total_quantity:bigint,lines:bigint",
    "top_products_by_category": "category:string,product_key:bigint,product_name:string,total_sales:bigint,sales_rank:int",
    "approx_sales_amount_quantiles": "order_year:int,lines:bigint,p50:int,p90:int,p99:int",
    "approx_customers_per_month": "month:date,lines:bigint,approx_customers:bigint",
    "sales_extract_lateness": "arrival_date:date,lateness_days:int,lines:bigint",
    "text_length_violations": "table_name:string,column_name:string,violations:bigint,max_length:int",
    "failed_extract_files": "file_name:string,target_table:string,arrived_at:timestamp_ntz,data_lines:bigint,rejected_lines:bigint",
    "check_fact_integrity": (
        "order_number:string,product_key:bigint,customer_key:bigint,order_date:date,shipping_date:date,"
        "due_date:date,sales_amount:int,quantity:int,price:int,missing_product:boolean,missing_customer:boolean"
    ),
}


def _layout(df) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(SILVER_JOBS))
def test_silver_layouts(spark, small_dir, name):
    expected = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in SILVER[SILVER_JOBS[name]].fields)
    assert _layout(getattr(jobs, name)(spark, small_dir)) == expected


@pytest.mark.parametrize("name", sorted(GOLD))
def test_gold_layouts(spark, small_dir, name):
    expected = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in GOLD[name].fields)
    assert _layout(getattr(jobs, name)(spark, small_dir)) == expected


@pytest.mark.parametrize("name", sorted(REPORT_LAYOUTS))
def test_report_layouts(spark, small_dir, name):
    assert _layout(getattr(jobs, name)(spark, small_dir)) == REPORT_LAYOUTS[name]
