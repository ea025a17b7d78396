"""Reference SQL (DuckDB dialect) for the results of the warehouse loads, used to test them."""

from strata.plans import checks_sql
from strata.sources.contracts import BRONZE
from strata.sources.extracts_sql import CHECKED_LINES_CTE, accepted_rows_select

# Bronze table -> the silver model that cleans it.
SILVER_OF = {
    "crm_cust_info": "silver_customers",
    "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations",
    "erp_px_cat_g1v2": "silver_categories",
}

LOAD_SILVER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM {model}) AS rows_written"
    for t, model in SILVER_OF.items()
)

PUBLISH_GOLD_SQL = """
SELECT 'dim_customers' AS model, count(*) AS row_count, CAST(0 AS BIGINT) AS null_keys FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), CAST(0 AS BIGINT) FROM dim_products
UNION ALL
SELECT 'fact_sales', count(*), count(*) FILTER (WHERE product_key IS NULL OR customer_key IS NULL) FROM fact_sales"""

GOLD_CHECKS = ["check_customer_key_unique", "check_product_key_unique", "check_fact_integrity", "check_dimension_fanout"]


def _check_counts(names: list[str]) -> str:
    parts = []
    for name in names:
        sql = getattr(checks_sql, f"{name.upper()}_SQL")
        passed = "CAST(NULL AS BOOLEAN)" if name.startswith("profile_") else "count(*) = 0"
        parts.append(f"SELECT '{name}' AS check_name, count(*) AS result_rows, {passed} AS passed FROM ({sql}) t")
    return "\nUNION ALL\n".join(parts)


RUN_GOLD_CHECKS_SQL = _check_counts(GOLD_CHECKS)

_LANDED_CTES = ",\n".join(f"landed_{t} AS ({accepted_rows_select(t)})" for t in BRONZE)
_BRONZE_CTES = ",\n".join(
    f"bronze_{t} AS (SELECT {', '.join(f.name for f in s.fields)} FROM {t} "
    f"UNION ALL SELECT {', '.join(f.name for f in s.fields)} FROM landed_{t})"
    for t, s in BRONZE.items()
)

LOAD_BRONZE_SQL = f"""WITH {CHECKED_LINES_CTE},
{_LANDED_CTES},
landed_files AS (
  SELECT a.file_name, a.target_table, coalesce(f.rejected_lines, 0) AS rejected_lines,
         coalesce(f.file_failed, false) AS file_failed
  FROM (SELECT file_name, any_value(target_table) AS target_table FROM extract_lines GROUP BY file_name) a
  LEFT JOIN files f USING (file_name)),
per_table AS (
  SELECT target_table, count(*) FILTER (WHERE NOT file_failed) AS files_loaded,
         count(*) FILTER (WHERE file_failed) AS files_failed, CAST(sum(rejected_lines) AS BIGINT) AS lines_rejected
  FROM landed_files GROUP BY target_table),
counts AS (
  {" UNION ALL ".join(f"SELECT '{t}' AS target_table, (SELECT count(*) FROM {t}) AS given_rows, (SELECT count(*) FROM landed_{t}) AS lines_loaded" for t in BRONZE)})
SELECT c.target_table, coalesce(p.files_loaded, 0) AS files_loaded, coalesce(p.files_failed, 0) AS files_failed,
       c.lines_loaded, coalesce(p.lines_rejected, 0) AS lines_rejected, c.given_rows + c.lines_loaded AS rows_written
FROM counts c LEFT JOIN per_table p USING (target_table)"""
