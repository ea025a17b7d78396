"""Reference SQL (DuckDB dialect) for cleaned landed sales lines, used to test the ingest jobs."""

from strata.sources.extracts_sql import ACCEPTED_SALES_CTES


def _int_date(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"


CLEANED_SALES_EXTRACTS_CTES = f"""{ACCEPTED_SALES_CTES},
cleaned_sales AS (
  SELECT file_name, line_no, arrived_at, sls_ord_num, sls_prd_key, sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         sls_quantity,
  FROM accepted_sales)"""

SALES_EXTRACT_LATENESS_SQL = f"""WITH {CLEANED_SALES_EXTRACTS_CTES}
SELECT CAST(arrived_at AS DATE) AS arrival_date,
       CAST(CAST(arrived_at AS DATE) - sls_order_dt AS INTEGER) AS lateness_days, count(*) AS lines
FROM cleaned_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2"""
