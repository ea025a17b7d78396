"""Reference SQL (DuckDB dialect) for the data-quality checks and profiles, used to test them."""


CHECK_CUSTOMER_PK_SQL = """
SELECT cst_id, count(*) AS row_count FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"""

CHECK_CUSTOMER_KEY_SPACES_SQL = """
SELECT cst_id, cst_key FROM silver_customers WHERE starts_with(cst_key, ' ')"""

PROFILE_MARITAL_STATUS_SQL = "SELECT DISTINCT cst_marital_status FROM silver_customers"

CHECK_PRODUCT_PK_SQL = """
SELECT prd_id, count(*) AS row_count FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"""

CHECK_PRODUCT_NAME_SPACES_SQL = "SELECT prd_id, prd_nm FROM silver_products WHERE starts_with(prd_nm, ' ')"

CHECK_PRODUCT_COST_SQL = "SELECT prd_id, prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL"

PROFILE_PRODUCT_LINE_SQL = "SELECT DISTINCT prd_line FROM silver_products"

CHECK_PRODUCT_DATE_ORDER_SQL = """
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM silver_products WHERE prd_end_dt < prd_start_dt"""

CHECK_ORDER_NUMBER_SPACES_SQL = "SELECT sls_ord_num FROM crm_sales_details WHERE starts_with(sls_ord_num, ' ')"

CHECK_REPEATED_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1"""

PROFILE_GENDER_SQL = "SELECT DISTINCT gen FROM silver_demographics"

PROFILE_COUNTRY_SQL = "SELECT DISTINCT cntry FROM silver_locations"

CHECK_CATEGORY_SPACES_SQL = """
SELECT id, cat, subcat, maintenance FROM silver_categories
WHERE starts_with(cat, ' ') OR starts_with(subcat, ' ') OR starts_with(maintenance, ' ')"""

PROFILE_MAINTENANCE_SQL = "SELECT DISTINCT maintenance FROM silver_categories"

ORPHAN_ERP_CUSTOMERS_SQL = """
SELECT 'erp_cust_az12' AS source, cid FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
UNION ALL
SELECT 'erp_loc_a101' AS source, cid FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))"""

PRODUCTS_WITH_SALES_SQL = """
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM silver_products p
WHERE EXISTS (SELECT 1 FROM silver_sales s WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' ')))"""

PRODUCTS_WITHOUT_CATEGORY_SQL = """
SELECT prd_id, cat_id, prd_key, prd_nm, prd_start_dt, prd_end_dt FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))"""

SALES_WITHOUT_CUSTOMER_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)"""

CHECK_CUSTOMER_KEY_UNIQUE_SQL = """
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers WHERE customer_key IS NOT NULL
GROUP BY customer_key HAVING count(*) > 1"""

CHECK_PRODUCT_KEY_UNIQUE_SQL = """
SELECT product_key, count(*) AS duplicate_count FROM dim_products WHERE product_key IS NOT NULL
GROUP BY product_key HAVING count(*) > 1"""

CHECK_FACT_INTEGRITY_SQL = """
SELECT * FROM (
  SELECT f.*,
         NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key) AS missing_product,
         NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key) AS missing_customer
  FROM fact_sales f) t
WHERE missing_product OR missing_customer"""

CHECK_DIMENSION_FANOUT_SQL = """
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS row_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS dimension, product_number AS natural_key, count(*) AS row_count
FROM dim_products GROUP BY product_number HAVING count(*) > 1"""

RECONCILE_FACT_TO_SILVER_SQL = """
SELECT s.silver_lines, f.fact_lines, s.silver_sales_total, f.fact_sales_total, f.missing_product,
       f.missing_customer, f.fact_lines - s.silver_lines AS extra_fact_lines
FROM (SELECT count(*) AS silver_lines, CAST(sum(sls_sales) AS BIGINT) AS silver_sales_total FROM silver_sales) s,
     (SELECT count(*) AS fact_lines, CAST(sum(sales_amount) AS BIGINT) AS fact_sales_total,
             count(*) FILTER (WHERE product_key IS NULL) AS missing_product,
             count(*) FILTER (WHERE customer_key IS NULL) AS missing_customer FROM fact_sales) f"""

CHECK_ORPHAN_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance FROM silver_categories c
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' ')))"""
