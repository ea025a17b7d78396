"""Reference SQL (DuckDB dialect) for the analytic reports, used to test them."""


REPORT_CUSTOMERS_SQL = """
SELECT f.customer_key, c.customer_id, c.customer_number, f.orders, f.lines, f.total_sales, f.total_quantity,
       f.first_order_date, f.last_order_date
FROM (SELECT customer_key, count(DISTINCT order_number) AS orders, count(*) AS lines,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key"""

REPORT_PRODUCTS_SQL = """
SELECT f.product_key, p.product_number, p.product_name, p.category, f.units, f.total_sales, f.orders, f.buyers
FROM (SELECT product_key, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS buyers
      FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) f
LEFT JOIN dim_products p ON p.product_key = f.product_key"""

REPORT_SALES_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

_FACT_WITH_CATEGORY = """
  SELECT f.*, p.category FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key"""

SALES_BY_CATEGORY_YEAR_SQL = f"""WITH rows AS ({_FACT_WITH_CATEGORY} WHERE f.order_date IS NOT NULL)
SELECT CASE grouping(category, year(order_date)) WHEN 0 THEN 'category_year' WHEN 1 THEN 'category' ELSE 'total' END
         AS level,
       category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM rows GROUP BY ROLLUP (category, year(order_date))"""

SALES_BY_COUNTRY_YEAR_SQL = """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""

_PRODUCT_TOTALS = """
  SELECT product_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH totals AS ({_PRODUCT_TOTALS}),
ranked AS (
  SELECT p.category, t.product_key, p.product_name, t.total_sales,
         CAST(rank() OVER (PARTITION BY p.category ORDER BY t.total_sales DESC) AS INTEGER) AS sales_rank
  FROM totals t LEFT JOIN dim_products p ON p.product_key = t.product_key)
SELECT * FROM ranked WHERE sales_rank <= 10"""

CATEGORY_SHARE_OF_SALES_SQL = f"""WITH per_category AS (
  SELECT category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales FROM ({_FACT_WITH_CATEGORY}) r
  GROUP BY category)
SELECT category, total_sales, total_sales / sum(total_sales) OVER () AS share FROM per_category"""

RUNNING_TOTAL_SALES_MONTHLY_SQL = """WITH monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(month) ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       avg(total_sales) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM monthly"""

PRODUCT_YEARLY_PERFORMANCE_SQL = """WITH yearly AS (
  SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.product_key, y.order_year, p.product_name, y.total_sales,
       avg(y.total_sales) OVER (PARTITION BY y.product_key) AS avg_sales,
       y.total_sales - avg(y.total_sales) OVER (PARTITION BY y.product_key) AS diff_from_avg,
       prev.total_sales AS prev_year_sales,
       y.total_sales - prev.total_sales AS yoy_change
FROM yearly y
LEFT JOIN yearly prev ON prev.product_key = y.product_key AND prev.order_year = y.order_year - 1
LEFT JOIN dim_products p ON p.product_key = y.product_key"""

CUSTOMER_DEMOGRAPHIC_SALES_SQL = """
SELECT c.gender, c.marital_status, CAST(floor(year(c.birthdate) / 10) * 10 AS INTEGER) AS birth_decade,
       count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_number) AS orders,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL GROUP BY 1, 2, 3"""

ORDER_FULFILMENT_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(shipping_date) AS shipped_lines, avg(shipping_date - order_date) AS avg_days_to_ship,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

CUSTOMER_COHORTS_MONTHLY_SQL = """WITH active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_key, month, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM active)
SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
       count(*) AS customers
FROM cohorts GROUP BY 1, 2"""

REPEAT_CUSTOMERS_YEARLY_SQL = """WITH per_customer AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_key, count(DISTINCT order_number) AS orders
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_share
FROM per_customer GROUP BY 1"""

REPORT_CUSTOMER_LIFETIME_SQL = """WITH per_customer AS (
  SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_number) AS orders, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT p.customer_key, c.customer_id, p.first_order_date, p.last_order_date,
       CAST(p.last_order_date - p.first_order_date AS INTEGER) AS lifespan_days, p.orders,
       CASE WHEN p.orders >= 2 THEN (p.last_order_date - p.first_order_date) / (p.orders - 1) END
         AS avg_days_between_orders,
       CASE WHEN p.orders > 0 THEN p.total_sales / p.orders END AS avg_order_value
FROM per_customer p LEFT JOIN dim_customers c ON c.customer_key = p.customer_key"""

SALES_BY_PRODUCT_LINE_MONTH_SQL = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.product_line,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(*) AS lines
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""
