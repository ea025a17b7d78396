"""Reference SQL (DuckDB dialect) for the exact analytics, used to test them."""


PRODUCT_PAIRS_IN_ORDERS_SQL = """WITH baskets AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY 1, 2"""
