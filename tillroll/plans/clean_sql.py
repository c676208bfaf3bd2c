"""Reference SQL (DuckDB dialect) for the outcomes of cleaning the staging tables."""

CLEAN_STAGING_SQL = """
WITH c AS (SELECT customer_id AS k, customer_id IS NULL OR email IS NULL AS empty, false AS lost FROM customers),
ck AS (SELECT DISTINCT k FROM c WHERE NOT empty),
p AS (SELECT product_id AS k, product_id IS NULL OR price IS NULL AS empty, false AS lost FROM products),
pk AS (SELECT DISTINCT k FROM p WHERE NOT empty),
o AS (SELECT order_id AS k, order_id IS NULL OR customer_id IS NULL AS empty,
             customer_id NOT IN (SELECT k FROM ck) AS lost FROM shop_orders),
ok AS (SELECT DISTINCT k FROM o WHERE NOT empty AND NOT lost),
i AS (SELECT order_item_id AS k, order_item_id IS NULL AS empty,
             COALESCE(order_id NOT IN (SELECT k FROM ok), false) OR COALESCE(product_id NOT IN (SELECT k FROM pk), false) AS lost
      FROM order_items),
everything AS (SELECT 'customers' AS table_name, * FROM c UNION ALL SELECT 'products', * FROM p
               UNION ALL SELECT 'shop_orders', * FROM o UNION ALL SELECT 'order_items', * FROM i)
SELECT table_name, COUNT(*) AS input_rows, COUNT(*) FILTER (empty) AS missing_value_rows,
       COUNT(*) FILTER (NOT empty AND lost) AS missing_parent_rows,
       COUNT(*) FILTER (NOT empty AND NOT lost) - COUNT(DISTINCT k) FILTER (NOT empty AND NOT lost) AS repeated_rows,
       COUNT(DISTINCT k) FILTER (NOT empty AND NOT lost) AS clean_rows
FROM everything GROUP BY table_name"""
