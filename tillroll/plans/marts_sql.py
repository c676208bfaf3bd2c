"""Reference SQL (DuckDB dialect) for the marts and the fact-derived checks."""

from __future__ import annotations

from tillroll.plans.dashboard_sql import STAR_CTE

FACT_ORDERS_SQL = f"""WITH {STAR_CTE}
SELECT order_item_id, order_id, order_date, customer_id, product_id, quantity, unit_price, discount_percent,
       line_total, status, payment_method, gross_sales, net_sales
FROM fact"""

DIM_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email, city, country, signup_date,
       CAST(date_diff('day', signup_date, current_date) AS INTEGER) AS customer_age_days
FROM customers"""

DIM_PRODUCTS_SQL = """
SELECT product_id, product_name, category, brand, price, stock,
       CASE WHEN price < 50 THEN 'Budget' WHEN price < 150 THEN 'Mid Range' ELSE 'Premium' END AS price_segment
FROM products"""

SALES_SUMMARY_SQL = f"""WITH {STAR_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
       COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS items_sold,
       CAST(SUM(gross_sales) AS DOUBLE) AS gross_revenue, CAST(SUM(net_sales) AS DOUBLE) AS net_revenue,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN NULL
            ELSE CAST(SUM(net_sales) AS DOUBLE) / COUNT(DISTINCT order_id) END AS average_order_value
FROM fact GROUP BY 1"""

SUMMARY_MONTHLY_REVENUE_SQL = f"""WITH {STAR_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
       CAST(SUM(net_sales) AS DOUBLE) AS net_revenue
FROM fact GROUP BY 1"""

FACT_RECONCILE_SQL = f"""WITH {STAR_CTE},
f AS (SELECT COUNT(*) AS fact_rows, COUNT(DISTINCT order_item_id) AS fact_distinct_items,
             SUM(net_sales) AS net FROM fact),
r AS (SELECT COUNT(*) AS raw_rows, SUM(line_total) AS total FROM order_items)
SELECT fact_rows, fact_distinct_items, CAST(net AS DOUBLE) AS fact_net_total, raw_rows,
       CAST(total AS DOUBLE) AS raw_line_total,
       COALESCE(fact_rows > 0 AND fact_distinct_items = raw_rows AND fact_rows = fact_distinct_items
                AND ROUND(net, 2) = ROUND(total, 2), FALSE) AS passed
FROM f, r"""

NET_SALES_RULE_GAP_SQL = f"""WITH {STAR_CTE},
d AS (SELECT order_item_id, order_id, order_date, net_sales,
             ROUND(CAST(quantity * unit_price * (100 - discount_percent) AS DECIMAL(30,4)) * 0.01, 2) AS disc
      FROM fact)
SELECT order_item_id, order_id, order_date, CAST(net_sales AS DOUBLE) AS net_sales,
       CAST(disc AS DOUBLE) AS net_discounted, CAST(net_sales - disc AS DOUBLE) AS difference
FROM d WHERE net_sales IS NOT NULL AND disc IS NOT NULL AND net_sales <> disc"""

DEDUP_CUSTOMERS_SQL = """
WITH s AS (
  SELECT customer_id, trim(first_name, w) AS first_name, trim(last_name, w) AS last_name, lower(trim(email, w)) AS email,
         trim(phone, w) AS phone, trim(city, w) AS city, trim(country, w) AS country,
         signup_date
  FROM customers, (SELECT E' \\t\\n\\r\\f\\x0B\u00a0' AS w) WHERE customer_id IS NOT NULL)
SELECT DISTINCT ON (customer_id) customer_id, first_name, last_name, email, phone, city, country, signup_date
FROM s
ORDER BY customer_id, signup_date DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
         email DESC NULLS LAST, phone DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST"""

FACT_COLUMN_CHECK_SQL = f"""WITH {STAR_CTE},
cols AS (SELECT lower(column_name) AS c FROM (DESCRIBE SELECT order_item_id, order_id, order_date, customer_id,
         product_id, quantity, unit_price, discount_percent, line_total, status, payment_method, gross_sales,
         net_sales FROM fact))
SELECT e.name AS column_name, e.name IN (SELECT c FROM cols) AS present
FROM (VALUES ('order_item_id'), ('order_id'), ('order_date'), ('customer_id'), ('product_id'), ('quantity'),
             ('unit_price'), ('discount_percent'), ('line_total'), ('status'), ('payment_method'),
             ('gross_sales'), ('net_sales')) e(name)"""
