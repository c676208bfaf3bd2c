"""Reference SQL (DuckDB) of the sales cube, unusual days, reorder times and customer scores."""

from __future__ import annotations

FACT = """fact AS (
  SELECT i.order_item_id, i.order_id, o.order_date, o.customer_id, i.product_id, i.quantity, i.line_total AS net_sales, o.payment_method, o.status
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id)"""

SALES_CUBE_SQL = f"""
WITH {FACT},
star AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, p.category, c.country, f.payment_method, f.order_id, f.customer_id, f.quantity, f.net_sales
  FROM fact f LEFT JOIN products p ON f.product_id = p.product_id LEFT JOIN customers c ON f.customer_id = c.customer_id)
SELECT concat_ws(',', CASE WHEN GROUPING(sales_month) = 0 THEN 'sales_month' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END,
                 CASE WHEN GROUPING(country) = 0 THEN 'country' END, CASE WHEN GROUPING(payment_method) = 0 THEN 'payment_method' END) AS grouped_by,
       sales_month, category, country, payment_method, COUNT(DISTINCT order_id) AS order_count, COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(quantity) AS BIGINT) AS items_sold, CAST(SUM(net_sales) AS DOUBLE) AS net_revenue
FROM star GROUP BY CUBE (sales_month, category, country, payment_method)"""

UNUSUAL_SALES_DAYS_SQL = f"""
WITH {FACT},
span AS (SELECT MIN(order_date) AS a, MAX(order_date) AS b FROM fact),
days AS (SELECT CAST(UNNEST(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
sold AS (
  SELECT day, COALESCE(SUM(net_sales), 0) AS net FROM days LEFT JOIN fact ON order_date = day GROUP BY day),
near AS (SELECT s.day, s.net, n.net AS other FROM sold s JOIN sold n ON n.day BETWEEN s.day - 14 AND s.day + 14),
usual AS (SELECT day, ANY_VALUE(net) AS net, MEDIAN(other) AS usual FROM near GROUP BY day),
spread AS (SELECT u.day, MEDIAN(ABS(n.other - u.usual)) AS spread FROM usual u JOIN near n ON n.day = u.day GROUP BY u.day)
SELECT day, CAST(net AS DOUBLE) AS net_revenue, CAST(usual AS DOUBLE) AS usual_revenue, CAST(spread AS DOUBLE) AS spread
FROM usual JOIN spread USING (day) WHERE ABS(net - usual) > 6 * spread"""

REORDER_SURVIVAL_SQL = """
WITH orders AS (
  SELECT customer_id, order_id, MIN(order_date) AS day FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS n, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM orders),
waits AS (
  SELECT year(day) AS y, next IS NOT NULL AS again, COALESCE(next, (SELECT MAX(day) FROM (SELECT order_date AS day FROM shop_orders
         WHERE customer_id IS NOT NULL AND order_id IS NOT NULL))) - day AS days FROM placed WHERE n = 1),
times AS (SELECT y, days, COUNT(*) AS n, COUNT(*) FILTER (WHERE again) AS reordered FROM waits GROUP BY ALL),
risk AS (SELECT *, SUM(n) OVER (PARTITION BY y ORDER BY days DESC) AS at_risk FROM times)
SELECT CAST(y AS INT) AS first_order_year, CAST(days AS INT) AS days, reordered, CAST(at_risk AS BIGINT) AS at_risk,
       list_product(list(1 - reordered / at_risk) OVER (PARTITION BY y ORDER BY days)) AS share_waiting
FROM risk WHERE reordered > 0"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {FACT},
customer AS (
  SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(DISTINCT order_id) AS order_count, COALESCE(SUM(net_sales), 0) AS net
  FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, last_order_date, order_count, CAST(net AS DOUBLE) AS net_revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY net) - 1) // COUNT(*) OVER () AS INT) AS monetary_score
FROM customer"""

INCREMENTAL_ELT_SQL = """
WITH line_last AS (SELECT DISTINCT ON (order_item_id) * FROM order_item_changes ORDER BY order_item_id, change_seq DESC),
items AS (
  SELECT order_item_id, order_id, product_id, quantity, line_total FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM line_last l WHERE l.order_item_id = i.order_item_id)
  UNION ALL SELECT order_item_id, order_id, product_id, quantity, line_total FROM line_last WHERE op <> 'D'),
status_last AS (SELECT DISTINCT ON (order_id) order_id, status, TRUE AS there FROM order_status_changes ORDER BY order_id, change_id DESC),
orders_now AS (
  SELECT o.order_id, o.customer_id, o.order_date, CASE WHEN s.there THEN s.status ELSE o.status END AS status FROM shop_orders o LEFT JOIN status_last s USING (order_id)),
customer_last AS (SELECT DISTINCT ON (customer_id) * FROM customer_updates ORDER BY customer_id, updated_at DESC, update_id DESC),
customers_now AS (
  SELECT customer_id, country FROM customers c WHERE NOT EXISTS (SELECT 1 FROM customer_last l WHERE l.customer_id = c.customer_id)
  UNION ALL SELECT customer_id, country FROM customer_last WHERE op <> 'D')
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS sales_month, c.country, o.status, COUNT(DISTINCT o.order_id) AS order_count,
       CAST(SUM(i.quantity) AS BIGINT) AS items_sold, CAST(SUM(i.line_total) AS DOUBLE) AS net_revenue
FROM items i JOIN orders_now o ON i.order_id = o.order_id LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN customers_now c ON o.customer_id = c.customer_id GROUP BY ALL"""
