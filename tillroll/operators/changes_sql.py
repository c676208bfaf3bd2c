"""Reference SQL (DuckDB dialect) for the change-feed jobs.

Timestamps are returned as UTC wall-clock TIMESTAMP values, as Spark returns
them with the session time zone set to UTC.
"""

from __future__ import annotations

from tillroll.plans.dashboard_sql import STAR_CTE

CAPTURE_ITEM_CHANGES_SQL = """
WITH c AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY change_seq DESC) AS rn,
         BOOL_OR(op = 'I') OVER (PARTITION BY order_item_id) AS has_i
  FROM order_item_changes),
l AS (
  SELECT *, CASE WHEN has_i AND op IN ('I', 'U') THEN 'I' WHEN NOT has_i AND op = 'U' THEN 'U'
                 WHEN NOT has_i AND op = 'D' THEN 'D' END AS net_op
  FROM c WHERE rn = 1)
SELECT order_item_id, net_op AS op, change_seq, CAST(changed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS changed_at,
       CASE WHEN op <> 'D' THEN order_id END AS order_id, CASE WHEN op <> 'D' THEN product_id END AS product_id,
       CASE WHEN op <> 'D' THEN quantity END AS quantity, CASE WHEN op <> 'D' THEN unit_price END AS unit_price,
       CASE WHEN op <> 'D' THEN discount_percent END AS discount_percent,
       CASE WHEN op <> 'D' THEN line_total END AS line_total
FROM l WHERE net_op IS NOT NULL"""

# Latest inserted/updated image per line joined to its order: the upsert source.
_MERGE_SOURCE = f"""WITH {STAR_CTE},
l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY change_seq DESC) AS rn
                 FROM order_item_changes) WHERE rn = 1 AND op IN ('I', 'U')),
src0 AS (
  SELECT DISTINCT l.order_item_id, o.order_id, o.order_date, o.customer_id, l.product_id, l.quantity,
         l.unit_price, l.discount_percent, l.line_total, o.status, o.payment_method,
         l.quantity * l.unit_price AS gross_sales,
         CAST(ROUND(l.quantity * l.unit_price - l.quantity * l.unit_price * l.discount_percent * 0.01, 2)
              AS DECIMAL(10,2)) AS net_sales
  FROM l JOIN shop_orders o ON l.order_id = o.order_id),
src AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_item_id) AS n FROM src0)
  WHERE CASE WHEN n > 1 THEN error('ambiguous upsert source') ELSE TRUE END)"""

MERGE_FACT_ORDERS_SQL = f"""{_MERGE_SOURCE}
SELECT t.order_item_id, t.order_id, t.order_date, t.customer_id, t.product_id,
       CASE WHEN s.order_item_id IS NOT NULL THEN s.quantity ELSE t.quantity END AS quantity,
       t.unit_price, t.discount_percent,
       CASE WHEN s.order_item_id IS NOT NULL THEN s.line_total ELSE t.line_total END AS line_total,
       t.status, t.payment_method, t.gross_sales,
       CASE WHEN s.order_item_id IS NOT NULL THEN s.net_sales ELSE t.net_sales END AS net_sales
FROM fact t LEFT JOIN src s ON t.order_item_id = s.order_item_id
UNION ALL
SELECT s.* FROM src s WHERE NOT EXISTS (SELECT 1 FROM fact t WHERE t.order_item_id = s.order_item_id)"""

SCHEDULED_REFRESH_FACT_SQL = MERGE_FACT_ORDERS_SQL

INCREMENTAL_APPEND_FACT_SQL = f"""WITH {STAR_CTE},
m AS (SELECT MAX(order_date) AS m FROM fact),
ins AS (SELECT DISTINCT * FROM order_item_changes WHERE op = 'I'),
b AS (
  SELECT i.order_item_id, o.order_id, o.order_date, o.customer_id, i.product_id, i.quantity, i.unit_price,
         i.discount_percent, i.line_total, o.status, o.payment_method, i.quantity * i.unit_price AS gross_sales,
         i.line_total AS net_sales
  FROM ins i JOIN shop_orders o ON i.order_id = o.order_id)
SELECT * FROM fact
UNION ALL
SELECT b.* FROM b, m WHERE m.m IS NOT NULL AND b.order_date > m.m"""

SNAPSHOT_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_updates),
p AS (
  SELECT *, LAG(op) OVER w AS p_op, LAG(first_name) OVER w AS p_first, LAG(last_name) OVER w AS p_last,
         LAG(email) OVER w AS p_email, LAG(phone) OVER w AS p_phone, LAG(city) OVER w AS p_city,
         LAG(country) OVER w AS p_country, LAG(signup_date) OVER w AS p_signup
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, update_id)),
e AS (
  SELECT *,
         op IN ('I', 'U') AND (p_op IS NULL OR p_op = 'D' OR first_name IS DISTINCT FROM p_first
           OR last_name IS DISTINCT FROM p_last OR email IS DISTINCT FROM p_email
           OR phone IS DISTINCT FROM p_phone OR city IS DISTINCT FROM p_city
           OR country IS DISTINCT FROM p_country OR signup_date IS DISTINCT FROM p_signup) AS opens,
         op = 'D' AND p_op IS NOT NULL AND p_op <> 'D' AS closes
  FROM p),
c AS (
  SELECT *, LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, update_id) AS next_change
  FROM e WHERE opens OR closes)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at, update_id) AS version,
       first_name, last_name, email, phone, city, country, signup_date,
       CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS valid_from,
       CAST(next_change AT TIME ZONE 'UTC' AS TIMESTAMP) AS valid_to, next_change IS NULL AS is_current
FROM c WHERE opens"""

STREAM_SNAPSHOT_CUSTOMERS_SQL = SNAPSHOT_CUSTOMERS_SQL

STREAM_DAILY_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_item_changes WHERE op = 'I')
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS change_day, COUNT(DISTINCT change_seq) AS new_lines,
       COUNT(DISTINCT order_id) AS new_orders, CAST(SUM(line_total) AS DOUBLE) AS new_revenue
FROM d GROUP BY 1"""

STREAM_UPSERT_FACT_SQL = f"""WITH {STAR_CTE},
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY change_seq DESC) AS rn
                     FROM order_item_changes) WHERE rn = 1),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date, customer_id, status, payment_method
      FROM shop_orders WHERE order_id IS NOT NULL),
built AS (
  SELECT w.order_item_id, o.order_id, o.order_date, o.customer_id, w.product_id, w.quantity, w.unit_price,
         w.discount_percent, w.line_total, o.status, o.payment_method, w.quantity * w.unit_price AS gross_sales,
         w.line_total AS net_sales
  FROM w JOIN o ON w.order_id = o.order_id WHERE w.op IN ('I', 'U')),
decided AS (SELECT order_item_id FROM w WHERE op = 'D' UNION SELECT order_item_id FROM built)
SELECT f.* FROM fact f WHERE f.order_item_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM decided d WHERE d.order_item_id = f.order_item_id)
UNION ALL
SELECT * FROM built"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_status_changes),
s AS (SELECT *, LAG(status) OVER w AS from_status, LAG(change_id) OVER w IS NULL AS is_first
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY change_id))
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS change_day, from_status, status AS to_status, COUNT(*) AS changes
FROM s WHERE is_first OR status IS DISTINCT FROM from_status GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS orders FROM l GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
      FROM l a JOIN l b USING (order_id) WHERE a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM l) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b"""

FACT_WITH_CUSTOMER_HISTORY_SQL = f"""WITH {STAR_CTE},
h AS ({SNAPSHOT_CUSTOMERS_SQL})
SELECT f.order_item_id, f.order_id, f.order_date, f.customer_id, f.net_sales, h.version AS customer_version, h.city, h.country
FROM fact f LEFT JOIN h ON f.customer_id = h.customer_id
 AND h.valid_from AT TIME ZONE 'UTC' < CAST(f.order_date + 1 AS TIMESTAMP)
 AND (h.valid_to IS NULL OR h.valid_to AT TIME ZONE 'UTC' >= CAST(f.order_date + 1 AS TIMESTAMP))"""
