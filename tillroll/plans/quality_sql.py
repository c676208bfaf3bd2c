"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from __future__ import annotations

DATA_TESTS_SQL = """
SELECT * , CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'unique' AS test_name, 'customers' AS table_name, 'customer_id' AS column_name,
         (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1)) AS failing_rows
  UNION ALL SELECT 'unique', 'products', 'product_id',
         (SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'unique', 'shop_orders', 'order_id',
         (SELECT COUNT(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'unique', 'order_items', 'order_item_id',
         (SELECT COUNT(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'not_null', 'customers', 'customer_id', (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null', 'customers', 'email', (SELECT COUNT(*) FROM customers WHERE email IS NULL)
  UNION ALL SELECT 'not_null', 'products', 'product_id', (SELECT COUNT(*) FROM products WHERE product_id IS NULL)
  UNION ALL SELECT 'not_null', 'products', 'price', (SELECT COUNT(*) FROM products WHERE price IS NULL)
  UNION ALL SELECT 'not_null', 'shop_orders', 'order_id', (SELECT COUNT(*) FROM shop_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'not_null', 'shop_orders', 'customer_id',
         (SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NULL)
  UNION ALL SELECT 'not_null', 'order_items', 'order_item_id',
         (SELECT COUNT(*) FROM order_items WHERE order_item_id IS NULL)
  UNION ALL SELECT 'relationships', 'shop_orders', 'customer_id',
         (SELECT COUNT(*) FROM shop_orders o WHERE o.customer_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
  UNION ALL SELECT 'relationships', 'order_items', 'order_id',
         (SELECT COUNT(*) FROM order_items i WHERE i.order_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
  UNION ALL SELECT 'relationships', 'order_items', 'product_id',
         (SELECT COUNT(*) FROM order_items i WHERE i.product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
)"""

DOMAIN_CHECK_SQL = """
SELECT *, CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'status_values' AS rule, 'shop_orders' AS table_name, 'status' AS column_name,
         (SELECT COUNT(*) FROM shop_orders WHERE status IS NOT NULL AND status NOT IN
            ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled')) AS failing_rows
  UNION ALL SELECT 'payment_values', 'shop_orders', 'payment_method',
         (SELECT COUNT(*) FROM shop_orders WHERE payment_method IS NOT NULL AND payment_method NOT IN
            ('Credit Card', 'Debit Card', 'PayPal', 'Apple Pay', 'Google Pay'))
  UNION ALL SELECT 'quantity_range', 'order_items', 'quantity',
         (SELECT COUNT(*) FROM order_items WHERE quantity IS NOT NULL AND quantity NOT BETWEEN 1 AND 4)
  UNION ALL SELECT 'discount_values', 'order_items', 'discount_percent',
         (SELECT COUNT(*) FROM order_items WHERE discount_percent IS NOT NULL
            AND discount_percent NOT IN (0, 5, 10, 15, 20))
  UNION ALL SELECT 'lines_per_order', 'order_items', 'order_id',
         (SELECT COUNT(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL
                                GROUP BY 1 HAVING COUNT(*) > 5))
)"""

ORDERS_AFTER_SIGNUP_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, c.signup_date
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL AND c.signup_date IS NOT NULL
  AND o.order_date < GREATEST(c.signup_date, DATE '2023-01-01')"""

ORPHAN_ORDER_LINES_SQL = """
SELECT i.*, 'order' AS missing FROM order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT i.*, 'product' AS missing FROM order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)"""

UNIT_PRICE_CHECK_SQL = """
SELECT i.product_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE i.unit_price IS NOT NULL AND p.price IS NOT NULL AND i.unit_price <> p.price)
         AS differing_lines,
       CAST(MAX(ABS(i.unit_price - p.price)) FILTER (WHERE i.unit_price <> p.price) AS DECIMAL(11,2))
         AS max_abs_difference
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY 1"""

LINE_TOTAL_RECOMPUTE_SQL = """
WITH t AS (
  SELECT GREATEST((year(MAX(order_date)) - 2023) * 12 + month(MAX(order_date)) - 1, 1) AS t FROM shop_orders),
j AS (
  SELECT i.order_item_id, o.order_id, o.order_date, i.line_total,
         CAST(i.quantity AS HUGEINT) * CAST(i.unit_price * 100 AS HUGEINT)
           * (85 * t.t + 30 * ((year(o.order_date) - 2023) * 12 + month(o.order_date) - 1))
           * (CASE month(o.order_date) WHEN 1 THEN 75 WHEN 10 THEN 110 WHEN 11 THEN 140 WHEN 12 THEN 160
              ELSE 100 END)
           * CAST((100 - i.discount_percent) * 100 AS HUGEINT) AS num,
         CAST(t.t AS HUGEINT) * 10000000000 AS den
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id CROSS JOIN t
  WHERE i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND i.discount_percent IS NOT NULL
    AND i.line_total IS NOT NULL AND o.order_date IS NOT NULL),
r AS (
  SELECT *, (CASE WHEN num >= 0 THEN (2 * num * 100 + den) // (2 * den)
                  ELSE -((2 * (-num) * 100 + den) // (2 * den)) END) AS exp_cents
  FROM j)
SELECT order_item_id, order_id, order_date, CAST(line_total AS DOUBLE) AS line_total,
       exp_cents / 100.0 AS expected_line_total,
       (CAST(line_total * 100 AS HUGEINT) - exp_cents) / 100.0 AS difference
FROM r WHERE ABS(CAST(line_total * 100 AS HUGEINT) - exp_cents) > 1"""
