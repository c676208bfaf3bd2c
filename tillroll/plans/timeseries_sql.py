"""Reference SQL (DuckDB dialect) for the calendar series."""

from __future__ import annotations

from tillroll.plans.dashboard_sql import STAR_CTE

MONTHLY_REVENUE_GAPFILLED_SQL = f"""WITH {STAR_CTE},
a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(ROUND(SUM(net_sales), 2) AS DOUBLE) AS net_revenue, COUNT(DISTINCT order_id) AS order_count
      FROM star WHERE order_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a)
SELECT s.month, COALESCE(a.net_revenue, 0.0) AS net_revenue, COALESCE(a.order_count, 0) AS order_count
FROM s LEFT JOIN a USING (month) ORDER BY 1"""

DAILY_SALES_GAPFILLED_SQL = f"""WITH {STAR_CTE},
a AS (SELECT order_date AS day, CAST(SUM(net_sales) AS DOUBLE) AS net_revenue,
             COUNT(DISTINCT order_id) AS order_count
      FROM star WHERE order_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT s.day, COALESCE(a.net_revenue, 0.0) AS net_revenue, COALESCE(a.order_count, 0) AS order_count
FROM s LEFT JOIN a USING (day) ORDER BY 1"""

SIGNUPS_GAPFILLED_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, COUNT(customer_id) AS new_customers
           FROM customers WHERE signup_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a)
SELECT s.month, COALESCE(a.new_customers, 0) AS new_customers FROM s LEFT JOIN a USING (month) ORDER BY 1"""

DIM_DATE_SQL = """
WITH s AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS d
           FROM shop_orders)
SELECT d AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS iso_day_of_week, CAST(date_trunc('month', d) AS DATE) AS month_start,
       isodow(d) >= 6 AS is_weekend
FROM s WHERE d IS NOT NULL"""
