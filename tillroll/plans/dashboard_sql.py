"""Reference SQL (DuckDB dialect) stating what each dashboard answer returns.

Each constant is a plain SQL statement over the raw tables registered as
views under their file names (customers, products, shop_orders, order_items).
The test-suite runs them in DuckDB and compares with the Spark plans. Money
ratios are rounded half up on exact integer cents so both engines agree to
the cent.
"""

from __future__ import annotations

# Fact lines and star rows shared by the statements below.
STAR_CTE = """
fact AS (
  SELECT i.order_item_id, o.order_id, o.order_date, o.customer_id, i.product_id, i.quantity,
         i.unit_price, i.discount_percent, i.line_total, o.status, o.payment_method,
         i.quantity * i.unit_price AS gross_sales, i.line_total AS net_sales
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
),
star AS (
  SELECT f.*, p.product_id AS dim_product_id, p.product_name, p.category, p.brand,
         p.price AS product_price,
         CASE WHEN p.price < 50 THEN 'Budget' WHEN p.price < 150 THEN 'Mid Range' ELSE 'Premium' END
           AS price_segment,
         c.customer_id AS dim_customer_id, c.first_name, c.last_name, c.email, c.city, c.country,
         c.signup_date
  FROM fact f
  LEFT JOIN products p ON f.product_id = p.product_id
  LEFT JOIN customers c ON f.customer_id = c.customer_id
)"""


def half_up_ratio_sql(num: str, den: str) -> str:
    """SQL for round(num / den, 2) half away from zero, exact on integer cents; NULL when den is 0."""
    cents = f"CAST(ROUND(({num}) * 100) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL WHEN {cents} >= 0 "
            f"THEN (2 * {cents} + {d}) // (2 * {d}) "
            f"ELSE -((2 * (-{cents}) + {d}) // (2 * {d})) END) / 100.0")


KPI_OVERVIEW_SQL = f"""WITH {STAR_CTE}
SELECT CAST(ROUND(SUM(net_sales), 2) AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT customer_id) AS total_customers,
       COUNT(DISTINCT product_id) AS total_products,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN 0.0
            ELSE {half_up_ratio_sql('SUM(net_sales)', 'COUNT(DISTINCT order_id)')} END AS average_order_value
FROM star"""

MONTHLY_REVENUE_SQL = f"""WITH {STAR_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(ROUND(SUM(net_sales), 2) AS DOUBLE) AS net_revenue,
       COUNT(DISTINCT order_id) AS order_count
FROM star GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_SALES_SQL = f"""WITH {STAR_CTE}
SELECT order_date AS day, CAST(SUM(net_sales) AS DOUBLE) AS net_revenue,
       COUNT(DISTINCT order_id) AS order_count
FROM star GROUP BY 1 ORDER BY 1 NULLS LAST"""


def _revenue_by_sql(key: str) -> str:
    return f"""WITH {STAR_CTE}
SELECT {key}, CAST(SUM(net_sales) AS DOUBLE) AS net_revenue
FROM star GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS FIRST"""


CATEGORY_REVENUE_SQL = _revenue_by_sql("category")
BRAND_REVENUE_SQL = _revenue_by_sql("brand")
PAYMENT_REVENUE_SQL = _revenue_by_sql("payment_method")

REVENUE_BY_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT country, CAST(SUM(net_sales) AS DOUBLE) AS net_revenue, COUNT(DISTINCT order_id) AS order_count
FROM star GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS FIRST"""

STATUS_DISTRIBUTION_SQL = f"""WITH {STAR_CTE}
SELECT status, COUNT(*) AS count FROM star GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

ORDERS_BY_PAYMENT_SQL = f"""WITH {STAR_CTE}
SELECT payment_method, COUNT(DISTINCT order_id) AS order_count
FROM star GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

REVENUE_BY_PRICE_SEGMENT_SQL = f"""WITH {STAR_CTE}
SELECT CASE WHEN dim_product_id IS NOT NULL THEN price_segment END AS price_segment,
       CAST(SUM(net_sales) AS DOUBLE) AS net_revenue, CAST(SUM(quantity) AS BIGINT) AS items_sold,
       COUNT(DISTINCT order_id) AS order_count
FROM star GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS FIRST"""

DISCOUNT_ANALYSIS_SQL = f"""WITH {STAR_CTE}
SELECT category, AVG(CAST(discount_percent AS DOUBLE)) AS average_discount,
       CAST(SUM(quantity) AS BIGINT) AS total_items,
       CAST(SUM(gross_sales - net_sales) AS DOUBLE) AS total_discount_value
FROM star GROUP BY 1 ORDER BY 4 DESC NULLS FIRST, 1 NULLS FIRST"""

TOP_PRODUCTS_SQL = f"""WITH {STAR_CTE}
SELECT product_name, category, brand, CAST(SUM(quantity) AS BIGINT) AS items_sold,
       CAST(SUM(net_sales) AS DOUBLE) AS net_revenue
FROM star GROUP BY 1, 2, 3
ORDER BY 5 DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 10"""

REVENUE_BY_PRODUCT_SQL = f"""WITH {STAR_CTE}
SELECT product_name, category, brand, CAST(SUM(net_sales) AS DOUBLE) AS net_revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM star GROUP BY 1, 2, 3
ORDER BY 4 DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 50"""

AVERAGE_SELLING_PRICE_SQL = f"""WITH {STAR_CTE}
SELECT product_name, category, brand,
       {half_up_ratio_sql('SUM(net_sales)', 'COALESCE(SUM(quantity), 0)')} AS average_selling_price
FROM star GROUP BY 1, 2, 3
ORDER BY 4 DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 50"""

TOP_PRODUCT_REVENUE_SQL = f"""WITH {STAR_CTE},
g AS (SELECT SUM(net_sales) AS net FROM star GROUP BY product_name, category, brand)
SELECT CASE WHEN COUNT(*) = 0 THEN 0.0 WHEN COUNT(*) FILTER (WHERE net IS NULL) > 0 THEN NULL
            ELSE CAST(MAX(net) AS DOUBLE) END AS top_product_revenue
FROM g"""

TOP_CUSTOMERS_SQL = f"""WITH {STAR_CTE}
SELECT dim_customer_id AS customer_id, first_name || ' ' || last_name AS customer_name, email, city, country,
       COUNT(DISTINCT order_id) AS order_count, CAST(SUM(net_sales) AS DOUBLE) AS lifetime_value,
       {half_up_ratio_sql('SUM(net_sales)', 'COUNT(DISTINCT order_id)')} AS average_order_value
FROM star GROUP BY dim_customer_id, first_name, last_name, email, city, country
ORDER BY lifetime_value DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST,
         5 NULLS FIRST LIMIT 20"""

CUSTOMER_LEADERBOARD_SQL = f"""WITH {STAR_CTE},
g AS (
  SELECT dim_customer_id AS customer_id, first_name || ' ' || last_name AS customer_name, email,
         SUM(net_sales) AS ltv
  FROM star GROUP BY dim_customer_id, first_name, last_name, email, city, country)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ltv DESC NULLS FIRST, customer_id NULLS FIRST,
                               customer_name NULLS FIRST, email NULLS FIRST) AS INTEGER) AS rank,
       customer_id, customer_name, CAST(ltv AS DOUBLE) AS lifetime_value,
       CASE WHEN ltv IS NOT NULL THEN CAST(LEAST(100, TRUNC(ltv / 500)) AS INTEGER) END AS bar_percent
FROM g ORDER BY rank LIMIT 10"""

CUSTOMERS_BY_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT country, COUNT(DISTINCT dim_customer_id) AS customer_count
FROM star GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

TOP_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT country, COUNT(DISTINCT dim_customer_id) AS customer_count
FROM star GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 1"""

CUSTOMERS_BY_CITY_SQL = f"""WITH {STAR_CTE}
SELECT city, country, COUNT(DISTINCT dim_customer_id) AS customer_count
FROM star GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 50"""

REPEAT_CUSTOMERS_SQL = f"""WITH {STAR_CTE}
SELECT dim_customer_id AS customer_id, first_name || ' ' || last_name AS customer_name, country,
       COUNT(DISTINCT order_id) AS order_count, CAST(SUM(net_sales) AS DOUBLE) AS lifetime_value
FROM star GROUP BY dim_customer_id, first_name, last_name, country
HAVING COUNT(DISTINCT order_id) > 1
ORDER BY order_count DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 50"""

REPEAT_BUYER_COUNT_SQL = f"""WITH {STAR_CTE},
g AS (SELECT COUNT(DISTINCT order_id) AS n FROM star
      GROUP BY dim_customer_id, first_name, last_name, country HAVING COUNT(DISTINCT order_id) > 1)
SELECT COUNT(*) AS repeat_buyers, LEAST(COUNT(*), 50) AS repeat_buyers_shown FROM g"""

AVERAGE_SPEND_SQL = f"""WITH {STAR_CTE}
SELECT dim_customer_id AS customer_id, first_name || ' ' || last_name AS customer_name, country,
       {half_up_ratio_sql('SUM(net_sales)', 'COUNT(DISTINCT order_id)')} AS average_spend
FROM star GROUP BY dim_customer_id, first_name, last_name, country
ORDER BY average_spend DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 50"""

REPEAT_CUSTOMER_RATE_SQL = f"""WITH {STAR_CTE},
b AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM star WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n > 1) AS repeat_buyers,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE n > 1)) / COUNT(*) END AS repeat_rate
FROM b"""

NEW_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, COUNT(customer_id) AS new_customers
FROM customers GROUP BY 1 ORDER BY 1 NULLS LAST"""

PRODUCTS_BY_CATEGORY_SQL = f"""WITH {STAR_CTE}
SELECT p.category, COUNT(DISTINCT p.product_id) AS product_count
FROM products p LEFT JOIN fact f ON p.product_id = f.product_id
LEFT JOIN customers c ON f.customer_id = c.customer_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""

CATEGORY_COUNT_SQL = """
SELECT COUNT(*) AS category_count FROM (SELECT DISTINCT category FROM products)"""

STOCK_LEVELS_SQL = """
SELECT product_id, product_name, category, brand, stock FROM products
ORDER BY stock ASC NULLS LAST, product_id ASC NULLS LAST LIMIT 50"""

LOW_STOCK_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE stock <= 20) AS low_stock_products,
       LEAST(COUNT(*) FILTER (WHERE stock <= 20), 50) AS low_stock_shown
FROM products"""

FILTER_OPTIONS_SQL = f"""WITH {STAR_CTE}
SELECT COALESCE(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), []) AS countries,
       COALESCE(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories,
       COALESCE(list_sort(list(DISTINCT brand) FILTER (WHERE brand IS NOT NULL)), []) AS brands,
       COALESCE(list_sort(list(DISTINCT payment_method) FILTER (WHERE payment_method IS NOT NULL)), [])
         AS payment_methods,
       COALESCE(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses,
       MIN(order_date) AS min_order_date, MAX(order_date) AS max_order_date
FROM star"""

TOTAL_REVENUE_SQL = f"""WITH {STAR_CTE}
SELECT CAST(ROUND(SUM(net_sales), 2) AS DOUBLE) AS total_revenue FROM fact"""

TOTAL_ORDERS_SQL = f"""WITH {STAR_CTE}
SELECT COUNT(DISTINCT order_id) AS total_orders FROM fact"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""WITH {STAR_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(SUM(net_sales) AS DOUBLE) AS net_revenue, COUNT(DISTINCT order_id) AS order_count
FROM star GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

COHORT_MONTHLY_REVENUE_SQL = f"""WITH {STAR_CTE}
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       COUNT(DISTINCT customer_id) AS active_customers, COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(net_sales) AS DOUBLE) AS net_revenue
FROM star GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

ORDER_DETAIL_SQL = f"""WITH {STAR_CTE}
SELECT order_id, order_date, customer_id, first_name || ' ' || last_name AS customer_name, email, city,
       country, product_id, product_name, category, brand, product_price, quantity, discount_percent,
       line_total, gross_sales, net_sales, status, payment_method
FROM star"""

SEARCH_PRODUCTS_SQL = f"""WITH {STAR_CTE}
SELECT product_name, category, brand, CAST(SUM(quantity) AS BIGINT) AS items_sold,
       CAST(SUM(net_sales) AS DOUBLE) AS net_revenue
FROM star GROUP BY 1, 2, 3
ORDER BY 5 DESC NULLS FIRST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 20"""

SEARCH_CUSTOMERS_SQL = TOP_CUSTOMERS_SQL.replace("LIMIT 20", "LIMIT 100")
