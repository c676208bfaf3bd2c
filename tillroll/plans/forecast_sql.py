"""Reference SQL (DuckDB dialect) for the revenue trend and forecast."""

from __future__ import annotations

from tillroll.plans.dashboard_sql import STAR_CTE

# Monthly history (month, revenue, idx) and its least-squares fit.
_HISTORY = f"""WITH {STAR_CTE},
h AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(SUM(net_sales) AS DOUBLE) AS revenue
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1 HAVING SUM(net_sales) IS NOT NULL),
hi AS (SELECT month, revenue, ROW_NUMBER() OVER (ORDER BY month) - 1 AS idx FROM h),
fit AS (SELECT regr_slope(revenue, idx) AS slope, regr_intercept(revenue, idx) AS intercept,
               COUNT(*) AS n_months, MAX(month) AS last_month FROM hi)"""

FIT_REVENUE_TREND_SQL = f"""{_HISTORY}
SELECT slope, intercept, n_months, n_months - 1 AS last_index FROM fit"""

FORECAST_MONTHLY_REVENUE_SQL = f"""{_HISTORY}
SELECT CAST(last_month + k * INTERVAL 1 MONTH AS DATE) AS month,
       slope * (n_months - 1 + k) + intercept AS predicted_revenue
FROM fit, (SELECT unnest([1, 2, 3]) AS k) ORDER BY 1"""

TRAINING_PERIOD_SQL = f"""{_HISTORY}
SELECT MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS n_months,
       CAST(3 AS INTEGER) AS horizon_months FROM hi"""

ACTUAL_VS_FORECAST_SQL = f"""{_HISTORY}
SELECT month, 'actual' AS series, revenue FROM hi
UNION ALL
SELECT CAST(last_month + k * INTERVAL 1 MONTH AS DATE), 'forecast', slope * (n_months - 1 + k) + intercept
FROM fit, (SELECT unnest([1, 2, 3]) AS k)
ORDER BY 1, 2"""

FORECAST_GROWTH_SQL = f"""{_HISTORY},
l AS (SELECT month AS last_month, revenue AS last_actual FROM hi ORDER BY month DESC LIMIT 1),
n AS (SELECT CAST(last_month + INTERVAL 1 MONTH AS DATE) AS next_month,
             slope * n_months + intercept AS next_predicted FROM fit)
SELECT last_month, last_actual, next_month, next_predicted,
       CASE WHEN last_actual = 0 THEN 0.0 ELSE (next_predicted - last_actual) / last_actual * 100 END
         AS growth_percent,
       CASE WHEN (CASE WHEN last_actual = 0 THEN 0.0 ELSE (next_predicted - last_actual) / last_actual * 100 END)
            >= 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM l, n"""

FORECAST_BY_CATEGORY_SQL = f"""WITH {STAR_CTE},
h AS (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(SUM(net_sales) AS DOUBLE) AS revenue
      FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2),
hi AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY month) - 1 AS idx FROM h),
fit AS (SELECT category, regr_slope(revenue, idx) AS slope, regr_intercept(revenue, idx) AS intercept,
               COUNT(*) AS n, MAX(month) AS last_month FROM hi GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT category, CAST(last_month + k * INTERVAL 1 MONTH AS DATE) AS month,
       slope * (n - 1 + k) + intercept AS predicted_revenue
FROM fit, (SELECT unnest([1, 2, 3]) AS k)"""

FORECAST_BACKTEST_SQL = f"""{_HISTORY},
fits AS (SELECT c.idx AS c, regr_slope(t.revenue, t.idx) AS slope, regr_intercept(t.revenue, t.idx) AS intercept
         FROM hi c JOIN hi t ON t.idx < c.idx WHERE c.idx >= 2 GROUP BY 1)
SELECT c AS training_months, CAST(idx - c + 1 AS INTEGER) AS horizon, month, slope * idx + intercept AS predicted_revenue,
       revenue AS actual_revenue, (slope * idx + intercept - revenue) / NULLIF(revenue, 0) * 100 AS error_percent
FROM fits JOIN hi ON idx BETWEEN c AND c + 2"""
