"""Every job with a reference SQL statement returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from duck import assert_same
from tillroll import jobs
from tillroll.operators import changes_sql
from tillroll.plans import dashboard_sql, forecast_sql, insight_sql, marts_sql, quality_sql, timeseries_sql

CASES = [
    (jobs.order_detail, dashboard_sql.ORDER_DETAIL_SQL),
    (jobs.kpi_overview, dashboard_sql.KPI_OVERVIEW_SQL),
    (jobs.monthly_revenue, dashboard_sql.MONTHLY_REVENUE_SQL),
    (jobs.daily_sales, dashboard_sql.DAILY_SALES_SQL),
    (jobs.category_revenue, dashboard_sql.CATEGORY_REVENUE_SQL),
    (jobs.brand_revenue, dashboard_sql.BRAND_REVENUE_SQL),
    (jobs.payment_revenue, dashboard_sql.PAYMENT_REVENUE_SQL),
    (jobs.status_distribution, dashboard_sql.STATUS_DISTRIBUTION_SQL),
    (jobs.top_products, dashboard_sql.TOP_PRODUCTS_SQL),
    (jobs.revenue_by_product, dashboard_sql.REVENUE_BY_PRODUCT_SQL),
    (jobs.average_selling_price, dashboard_sql.AVERAGE_SELLING_PRICE_SQL),
    (jobs.discount_analysis, dashboard_sql.DISCOUNT_ANALYSIS_SQL),
    (jobs.top_customers, dashboard_sql.TOP_CUSTOMERS_SQL),
    (jobs.customers_by_country, dashboard_sql.CUSTOMERS_BY_COUNTRY_SQL),
    (jobs.customers_by_city, dashboard_sql.CUSTOMERS_BY_CITY_SQL),
    (jobs.new_customers, dashboard_sql.NEW_CUSTOMERS_SQL),
    (jobs.repeat_customers, dashboard_sql.REPEAT_CUSTOMERS_SQL),
    (jobs.average_spend, dashboard_sql.AVERAGE_SPEND_SQL),
    (jobs.products_by_category, dashboard_sql.PRODUCTS_BY_CATEGORY_SQL),
    (jobs.stock_levels, dashboard_sql.STOCK_LEVELS_SQL),
    (jobs.filter_options, dashboard_sql.FILTER_OPTIONS_SQL),
    (jobs.total_revenue, dashboard_sql.TOTAL_REVENUE_SQL),
    (jobs.total_orders, dashboard_sql.TOTAL_ORDERS_SQL),
    (jobs.repeat_buyer_count, dashboard_sql.REPEAT_BUYER_COUNT_SQL),
    (jobs.top_country, dashboard_sql.TOP_COUNTRY_SQL),
    (jobs.category_count, dashboard_sql.CATEGORY_COUNT_SQL),
    (jobs.top_product_revenue, dashboard_sql.TOP_PRODUCT_REVENUE_SQL),
    (jobs.customer_leaderboard, dashboard_sql.CUSTOMER_LEADERBOARD_SQL),
    (jobs.search_products, dashboard_sql.SEARCH_PRODUCTS_SQL),
    (jobs.search_customers, dashboard_sql.SEARCH_CUSTOMERS_SQL),
    (jobs.low_stock_count, dashboard_sql.LOW_STOCK_COUNT_SQL),
    (jobs.revenue_by_country, dashboard_sql.REVENUE_BY_COUNTRY_SQL),
    (jobs.repeat_customer_rate, dashboard_sql.REPEAT_CUSTOMER_RATE_SQL),
    (jobs.orders_by_payment, dashboard_sql.ORDERS_BY_PAYMENT_SQL),
    (jobs.revenue_by_price_segment, dashboard_sql.REVENUE_BY_PRICE_SEGMENT_SQL),
    (jobs.monthly_category_revenue, dashboard_sql.MONTHLY_CATEGORY_REVENUE_SQL),
    (jobs.cohort_monthly_revenue, dashboard_sql.COHORT_MONTHLY_REVENUE_SQL),
    (jobs.build_fact_orders, marts_sql.FACT_ORDERS_SQL),
    (jobs.build_dim_customers, marts_sql.DIM_CUSTOMERS_SQL),
    (jobs.build_dim_products, marts_sql.DIM_PRODUCTS_SQL),
    (jobs.build_sales_summary, marts_sql.SALES_SUMMARY_SQL),
    (jobs.summary_monthly_revenue, marts_sql.SUMMARY_MONTHLY_REVENUE_SQL),
    (jobs.fact_reconcile, marts_sql.FACT_RECONCILE_SQL),
    (jobs.net_sales_rule_gap, marts_sql.NET_SALES_RULE_GAP_SQL),
    (jobs.fact_column_check, marts_sql.FACT_COLUMN_CHECK_SQL),
    (jobs.dedup_customers, marts_sql.DEDUP_CUSTOMERS_SQL),
    (jobs.run_data_tests, quality_sql.DATA_TESTS_SQL),
    (jobs.domain_check, quality_sql.DOMAIN_CHECK_SQL),
    (jobs.orders_after_signup, quality_sql.ORDERS_AFTER_SIGNUP_SQL),
    (jobs.orphan_order_lines, quality_sql.ORPHAN_ORDER_LINES_SQL),
    (jobs.unit_price_check, quality_sql.UNIT_PRICE_CHECK_SQL),
    (jobs.line_total_recompute, quality_sql.LINE_TOTAL_RECOMPUTE_SQL),
    (jobs.monthly_revenue_gapfilled, timeseries_sql.MONTHLY_REVENUE_GAPFILLED_SQL),
    (jobs.daily_sales_gapfilled, timeseries_sql.DAILY_SALES_GAPFILLED_SQL),
    (jobs.signups_gapfilled, timeseries_sql.SIGNUPS_GAPFILLED_SQL),
    (jobs.dim_date, timeseries_sql.DIM_DATE_SQL),
    (jobs.fit_revenue_trend, forecast_sql.FIT_REVENUE_TREND_SQL),
    (jobs.forecast_monthly_revenue, forecast_sql.FORECAST_MONTHLY_REVENUE_SQL),
    (jobs.training_period, forecast_sql.TRAINING_PERIOD_SQL),
    (jobs.actual_vs_forecast, forecast_sql.ACTUAL_VS_FORECAST_SQL),
    (jobs.forecast_growth, forecast_sql.FORECAST_GROWTH_SQL),
    (jobs.forecast_by_category, forecast_sql.FORECAST_BY_CATEGORY_SQL),
    (jobs.capture_item_changes, changes_sql.CAPTURE_ITEM_CHANGES_SQL),
    (jobs.merge_fact_orders, changes_sql.MERGE_FACT_ORDERS_SQL),
    (jobs.scheduled_refresh_fact, changes_sql.SCHEDULED_REFRESH_FACT_SQL),
    (jobs.incremental_append_fact, changes_sql.INCREMENTAL_APPEND_FACT_SQL),
    (jobs.snapshot_customers, changes_sql.SNAPSHOT_CUSTOMERS_SQL),
    (jobs.stream_upsert_fact, changes_sql.STREAM_UPSERT_FACT_SQL),
    (jobs.stream_daily_revenue, changes_sql.STREAM_DAILY_REVENUE_SQL),
    (jobs.stream_snapshot_customers, changes_sql.STREAM_SNAPSHOT_CUSTOMERS_SQL),
    (jobs.stream_build_fact_orders, marts_sql.FACT_ORDERS_SQL),
    (jobs.sales_cube, insight_sql.SALES_CUBE_SQL),
    (jobs.unusual_sales_days, insight_sql.UNUSUAL_SALES_DAYS_SQL),
    (jobs.reorder_survival, insight_sql.REORDER_SURVIVAL_SQL),
    (jobs.customer_rfm_scores, insight_sql.CUSTOMER_RFM_SCORES_SQL),
    (jobs.run_incremental_elt, insight_sql.INCREMENTAL_ELT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ODD_CASES = [c for c in CASES if c[0] not in (jobs.merge_fact_orders, jobs.scheduled_refresh_fact)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_on_odd_rows(spark, data_root, job, sql):
    """The small copy of the tables has NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_ambiguous_merge_source_fails(spark, data_root):
    """Repeated order ids with differing rows make the upsert source ambiguous: the job must fail."""
    with pytest.raises(Exception, match="ambiguous upsert source"):
        jobs.merge_fact_orders(spark, f"{data_root}/odd").collect()
