"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.filters import Filters
from tillroll.plans import dashboard, marts
from tillroll.plans.star import Star
from tillroll.sources import landing
from tillroll.sources.tables import load_raw, read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark, sf001):
    return Star.from_raw(load_raw(spark, sf001))


def test_filters_reach_the_scans(star):
    text = plan(dashboard.monthly_revenue(star, Filters(start_date="2025-01-01", payment_methods=["PayPal"])))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in text
    assert "In(payment_method, [PayPal])" in text or "EqualTo(payment_method,PayPal)" in text


def test_only_used_columns_are_read(star):
    text = plan(dashboard.payment_revenue(star))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("email" not in s and "signup_date" not in s for s in scans)


def test_top_n_is_a_per_partition_top_k(star):
    text = plan(dashboard.top_customers(star))
    assert "TakeOrderedAndProject" in text and "Window (" not in text


def test_no_python_evaluation_in_dashboard_plans(star):
    for fn in (dashboard.kpi_overview, dashboard.top_products, dashboard.filter_options,
               dashboard.search_customers, dashboard.repeat_customer_rate):
        text = plan(fn(star))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_category_products_semi_join_on_distinct_ids(star):
    text = plan(dashboard.products_by_category(star, Filters(start_date="2024-01-01")))
    assert "LeftSemi" in text


def test_landing_uses_no_window(spark, sf001):
    text = plan(landing.load_dataset(read_table(spark, sf001, "landing_lines"), "orders").rows)
    assert "Window (" not in text


def test_fact_join_is_an_equi_join_on_order_id(spark, sf001):
    raw = load_raw(spark, sf001)
    text = plan(marts.fact_orders(raw.order_items, raw.orders))
    assert "Inner" in text and "order_id" in text and "CartesianProduct" not in text


def test_order_lines_are_not_shuffled_again_for_customers(star):
    """Customers join the orders, below the join with the many more lines."""
    text = dashboard.order_detail(star)._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Join Inner") < text.index("= dim_customer_id")


def test_lines_are_added_up_before_they_meet_the_catalog(star):
    for answer in (dashboard.top_products, dashboard.revenue_by_product, dashboard.average_selling_price, dashboard.search_products, dashboard.top_product_revenue, dashboard.discount_analysis):
        text = answer(star)._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"Join LeftOuter, \(product_id#\d+L = dim_product_id#\d+L\)\n[ :+|]*- Aggregate \[product_id", text), text


def test_a_limited_list_reads_only_the_orders_it_shows(star):
    newest = dashboard.order_detail(star, limit=9)
    assert len(re.findall(r"PushedFilters: \[[^\n]*In\(order_id, ", plan(newest))) == 2  # lines and orders
    everything = [(r.order_date, r.order_id) for r in dashboard.order_detail(star).select("order_date", "order_id").collect()]
    everything.sort(key=lambda line: (line[0] is None, str(line[0]), line[1]), reverse=True)  # undated orders come first
    assert [(r.order_date, r.order_id) for r in newest.collect()] == everything[:9]
    assert dashboard.order_detail(star, Filters(countries="Nowhere"), limit=9).count() == 0
