"""Approximate distinct counts stay inside their stated relative error."""

from __future__ import annotations

import pytest

from duck import run_sql
from tillroll import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_total_orders_estimate_within_two_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    estimate = jobs.approx_total_orders(spark, folder).first()[0]
    _, exact = run_sql(folder, "SELECT COUNT(DISTINCT o.order_id) FROM order_items i "
                               "JOIN shop_orders o ON i.order_id = o.order_id")
    assert abs(estimate - exact[0][0]) <= 0.02 * exact[0][0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_customers_estimate_within_three_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r.month: r.customers_estimate for r in jobs.approx_monthly_customers(spark, folder).collect()}
    _, exact = run_sql(folder, "SELECT CAST(date_trunc('month', o.order_date) AS DATE), COUNT(DISTINCT o.customer_id) "
                               "FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1")
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.03 * n and (n > 0 or got[month] == 0)
