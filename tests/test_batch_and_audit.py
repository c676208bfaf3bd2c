"""The nightly batch on clean and on defective input, and the audit rows of the streams.

Names, e-mails and amounts are made up for the tests.
"""

from __future__ import annotations

import os

from conftest import D, day, write_tables
from tillroll.plans import elt
from tillroll.sources.store import TableStore
from tillroll.sources.tables import load_raw, read_table

CLEAN = dict(
    customers=[(1, "Ada", "Lane", "ada@example.com", None, "Rome", "Italy", day("2022-05-01")),
               (2, "Bo", "Moss", "bo@example.com", None, "Oslo", "Norway", day("2023-03-15"))],
    products=[(10, "Lamp", "Home", "Brisa", D("49.99"), 5), (11, "Desk", "Home", "Okavo", D("150.00"), 30)],
    shop_orders=[(100, 1, day("2024-01-10"), "Delivered", "PayPal"),
                 (101, 2, day("2024-02-11"), "Shipped", "Credit Card"),
                 (102, 1, day("2024-03-05"), "Pending", "PayPal")],
    order_items=[(1000, 100, 10, 2, D("49.99"), D("0.00"), D("99.98")),
                 (1001, 101, 11, 1, D("150.00"), D("10.00"), D("135.00")),
                 (1002, 102, 10, 1, D("49.99"), D("0.00"), D("49.99"))],
)


def test_batch_on_clean_input_writes_everything(spark, tmp_path):
    folder = write_tables(tmp_path / "raw", **CLEAN)
    store = TableStore(spark, str(tmp_path / "lake"))
    counts = dict(map(tuple, elt.run_batch(store, load_raw(spark, folder)).collect()))
    assert counts == {"dim_customers": 2, "dim_products": 2, "fact_orders": 3, "sales_summary": 3,
                      "data_tests": 14, "monthly_revenue": 3, "revenue_forecast": 3}
    header = open(next((tmp_path / "lake" / "forecasts" / "1" / "revenue_forecast").glob("part-*.csv"))).readline()
    assert header.strip() == "MONTH,predicted_revenue"


def test_batch_stops_after_the_report_when_a_test_fails(spark, tmp_path):
    dirty = dict(CLEAN, order_items=CLEAN["order_items"] + [(1003, 999, 10, 1, D("1.00"), D("0.00"), D("1.00"))])
    folder = write_tables(tmp_path / "raw", **dirty)
    store = TableStore(spark, str(tmp_path / "lake"))
    counts = dict(map(tuple, elt.run_batch(store, load_raw(spark, folder)).collect()))
    assert counts == {"dim_customers": 2, "dim_products": 2, "fact_orders": 3, "sales_summary": 3, "data_tests": 14}
    assert not store.exists("revenue_forecast")
    assert not os.path.exists(tmp_path / "lake" / "forecasts")
