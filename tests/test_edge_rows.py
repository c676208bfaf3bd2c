"""Edge cases the shipped tables lack, on small literal tables built here.

All names, e-mails and amounts below are made up for the tests.
"""

from __future__ import annotations

import pytest

from conftest import D, day, ts, write_tables
from tillroll.filters import Filters
from tillroll.plans import dashboard, forecast, marts, quality, timeseries
from tillroll.plans.star import Star
from tillroll.sources.tables import load_raw

CUSTOMERS = [
    (1, "Ada", "Lane", "ada@example.com", None, "Rome", "Italy", day("2022-05-01")),
    (2, None, "Moss", "moss@example.com", "+1", "Oslo", "Norway", day("2023-03-15")),
    (3, "Kit", "Vale", "kit@example.com", None, "Lima", "Peru", None),
    (4, "Ned", "Rowe", "ned@example.com", None, "Kyiv", "Ukraine", day("2021-02-02")),  # no orders
]
PRODUCTS = [
    (10, "Lamp", "Home", "Brisa", D("49.99"), 5),
    (11, "Lamp", "Home", "Brisa", D("50.00"), 30),  # same name/category/brand as 10
    (12, "Axb Phone", "Electronics", "Okavo", D("149.99"), None),
    (13, "Desk", "Home", "Okavo", D("150.00"), 0),
    (14, "Ghost", "Toys", "Okavo", None, 7),  # never sold
]
ORDERS = [
    (100, 1, day("2024-01-10"), "Delivered", "PayPal"),
    (101, 1, day("2024-02-11"), "Shipped", "Credit Card"),
    (102, 2, day("2024-04-01"), "Pending", "PayPal"),
    (103, 3, day("2024-04-02"), "Delivered", "Debit Card"),
]
ITEMS = [
    (1000, 100, 10, 2, D("49.99"), D("0.00"), D("99.98")),
    (1001, 100, 11, 1, D("50.00"), D("10.00"), D("45.00")),
    (1002, 101, 12, 0, D("149.99"), D("0.00"), D("0.00")),
    (1003, 102, 13, 1, D("150.00"), D("5.00"), D("142.50")),
    (1004, 103, 99, 3, D("10.00"), D("0.00"), D("30.00")),     # product missing
    (1005, 999, 10, 1, D("49.99"), D("0.00"), D("49.99")),     # order missing
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), customers=CUSTOMERS, products=PRODUCTS,
                        shop_orders=ORDERS, order_items=ITEMS)


@pytest.fixture(scope="module")
def star(spark, shop):
    return Star.from_raw(load_raw(spark, shop))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_drops_lines_without_order(star):
    ids = sorted(r[0] for r in star.fact.select("order_item_id").collect())
    assert ids == [1000, 1001, 1002, 1003, 1004]


def test_price_segments_at_edges(spark, shop):
    seg = dict(rows(marts.dim_products(load_raw(spark, shop).products).select("product_id", "price_segment")))
    assert seg == {10: "Budget", 11: "Mid Range", 12: "Mid Range", 13: "Premium", 14: "Premium"}


def test_missing_product_forms_null_category(star):
    got = dict(rows(dashboard.category_revenue(star)))
    assert got[None] == pytest.approx(30.0)
    assert got["Home"] == pytest.approx(99.98 + 45.00 + 142.50)


def test_same_named_products_merge(star):
    top = rows(dashboard.top_products(star, n=10))
    lamp = [r for r in top if r[0] == "Lamp"]
    assert lamp == [("Lamp", "Home", "Brisa", 3, pytest.approx(144.98))]


def test_zero_quantity_gives_null_selling_price(star):
    asp = {r[0]: r[3] for r in rows(dashboard.average_selling_price(star))}
    assert asp["Axb Phone"] is None


def test_null_name_part_gives_null_customer_name(star):
    names = {r[0]: r[1] for r in rows(dashboard.top_customers(star, n=None))}
    assert names[2] is None and names[1] == "Ada Lane"


def test_unsold_products_counted_only_without_sales_filter(star):
    assert dict(rows(dashboard.products_by_category(star)))["Toys"] == 1
    filtered = dict(rows(dashboard.products_by_category(star, Filters(start_date="2024-01-01"))))
    assert "Toys" not in filtered and filtered["Home"] == 3


def test_products_by_category_country_filter(star):
    got = dict(rows(dashboard.products_by_category(star, Filters(countries=["Italy"]))))
    assert got == {"Home": 2, "Electronics": 1}


def test_new_customers_with_product_filter_keeps_buyers_only(star):
    got = rows(dashboard.new_customers(star, Filters(categories=["Electronics"])))
    assert got == [(day("2022-05-01"), 1)]


def test_empty_sales_give_null_revenue_and_zero_counts(star):
    got = rows(dashboard.kpi_overview(star, Filters(statuses=["Returned"])))
    assert got == [(None, 0, 0, 0, 0.0)]
    assert rows(dashboard.top_product_revenue(star, Filters(statuses=["Returned"]))) == [(0.0,)]
    assert rows(dashboard.top_country(star, Filters(statuses=["Returned"]))) == []


def test_month_gap_is_filled_with_zero(star):
    got = rows(timeseries.monthly_revenue_gapfilled(star))
    assert [r[0] for r in got] == [day("2024-01-01"), day("2024-02-01"), day("2024-03-01"), day("2024-04-01")]
    assert got[2][1:] == (0.0, 0)


def test_regex_and_literal_search(star):
    assert [r[0] for r in rows(dashboard.search_products(star, "a.b"))] == ["Axb Phone"]
    with pytest.raises(Exception):
        dashboard.search_products(star, "(").collect()
    assert rows(dashboard.search_customers(star, "zzz")) == []
    assert [r[0] for r in rows(dashboard.search_customers(star, " ADA@EXAMPLE.COM "))] == [1]


def test_leaderboard_bar_is_capped(star):
    board = rows(dashboard.customer_leaderboard(star))
    assert [r[0] for r in board] == [1, 2, 3, 4][: len(board)]
    assert all(r[4] == min(100, int(r[3] // 500)) for r in board)


def test_low_stock_counts(star):
    assert rows(dashboard.low_stock_count(star)) == [(3, 3)]
    assert rows(dashboard.stock_levels(star))[-1][4] is None


def test_trend_needs_two_months(spark):
    one = spark.createDataFrame([(day("2024-01-01"), 10.0)], "month date, revenue double")
    with pytest.raises(Exception, match="at least two"):
        forecast.fit_trend(one).collect()


def test_forecast_continues_a_line(spark):
    hist = spark.createDataFrame([(day(f"2024-{m:02d}-01"), 100.0 + 7.5 * (m - 1)) for m in range(1, 7)],
                                 "month date, revenue double")
    got = rows(forecast.forecast(forecast.fit_trend(hist)))
    assert [r[0] for r in got] == [day("2024-07-01"), day("2024-08-01"), day("2024-09-01")]
    assert [r[1] for r in got] == pytest.approx([145.0, 152.5, 160.0])


def test_constant_shift_changes_only_intercept(spark):
    base = [(day(f"2023-{m:02d}-01"), float(m * m)) for m in range(1, 10)]
    a = forecast.fit_trend(spark.createDataFrame(base, "month date, revenue double")).first()
    b = forecast.fit_trend(spark.createDataFrame([(d, r + 1000.0) for d, r in base],
                                                 "month date, revenue double")).first()
    assert b.slope == pytest.approx(a.slope) and b.intercept == pytest.approx(a.intercept + 1000.0)


def test_data_tests_find_planted_defects(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        customers=CUSTOMERS + [CUSTOMERS[0], (None, "X", "Y", None, None, None, None, None)],
        products=PRODUCTS,
        shop_orders=ORDERS + [(104, 77, day("2024-05-01"), "Delivered", "PayPal")],
        order_items=ITEMS + [(None, 100, 10, 1, D("1.00"), D("0.00"), D("1.00"))])
    report = {(r.test_name, r.table_name, r.column_name): (r.failing_rows, r.status)
              for r in quality.data_tests(load_raw(spark, folder)).collect()}
    assert len(report) == 14
    assert report[("unique", "customers", "customer_id")] == (1, "fail")
    assert report[("not_null", "customers", "customer_id")] == (1, "fail")
    assert report[("not_null", "customers", "email")] == (1, "fail")
    assert report[("not_null", "products", "price")] == (1, "fail")
    assert report[("relationships", "shop_orders", "customer_id")] == (1, "fail")
    assert report[("relationships", "order_items", "order_id")] == (1, "fail")
    assert report[("relationships", "order_items", "product_id")] == (1, "fail")
    assert report[("not_null", "order_items", "order_item_id")] == (1, "fail")
    assert report[("unique", "products", "product_id")] == (0, "pass")


def test_orphans_listed_per_missing_parent(spark, shop):
    got = sorted((r.order_item_id, r.missing) for r in quality.orphan_order_lines(load_raw(spark, shop)).collect())
    assert got == [(1004, "product"), (1005, "order")]


def test_materialised_star_rows_give_same_answers(spark, star, tmp_path):
    from tillroll.plans.star import read_star, write_star_rows
    from tillroll.sources.store import TableStore
    store = TableStore(spark, str(tmp_path))
    write_star_rows(store, star)
    stored = read_star(store, star)
    f = Filters(start_date="2024-02-01", countries=["Italy", "Norway", "Peru"])
    for fn in (dashboard.kpi_overview, dashboard.monthly_revenue, dashboard.top_customers,
               dashboard.category_revenue, dashboard.customers_by_country):
        assert sorted(map(tuple, fn(stored, f).collect()), key=str) == sorted(map(tuple, fn(star, f).collect()), key=str)


def test_forecast_files_round_trip(spark, tmp_path):
    hist = spark.createDataFrame([(day(f"2024-{m:02d}-01"), 10.0 * m) for m in range(1, 5)],
                                 "month date, revenue double")
    forecast.write_csv(hist, str(tmp_path / "h"), ["MONTH", "revenue"])
    back = forecast.read_csv(spark, str(tmp_path / "h"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, hist.collect()))
    assert open(next((tmp_path / "h").glob("part-*.csv"))).readline().strip() == "MONTH,revenue"


def test_orphan_lines_kept_on_request(spark, shop):
    raw = load_raw(spark, shop)
    rows_ = {r.order_item_id: r for r in marts.fact_rows(raw.order_items, raw.orders, keep_orphan_lines=True).collect()}
    assert set(rows_) == {1000, 1001, 1002, 1003, 1004, 1005}
    assert rows_[1005].order_date is None and rows_[1005].order_id == 999
