"""Jobs with filters and other arguments, on the made-up shop below, and small rules that are easy to miss."""

from __future__ import annotations

import inspect

import pytest

from conftest import D, day, write_tables
from tillroll import jobs
from tillroll.__main__ import ARGUMENTS
from tillroll.filters import Filters
from tillroll.plans import dashboard, forecast
from tillroll.plans.star import Star
from tillroll.sources.csv_files import read_landing_files
from tillroll.sources.tables import load_raw

SHOP = dict(
    customers=[(1, "Ada", "Lane", "ada@example.com", None, "Rome", "Italy", day("2022-05-01")),
               (2, "\tBo ", "Moss\n", " BO@example.com\t", None, "Oslo", "Norway", day("2023-03-15")),
               (3, "Cy", "Voss", None, None, None, None, None)],
    products=[(10, "Lamp", "Home", "Brisa", D("49.99"), 5), (11, "Mug", "Toys", "Okavo", D("5.00"), 30), (12, "Odd", None, None, None, None)],
    shop_orders=[(100, 1, day("2024-01-10"), "Delivered", "PayPal"), (101, 2, day("2024-02-11"), "Shipped", "Credit Card"),
                 (102, 3, None, None, None), (103, 1, day("2024-03-01"), "Delivered", "PayPal")],
    order_items=[(1000, 100, 10, 1, D("1.00"), D("0.00"), D("1.00")), (1001, 101, 11, 1, D("2.00"), D("0.00"), D("2.00")),
                 (1002, 102, 12, 1, D("4.00"), D("0.00"), D("4.00")), (1003, 103, 11, 1, D("8.00"), D("0.00"), D("8.00"))],
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP)


@pytest.mark.parametrize(("filters", "revenue"), [
    ({}, 15.0),
    ({"start_date": "2024-02-11"}, 10.0),
    ({"end_date": "2024-02-11"}, 3.0),
    ({"start_date": "2024-01-10", "end_date": "2024-01-10"}, 1.0),
    ({"countries": ["Italy"]}, 9.0),
    ({"categories": ["Toys", "Home"]}, 11.0),
    ({"brands": "Brisa"}, 1.0),
    ({"payment_methods": ["Credit Card"]}, 2.0),
    ({"statuses": ["Delivered"], "brands": ["Okavo"]}, 8.0),
    ({"statuses": ["Unknown"]}, None),
])
def test_each_filter_reaches_the_job(spark, shop, filters, revenue):
    assert jobs.kpi_overview(spark, shop, filters=Filters(**filters)).first().total_revenue == revenue


def test_other_arguments(spark, shop):
    assert [r.product_name for r in jobs.top_products(spark, shop, n=1).collect()] == ["Mug"]
    assert jobs.order_detail(spark, shop, limit=2).count() == 2
    assert {r.customer_id: r.customer_age_days for r in jobs.build_dim_customers(spark, shop, as_of="2022-05-03").collect()} == {1: 2, 2: -316, 3: None}
    known = {name for job in jobs.JOBS.values() for name in inspect.signature(job).parameters}
    assert set(ARGUMENTS) <= known


def test_white_space_around_names_goes(spark, shop):
    row = jobs.dedup_customers(spark, shop).where("customer_id = 2").first()
    assert (row.first_name, row.last_name, row.email) == ("Bo", "Moss", "bo@example.com")


def test_average_without_revenue_is_null(spark, tmp_path):
    nothing_sold = dict(SHOP, order_items=[(1000, 100, 10, 1, None, None, None)])
    assert jobs.kpi_overview(spark, write_tables(tmp_path, **nothing_sold)).first().average_order_value is None
    assert jobs.kpi_overview(spark, write_tables(tmp_path / "none")).first().average_order_value == 0


def test_leaderboard_bars(spark, tmp_path):
    money = [(1000 + i, 100, 10, 1, D("1.00"), None, D("99999999.99")) for i in range(3)]
    folder = write_tables(tmp_path, **dict(SHOP, order_items=[*money, (1, 101, 10, 1, None, None, None), (2, 102, 10, 1, None, None, D("1250.00"))]))
    star = Star.from_raw(load_raw(spark, folder))
    huge = star.fact.withColumn("net_sales", (star.fact.net_sales.cast("decimal(30,2)") * 100_000).cast("decimal(30,2)"))
    bars = {r.customer_id: r.bar_percent for r in dashboard.customer_leaderboard(star).collect()}
    assert bars == {1: 100, 2: None, 3: 2}
    assert dashboard.customer_leaderboard(Star(huge, star.products, star.customers)).where("customer_id = 1").first().bar_percent == 100


def test_missing_fact_column_is_reported(spark, shop):
    store = jobs.job_store(spark, shop, jobs.MARTS)
    store.publish("fact_orders", spark.createDataFrame([(1, 2)], "order_item_id long, ORDER_ID long"))
    present = {r.column_name: r.present for r in jobs.fact_column_check(spark, shop).collect()}
    assert len(present) == 13 and [c for c, p in present.items() if p] == ["order_item_id", "order_id"]


# Monthly revenue of a shop from 2023-01 on, whose trend is known.
REVENUE = [
    309029.66, 557146.05, 570199.25, 567642.04, 665433.86, 555169.75, 604412.16, 557576.21, 601594.58, 633136.38, 975801.28, 1391854.33,
    308737.37, 648162.25, 605302.08, 608493.71, 637795.54, 670429.68, 545218.81, 596853.23, 626622.53, 768806.96, 1254825.98, 1821790.10,
    342083.88, 623550.39, 726097.66, 635825.44, 628774.88, 572560.05, 627289.79, 731404.22, 680615.20, 847748.16, 1113439.15, 1782833.78,
    408216.85, 621660.78, 723851.59, 594491.01, 620504.54, 711153.25, 667778.58,
]


def test_known_forecast(spark):
    months = [day(f"{2023 + i // 12}-{i % 12 + 1:02d}-01") for i in range(len(REVENUE))]
    fit = forecast.fit_trend(spark.createDataFrame(list(zip(months, REVENUE)), "month date, revenue double"))
    assert fit.first().slope == pytest.approx(4985.122364844448)
    predicted = [(str(r.month), r.predicted_revenue) for r in forecast.forecast(fit).orderBy("month").collect()]
    assert [m for m, _ in predicted] == ["2026-08-01", "2026-09-01", "2026-10-01"]
    assert [p for _, p in predicted] == pytest.approx([824600.9010963453, 829586.0234611897, 834571.1458260342])


def test_large_files_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "big.csv").write_text("".join(f"line {i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = read_landing_files(spark, str(tmp_path), "orders").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(lines) == 5000 and all(r.line == f"line {r.line_number}" for r in lines)
