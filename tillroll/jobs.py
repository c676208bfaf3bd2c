"""Runnable jobs: each takes a SparkSession and the folder of raw Parquet tables.

These are the entry points a scheduler calls; further arguments, such as filters, are
optional. Jobs that write tables replace them in a fixed place for each source folder,
under the lake root (``tillroll.lake.dir`` or the cluster's ``spark.checkpoint.dir``), and
return the written table read back. Streaming jobs keep their checkpoint there as well, so
each run goes on where the last one stopped.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.filters import NO_FILTERS, Filters
from tillroll.operators import changes, merge, scd2
from tillroll.plans import (activity, baskets, clean, cube, dashboard, elt, forecast, incremental, late_orders, marts, persons, quality, report,
                            scores, seasonal, staging, survival, timeseries, unusual_days)
from tillroll.plans.star import Star, star_rows
from tillroll.session import configure, size_partitions, table_root
from tillroll.sources import csv_folder, landing
from tillroll.sources.store import TableStore
from tillroll.sources.tables import kept_in, load_raw, read_table, table_path
from tillroll.streaming import best_sellers, common, customer_history, daily_revenue, fact_build, fact_upsert, ingest, refresh
from tillroll.streaming import monthly_revenue as monthly_revenue_stream

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(fn):
    """Register a job; it applies the session settings it relies on before planning."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str, *args, **kwargs) -> DataFrame:
        size_partitions(configure(spark), source_dir)
        return fn(spark, source_dir, *args, **kwargs)

    JOBS[fn.__name__] = run
    return run


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_raw(load_raw(spark, source_dir))


def answer(plan):
    """The job that answers a dashboard question; filters and other arguments go to the plan."""
    @functools.wraps(plan)
    def run(spark: SparkSession, source_dir: str, *args, **kwargs) -> DataFrame:
        return plan(_star(spark, source_dir), *args, **kwargs)

    return job(run)


def job_store(spark: SparkSession, source_dir: str, name: str) -> TableStore:
    return TableStore(spark, table_root(spark, source_dir, name))


def _replaced(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    store.publish(name, df)
    return store.read(name)


# --- marts -------------------------------------------------------------------------------------

MARTS = "marts"


@job
def build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    store = job_store(spark, source_dir, MARTS)
    marts.build_fact(store, raw.order_items, raw.orders)
    return marts.read_fact(store)


@job
def build_dim_customers(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """The customer dimension, with ages in days at ``as_of`` (default: today)."""
    dim = marts.dim_customers(load_raw(spark, source_dir).customers, as_of)
    return _replaced(job_store(spark, source_dir, MARTS), "dim_customers", dim)


@job
def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = marts.dim_products(load_raw(spark, source_dir).products)
    return _replaced(job_store(spark, source_dir, MARTS), "dim_products", dim)


@job
def build_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    summary = marts.sales_summary(marts.fact_orders(raw.order_items, raw.orders))
    return _replaced(job_store(spark, source_dir, MARTS), "sales_summary", summary)


# --- dashboard ---------------------------------------------------------------------------------

order_detail = answer(dashboard.order_detail)
kpi_overview = answer(dashboard.kpi_overview)
monthly_revenue = answer(dashboard.monthly_revenue)
daily_sales = answer(dashboard.daily_sales)
category_revenue = answer(dashboard.category_revenue)
brand_revenue = answer(dashboard.brand_revenue)
payment_revenue = answer(dashboard.payment_revenue)
status_distribution = answer(dashboard.status_distribution)
top_products = answer(dashboard.top_products)
revenue_by_product = answer(dashboard.revenue_by_product)
average_selling_price = answer(dashboard.average_selling_price)
discount_analysis = answer(dashboard.discount_analysis)
top_customers = answer(dashboard.top_customers)
customers_by_country = answer(dashboard.customers_by_country)
customers_by_city = answer(dashboard.customers_by_city)
new_customers = answer(dashboard.new_customers)
repeat_customers = answer(dashboard.repeat_customers)
average_spend = answer(dashboard.average_spend)
products_by_category = answer(dashboard.products_by_category)
stock_levels = answer(dashboard.stock_levels)
filter_options = answer(dashboard.filter_options)
total_revenue = answer(dashboard.total_revenue)
total_orders = answer(dashboard.total_orders)
approx_total_orders = answer(dashboard.approx_total_orders)
approx_monthly_customers = answer(dashboard.approx_monthly_customers)
repeat_buyer_count = answer(dashboard.repeat_buyer_count)
top_country = answer(dashboard.top_country)
category_count = answer(dashboard.category_count)
top_product_revenue = answer(dashboard.top_product_revenue)
customer_leaderboard = answer(dashboard.customer_leaderboard)
search_products = answer(dashboard.search_products)
search_customers = answer(dashboard.search_customers)
low_stock_count = answer(dashboard.low_stock_count)
revenue_by_country = answer(dashboard.revenue_by_country)
repeat_customer_rate = answer(dashboard.repeat_customer_rate)
orders_by_payment = answer(dashboard.orders_by_payment)
revenue_by_price_segment = answer(dashboard.revenue_by_price_segment)
monthly_category_revenue = answer(dashboard.monthly_category_revenue)
cohort_monthly_revenue = answer(dashboard.cohort_monthly_revenue)


# --- calendar series -----------------------------------------------------------------------------

monthly_revenue_gapfilled = answer(timeseries.monthly_revenue_gapfilled)
daily_sales_gapfilled = answer(timeseries.daily_sales_gapfilled)
signups_gapfilled = answer(timeseries.signups_gapfilled)


@job
def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.dim_date(load_raw(spark, source_dir).orders)


@job
def dedup_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = staging.dedup_customers(load_raw(spark, source_dir).customers)
    return _replaced(job_store(spark, source_dir, MARTS), "stg_customers", clean)


@job
def build_clean_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean staging tables and set unusable rows aside; returns the rows of each outcome."""
    return clean.build(job_store(spark, source_dir, "clean"), load_raw(spark, source_dir))


# --- quality -------------------------------------------------------------------------------------

# Jobs that write a data-test report, and where it lies.
TESTED = {"run_data_tests": "quality", "run_batch_elt": "batch_elt"}


def failing_tests(spark: SparkSession, source_dir: str, name: str) -> list:
    """Data tests that failed in the last run of a job; none for jobs that run no tests."""
    if name not in TESTED:
        return []
    return quality.failing_tests(job_store(spark, source_dir, TESTED[name]).read("data_tests"))


@job
def run_data_tests(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Write the data-test report; with ``raise_on_failure`` a failing test raises afterwards."""
    report = _replaced(job_store(spark, source_dir, "quality"), "data_tests", quality.data_tests(load_raw(spark, source_dir)))
    if raise_on_failure:
        failing = quality.failing_tests(report)
        if failing:
            raise quality.DataTestsFailed(failing)
    return report


@job
def domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.domain_check(load_raw(spark, source_dir))


@job
def orders_after_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orders_after_signup(load_raw(spark, source_dir))


@job
def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = quality.orphan_order_lines(load_raw(spark, source_dir))
    return _replaced(job_store(spark, source_dir, "quality"), "orphan_order_lines", lines)


@job
def unit_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unit_price_check(load_raw(spark, source_dir))


@job
def line_total_recompute(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.line_total_recompute(load_raw(spark, source_dir))


@job
def fact_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    return quality.fact_reconcile(marts.fact_orders(raw.order_items, raw.orders), raw.order_items)


@job
def fact_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the columns of the stored fact, which is built first if there is none."""
    store = job_store(spark, source_dir, MARTS)
    if not store.exists("fact_orders"):
        build_fact_orders(spark, source_dir)
    return quality.fact_column_check(spark, store.schema("fact_orders").names)


@job
def net_sales_rule_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    return quality.net_sales_rule_gap(marts.fact_orders(raw.order_items, raw.orders))


@job
def summary_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = build_sales_summary(spark, source_dir)
    return summary.select("sales_month", "net_revenue").orderBy(F.col("sales_month").asc_nulls_last())


# --- forecast ------------------------------------------------------------------------------------

def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    summary = marts.sales_summary(marts.fact_orders(raw.order_items, raw.orders))
    return forecast.history_from_summary(summary)


@job
def forecast_monthly_revenue(spark: SparkSession, source_dir: str, periods: int = forecast.FORECAST_PERIODS,
                             out_dir: str | None = None) -> DataFrame:
    """Fit the trend, write history and forecast CSVs, return the forecast."""
    store = job_store(spark, source_dir, "forecasts")
    history = _replaced(store, "monthly_revenue", _history(spark, source_dir))
    predicted = forecast.forecast(forecast.fit_trend(history), periods)
    out = out_dir or f"{table_root(spark, source_dir, 'forecasts')}/{uuid.uuid4().hex}"
    forecast.write_csv(history.orderBy("month"), f"{out}/monthly_revenue", ["MONTH", "revenue"])
    forecast.write_csv(predicted.orderBy("month"), f"{out}/revenue_forecast", ["MONTH", "predicted_revenue"])
    return predicted


@job
def fit_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.fit_trend(_history(spark, source_dir)).select("slope", "intercept", "n_months", "last_index")


@job
def forecast_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    history = _history(spark, source_dir)
    return forecast.growth(history, forecast.forecast(forecast.fit_trend(history)))


@job
def training_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.training_period(_history(spark, source_dir))


@job
def actual_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    history = _history(spark, source_dir)
    return forecast.actual_vs_forecast(history, forecast.forecast(forecast.fit_trend(history)))


@job
def forecast_backtest(spark: SparkSession, source_dir: str, periods: int = forecast.FORECAST_PERIODS) -> DataFrame:
    """How far off the forecast would have been at every earlier month."""
    return forecast.backtest(_history(spark, source_dir), periods)


@job
def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(load_raw(spark, source_dir).order_items)


@job
def forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    history = forecast.category_history(star_rows(_star(spark, source_dir)))
    fit = forecast.fit_trend(history, group="category")
    return forecast.forecast(fit, group="category")


@job
def forecast_seasonal_revenue(spark: SparkSession, source_dir: str, periods: int = forecast.FORECAST_PERIODS) -> DataFrame:
    """Each category's revenue in the next months, with its yearly season and a range for the error."""
    return seasonal.forecast_seasonal(forecast.category_history(star_rows(_star(spark, source_dir))), periods)


# --- customers and orders over time ----------------------------------------------------------------

@job
def match_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer id, however often they registered."""
    return find_duplicate_customers(spark, source_dir, load_raw(spark, source_dir).customers)


def find_duplicate_customers(spark: SparkSession, source_dir: str, customers: DataFrame) -> DataFrame:
    return persons.match_duplicate_customers(customers, kept_in(table_root(spark, source_dir, "match_duplicate_customers")))


@job
def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily summaries of customers, and answer the last 7, 30 and 365 days of every day from them."""
    raw = load_raw(spark, source_dir)
    daily = activity.daily_customers(marts.fact_orders(raw.order_items, raw.orders))
    return activity.rolling_active_customers(_replaced(job_store(spark, source_dir, MARTS), "daily_customers", daily))


@job
def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replaced(job_store(spark, source_dir, MARTS), "sales_cube", cube.sales_cube(star_rows(_star(spark, source_dir))))


@job
def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score customers from 1 to 5 by their last order, their number of orders and their revenue."""
    raw = load_raw(spark, source_dir)
    totals = scores.customer_totals(marts.fact_orders(raw.order_items, raw.orders))
    return scores.rfm_scores(_replaced(job_store(spark, source_dir, MARTS), "customer_totals", totals))


@job
def overview_report(spark: SparkSession, source_dir: str, filters: Filters = NO_FILTERS, out_dir: str | None = None) -> DataFrame:
    """All figures of the sales overview as display text; writes its two tables of recent order lines as CSV files."""
    star = _star(spark, source_dir)
    out = out_dir or f"{table_root(spark, source_dir, 'reports')}/{uuid.uuid4().hex}"
    for name, table in (("recent_orders", report.recent_orders(star, filters)), ("all_orders", report.all_orders(star, filters))):
        forecast.write_csv(table, f"{out}/{name}", table.columns)
    return report.overview(star, filters)


@job
def late_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_orders.late_orders(read_table(spark, source_dir, "order_status_changes"))


@job
def unusual_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw(spark, source_dir)
    return unusual_days.unusual_sales_days(marts.fact_orders(raw.order_items, raw.orders))


@job
def reorder_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return survival.reorder_survival(load_raw(spark, source_dir).orders)


# --- change feeds --------------------------------------------------------------------------------

def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_item_changes")


@job
def capture_item_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.capture_item_changes(_changes(spark, source_dir))


def _initial_fact(spark: SparkSession, source_dir: str, label: str) -> TableStore:
    raw = load_raw(spark, source_dir)
    store = job_store(spark, source_dir, label)
    marts.build_fact(store, raw.order_items, raw.orders, meta={"source": "build_fact_orders"})
    return store


@job
def merge_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact, then upsert the latest inserted/updated lines of the change feed into it."""
    store = _initial_fact(spark, source_dir, "merge_fact_orders")
    refresh.refresh_tick(store, _changes(spark, source_dir), load_raw(spark, source_dir).orders)
    return marts.read_fact(store)


@job
def scheduled_refresh_fact(spark: SparkSession, source_dir: str, ticks: int = 2) -> DataFrame:
    """Run the scheduled upsert as a catch-up: ``ticks`` consecutive ticks against the current inputs."""
    store = _initial_fact(spark, source_dir, "scheduled_refresh_fact")
    raw = load_raw(spark, source_dir)
    for _ in range(ticks):
        refresh.refresh_tick(store, _changes(spark, source_dir), raw.orders)
    return marts.read_fact(store)


@job
def incremental_append_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _initial_fact(spark, source_dir, "incremental_append_fact")
    inserted = _changes(spark, source_dir).where(F.col("op") == "I").dropDuplicates(["change_seq"])
    merge.append_after_latest(store, inserted, load_raw(spark, source_dir).orders,
                              meta={"source": "order_item_changes"})
    return marts.read_fact(store)


@job
def snapshot_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    history = scd2.version_history(read_table(spark, source_dir, "customer_updates"))
    return _replaced(job_store(spark, source_dir, MARTS), "customer_history", history)


@job
def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.status_transitions(read_table(spark, source_dir, "order_status_changes"))


@job
def fact_with_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the place where their customer lived at the time."""
    raw = load_raw(spark, source_dir)
    history = scd2.version_history(read_table(spark, source_dir, "customer_updates"))
    return scd2.fact_with_history(marts.fact_orders(raw.order_items, raw.orders), history)


# --- landing loads -------------------------------------------------------------------------------

def _load(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    store = job_store(spark, source_dir, "raw")
    landing.publish_load(store, read_table(spark, source_dir, "landing_lines"), dataset)
    return store.read(f"raw_{dataset}")


@job
def load_raw_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, "products")


@job
def load_raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, "customers")


@job
def load_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, "orders")


@job
def load_raw_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, "order_items")


@job
def load_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.load_validation(read_table(spark, source_dir, "landing_lines"))


@job
def load_csv_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the four raw tables from a folder of CSV files, and profile their columns."""
    return csv_folder.load_csv_folder(job_store(spark, source_dir, "raw"), source_dir)


# --- streams -------------------------------------------------------------------------------------

def _checkpoint(store: TableStore, name: str) -> str:
    return f"{store.root}/checkpoints/{name}"


def _run_to_end(query) -> None:
    query.awaitTermination()


@job
def stream_upsert_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start from the built fact, then apply the order-line change feed as a stream until it is consumed."""
    raw = load_raw(spark, source_dir)
    store = job_store(spark, source_dir, "stream_upsert_fact")
    fact_upsert.initialise(store, raw.order_items, raw.orders)
    _run_to_end(fact_upsert.start(store, table_path(source_dir, "order_item_changes"), lambda: raw.orders,
                                  _checkpoint(store, "fact_upsert")))
    fact_upsert.settle_late_orders(store, raw.orders)
    return marts.read_fact(store)


@job
def stream_build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join order lines and orders that both arrive as streams, in any order, into the fact."""
    root = table_root(spark, source_dir, "stream_build_fact_orders")
    _run_to_end(fact_build.start(spark, table_path(source_dir, "order_items"), table_path(source_dir, "orders"), f"{root}/fact_orders", f"{root}/checkpoint"))
    fact_build.waiting_lines(spark, f"{root}/checkpoint").write.mode("overwrite").parquet(f"{root}/waiting_lines")
    return fact_build.read_fact(spark, f"{root}/fact_orders")


@job
def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    store = job_store(spark, source_dir, "stream_daily_revenue")
    _run_to_end(daily_revenue.start(store, table_path(source_dir, "order_item_changes"),
                                    _checkpoint(store, "daily_revenue")))
    if not store.exists(daily_revenue.DAILY.table):
        return spark.createDataFrame([], "change_day date, new_lines bigint, new_orders bigint, new_revenue double")
    return daily_revenue.DAILY.read(store)


@job
def stream_best_sellers(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of the units sold in a month, from the feed of new lines."""
    store = job_store(spark, source_dir, f"stream_best_sellers-{share}")
    _run_to_end(best_sellers.start(store, table_path(source_dir, "order_item_changes"), _checkpoint(store, "best_sellers"), share=share))
    return best_sellers.best_sellers(store, share)


@job
def stream_snapshot_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    store = job_store(spark, source_dir, "stream_snapshot_customers")
    _run_to_end(customer_history.start(store, table_path(source_dir, "customer_updates"),
                                       _checkpoint(store, "customer_history")))
    return customer_history.read_history(store)


@job
def stream_ingest_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    store = job_store(spark, source_dir, "stream_ingest_order_items")
    _run_to_end(ingest.start(store, table_path(source_dir, "landing_lines"), _checkpoint(store, "ingest")))
    ingest.load_new_lines(store)
    return ingest.read_raw(store)


@job
def load_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run both change-feed streams into one lake and return their audit rows."""
    raw = load_raw(spark, source_dir)
    store = job_store(spark, source_dir, "load_audit_log")
    fact_upsert.initialise(store, raw.order_items, raw.orders)
    _run_to_end(fact_upsert.start(store, table_path(source_dir, "order_item_changes"), lambda: raw.orders,
                                  _checkpoint(store, "fact_upsert")))
    _run_to_end(customer_history.start(store, table_path(source_dir, "customer_updates"),
                                       _checkpoint(store, "customer_history")))
    return store.read(common.AUDIT_TABLE)


@job
def run_batch_elt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nightly batch and return the rows of each table written. Without a forecast among them, a data test has failed."""
    return elt.run_batch(job_store(spark, source_dir, "batch_elt"), load_raw(spark, source_dir))


@job
def run_incremental_elt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the raw tables up to date from the change feeds and rebuild the marts; returns current sales by month, country and status."""
    feeds = (read_table(spark, source_dir, name) for name in ("order_item_changes", "order_status_changes", "customer_updates"))
    return incremental.run(job_store(spark, source_dir, "incremental_elt"), load_raw(spark, source_dir), *feeds)


@job
def stream_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming revenue of newly inserted lines per order month."""
    raw = load_raw(spark, source_dir)
    store = job_store(spark, source_dir, "stream_monthly_revenue")
    _run_to_end(monthly_revenue_stream.start(store, table_path(source_dir, "order_item_changes"), raw.orders,
                                             _checkpoint(store, "monthly_revenue")))
    monthly_revenue_stream.settle_late_orders(store, raw.orders)
    if not store.exists(monthly_revenue_stream.MONTHLY.table):
        return spark.createDataFrame([], "month date, new_revenue double, orders_estimate bigint, new_lines bigint")
    return monthly_revenue_stream.MONTHLY.read(store)
