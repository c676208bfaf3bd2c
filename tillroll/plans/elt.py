"""The whole nightly batch: dimensions, fact, monthly summary, data tests, then the forecast.

Each mart is published as a new table version in dependency order and read
back from storage by the next step, so lineage is cut at every mart (a lost
executor re-reads a written table instead of recomputing the whole chain).
The forecast runs only when every data test passes; otherwise the run ends
after the test report, and the marts stay in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from tillroll.plans import forecast, marts, quality
from tillroll.sources.store import TableStore
from tillroll.sources.tables import RawTables


COUNTS = "table_name string, row_count bigint"


def write_marts(store: TableStore, raw: RawTables, as_of: _dt.date | None = None) -> list[tuple[str, int]]:
    """Write the dimensions, the fact and the monthly summary; returns the rows of each."""
    counts: list[tuple[str, int]] = []

    store.publish("dim_customers", marts.dim_customers(raw.customers, as_of))
    counts.append(("dim_customers", store.read("dim_customers").count()))
    store.publish("dim_products", marts.dim_products(raw.products))
    counts.append(("dim_products", store.read("dim_products").count()))
    marts.build_fact(store, raw.order_items, raw.orders)
    fact = marts.read_fact(store)
    counts.append(("fact_orders", fact.count()))
    store.publish("sales_summary", marts.sales_summary(fact))
    counts.append(("sales_summary", store.read("sales_summary").count()))
    return counts


def run_batch(store: TableStore, raw: RawTables, *, as_of: _dt.date | None = None,
              periods: int = forecast.FORECAST_PERIODS) -> DataFrame:
    """Run the batch and return (table_name, row_count) for every table written."""
    spark = store.spark
    counts = write_marts(store, raw, as_of)
    store.publish("data_tests", quality.data_tests(raw))
    report = store.read("data_tests")
    counts.append(("data_tests", report.count()))

    if quality.failing_tests(report):
        return spark.createDataFrame(counts, COUNTS)

    history = forecast.history_from_summary(store.read("sales_summary"))
    predicted = forecast.forecast(forecast.fit_trend(history), periods)
    store.publish("monthly_revenue", history)
    version = store.publish("revenue_forecast", predicted)
    history_out, predicted_out = store.read("monthly_revenue"), store.read("revenue_forecast")
    forecast.write_csv(history_out.orderBy("month"), f"{store.root}/forecasts/{version}/monthly_revenue", ["MONTH", "revenue"])
    forecast.write_csv(predicted_out.orderBy("month"), f"{store.root}/forecasts/{version}/revenue_forecast",
                       ["MONTH", "predicted_revenue"])
    counts.append(("monthly_revenue", history_out.count()))
    counts.append(("revenue_forecast", predicted_out.count()))
    return spark.createDataFrame(counts, COUNTS)
