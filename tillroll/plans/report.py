"""The overview of sales as a report to send out: every figure as display text, and two tables of recent order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.filters import NO_FILTERS, Filters
from tillroll.functions.display import currency, display_projection, integer_text, month_label, prefix, title_label, upper_columns
from tillroll.plans import dashboard
from tillroll.plans.star import Star

MISSING = "—"
HEADINGS = {"ORDER_ID": "Order ID", "ORDER_DATE": "Date", "CUSTOMER_NAME": "Customer", "PRODUCT_NAME": "Product",
            "CATEGORY": "Category", "NET_SALES": "Net Sales", "STATUS": "Status", "PAYMENT_METHOD": "Payment"}


def _shown(value: Column) -> Column:
    return F.coalesce(value, F.lit(MISSING))


def overview(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    """One row for each figure: ``section``, ``label``, ``value``."""
    kpi = dashboard.kpi_overview(star, filters)
    headline = {
        "Total Revenue": currency(F.col("total_revenue")), "Total Orders": integer_text(F.col("total_orders")),
        "Total Customers": integer_text(F.col("total_customers")), "Total Products": integer_text(F.col("total_products")),
        "Avg Order Value": currency(F.col("average_order_value"))}
    cards = F.explode(F.array(*(F.struct(F.lit("kpi").alias("section"), F.lit(name).alias("label"), value.alias("value")) for name, value in headline.items())))

    def section(name: str, rows: DataFrame, label: Column, value: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("section"), _shown(label).alias("label"), value.alias("value"))

    months = dashboard.monthly_revenue(star, filters)
    series = F.explode(F.array(
        F.struct(F.lit("monthly revenue").alias("section"), currency(F.col("net_revenue")).alias("value")),
        F.struct(F.lit("monthly orders").alias("section"), integer_text(F.col("order_count")).alias("value"))))
    by_month = months.select(_shown(month_label(F.col("month"))).alias("label"), series.alias("s")).select("s.section", "label", "s.value")
    return reduce(DataFrame.unionByName, [
        kpi.select(cards.alias("c")).select("c.*"), by_month,
        section("category revenue", dashboard.category_revenue(star, filters), F.col("category"), currency(F.col("net_revenue"))),
        section("order status", dashboard.status_distribution(star, filters), F.col("status"), integer_text(F.col("count")))])


def recent_orders(star: Star, filters: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    """The latest order lines, shortened to fit a narrow table."""
    rows = dashboard.order_detail(star, filters, limit=n)
    amount = F.when(F.col("net_sales") != 0, currency(F.col("net_sales")))
    return rows.select(
        F.col("order_id").alias("Order ID"), _shown(prefix(F.col("customer_name"), 18)).alias("Customer"), _shown(prefix(F.col("product_name"), 22)).alias("Product"),
        _shown(prefix(F.col("category"), 14)).alias("Category"), _shown(amount).alias("Amount"), _shown(title_label(F.col("status"))).alias("Status"))


def all_orders(star: Star, filters: Filters = NO_FILTERS, n: int = 50) -> DataFrame:
    """The latest order lines with all their columns."""
    return display_projection(upper_columns(dashboard.order_detail(star, filters, limit=n)), drop=("PRODUCT_PRICE", "STOCK"), rename=HEADINGS)
