"""Data-quality jobs: declared data tests, accepted values, cross-table rules and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import TRADING_START, months_between_starts
from tillroll.functions.money import as_double
from tillroll.schemas import FACT_COLUMNS
from tillroll.sources.tables import RawTables

REPORT_COLUMNS = ("test_name", "table_name", "column_name", "failing_rows", "status")


def _report_row(df: DataFrame, test: str, table: str, column: str, failing: str = "failing_rows") -> DataFrame:
    return df.select(F.lit(test).alias("test_name"), F.lit(table).alias("table_name"),
                     F.lit(column).alias("column_name"), F.col(failing).cast("bigint").alias("failing_rows"))


def _with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("fail"))


def unique_test(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values occurring more than once (one shuffle on the key, combined map-side)."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .agg(F.count_if(F.col("count") > 1).alias("failing_rows")))
    return dup


def not_null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL counts of several columns in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def relationship_test(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key is absent from the parent key column."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = (child.select(fk).where(F.col(fk).isNotNull())
               .join(keys, F.col(fk) == F.col("_pk"), "left_anti"))
    return orphans.agg(F.count(F.lit(1)).alias("failing_rows"))


# Declared tests: unique keys, required columns, and foreign keys (child -> parent).
UNIQUE_KEYS = (("customers", "customer_id"), ("products", "product_id"), ("orders", "order_id"),
               ("order_items", "order_item_id"))
NOT_NULL = {"customers": ["customer_id", "email"], "products": ["product_id", "price"],
            "orders": ["order_id", "customer_id"], "order_items": ["order_item_id"]}
RELATIONSHIPS = (("orders", "customer_id", "customers", "customer_id"),
                 ("order_items", "order_id", "orders", "order_id"),
                 ("order_items", "product_id", "products", "product_id"))
# Table names as reported: the orders extract is named shop_orders.
REPORTED_NAME = {"customers": "customers", "products": "products", "orders": "shop_orders",
                 "order_items": "order_items"}


def data_tests(raw: RawTables) -> DataFrame:
    """The fourteen declared data tests, one report row each."""
    tables = {"customers": raw.customers, "products": raw.products, "orders": raw.orders,
              "order_items": raw.order_items}
    parts = []
    for table, col in UNIQUE_KEYS:
        parts.append(_report_row(unique_test(tables[table], col), "unique", REPORTED_NAME[table], col))
    for table in ("customers", "products", "orders", "order_items"):
        cols = NOT_NULL[table]
        counts = not_null_counts(tables[table], cols)
        for col in cols:
            parts.append(_report_row(counts, "not_null", REPORTED_NAME[table], col, failing=col))
    for child, fk, parent, pk in RELATIONSHIPS:
        parts.append(_report_row(relationship_test(tables[child], fk, tables[parent], pk),
                                 "relationships", REPORTED_NAME[child], fk))
    return _with_status(reduce(DataFrame.unionByName, parts))


class DataTestsFailed(RuntimeError):
    """Raised after the report is written when at least one data test fails."""

    def __init__(self, failing: list[str]):
        super().__init__("data tests failed: " + ", ".join(failing))
        self.failing = failing


def failing_tests(report: DataFrame) -> list[str]:
    return [f"{r.test_name}({r.table_name}.{r.column_name})={r.failing_rows}"
            for r in report.where(F.col("status") == "fail").collect()]


# --- accepted values and ranges ------------------------------------------------------------------

# Accepted order statuses and payment methods, in the shop's own spelling.
ORDER_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Apple Pay", "Google Pay")
QUANTITY_RANGE = (1, 4)
DISCOUNT_VALUES = (0, 5, 10, 15, 20)
MAX_LINES_PER_ORDER = 5


def domain_check(raw: RawTables) -> DataFrame:
    """Accepted-value and range rules; NULL values pass every rule."""
    orders = raw.orders.agg(
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES)).alias("status_values"),
        F.count_if(F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS))
        .alias("payment_values"))
    lo, hi = QUANTITY_RANGE
    items = raw.order_items.agg(
        F.count_if(F.col("quantity").isNotNull() & ~F.col("quantity").between(lo, hi)).alias("quantity_range"),
        F.count_if(F.col("discount_percent").isNotNull()
                   & ~F.col("discount_percent").isin(*[F.lit(v).cast("decimal(5,2)") for v in DISCOUNT_VALUES]))
        .alias("discount_values"))
    per_order = (raw.order_items.where(F.col("order_id").isNotNull()).groupBy("order_id").count()
                 .agg(F.count_if(F.col("count") > MAX_LINES_PER_ORDER).alias("lines_per_order")))
    rules = [
        (orders, "status_values", "shop_orders", "status"),
        (orders, "payment_values", "shop_orders", "payment_method"),
        (items, "quantity_range", "order_items", "quantity"),
        (items, "discount_values", "order_items", "discount_percent"),
        (per_order, "lines_per_order", "order_items", "order_id"),
    ]
    parts = [df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                       F.lit(col).alias("column_name"), F.col(rule).cast("bigint").alias("failing_rows"))
             for df, rule, table, col in rules]
    return _with_status(reduce(DataFrame.unionByName, parts))


def orders_after_signup(raw: RawTables) -> DataFrame:
    """Orders dated before their customer's sign-up or before the first trading day."""
    o = raw.orders.select("order_id", "customer_id", "order_date").where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    c = raw.customers.select(F.col("customer_id").alias("_cid"), "signup_date").where(
        F.col("signup_date").isNotNull())
    joined = o.join(c, o["customer_id"] == c["_cid"], "inner")
    return (joined.where(F.col("order_date") < F.greatest(F.col("signup_date"), F.lit(TRADING_START)))
            .select("order_id", "customer_id", "order_date", "signup_date"))


def orphan_order_lines(raw: RawTables) -> DataFrame:
    """Order lines whose order or product is missing; a line missing both appears twice."""
    items = raw.order_items
    order_keys = raw.orders.select(F.col("order_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    product_keys = raw.products.select(F.col("product_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    no_order = (items.where(F.col("order_id").isNotNull())
                .join(order_keys, F.col("order_id") == F.col("_k"), "left_anti")
                .withColumn("missing", F.lit("order")))
    no_product = (items.where(F.col("product_id").isNotNull())
                  .join(product_keys, F.col("product_id") == F.col("_k"), "left_anti")
                  .withColumn("missing", F.lit("product")))
    return no_order.unionByName(no_product)


def unit_price_check(raw: RawTables) -> DataFrame:
    """Per product: lines, lines priced differently from the catalog, and the largest difference.

    Lines are first reduced to (product_id, unit_price) counts, so a product on
    a large share of all lines is combined map-side before the join.
    """
    prices = (raw.order_items.where(F.col("product_id").isNotNull())
              .groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n")))
    catalog = raw.products.select(F.col("product_id").alias("_pid"), "price").where(F.col("_pid").isNotNull())
    joined = prices.join(catalog, prices["product_id"] == catalog["_pid"], "inner")
    differs = F.col("unit_price").isNotNull() & F.col("price").isNotNull() & (F.col("unit_price") != F.col("price"))
    return (joined.groupBy("product_id")
            .agg(F.sum("_n").alias("lines"),
                 F.sum(F.when(differs, F.col("_n")).otherwise(0)).cast("bigint").alias("differing_lines"),
                 F.max(F.when(differs, F.abs(F.col("unit_price") - F.col("price")))).cast("decimal(11,2)")
                 .alias("max_abs_difference")))


def fact_reconcile(fact: DataFrame, order_items: DataFrame) -> DataFrame:
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.countDistinct("order_item_id").alias("fact_distinct_items"),
                 F.sum("net_sales").alias("_fact_net"))
    r = order_items.agg(F.count(F.lit(1)).alias("raw_rows"), F.sum("line_total").alias("_raw_total"))
    both = f.crossJoin(r)
    passed = ((F.col("fact_rows") > 0) & (F.col("fact_distinct_items") == F.col("raw_rows"))
              & (F.col("fact_rows") == F.col("fact_distinct_items"))
              & F.coalesce(F.round("_fact_net", 2) == F.round("_raw_total", 2), F.lit(False)))
    return both.select("fact_rows", "fact_distinct_items", as_double(F.col("_fact_net")).alias("fact_net_total"),
                       "raw_rows", as_double(F.col("_raw_total")).alias("raw_line_total"),
                       passed.alias("passed"))


def fact_column_check(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row per expected fact column: is it among the stored ones (names compared ignoring case)?"""
    present = {c.lower() for c in columns}
    return spark.createDataFrame([(c, c.lower() in present) for c in FACT_COLUMNS],
                                 "column_name string, present boolean")


def net_sales_rule_gap(fact: DataFrame) -> DataFrame:
    """Fact lines whose stored net sales differ from quantity × price × (1 − discount/100) in cents."""
    discounted = F.round(F.col("quantity") * F.col("unit_price") * (F.lit(100) - F.col("discount_percent"))
                         / F.lit(100), 2)
    rows = fact.select("order_item_id", "order_id", "order_date", "net_sales", discounted.alias("_disc"))
    return (rows.where(F.col("net_sales").isNotNull() & F.col("_disc").isNotNull()
                       & (F.col("net_sales") != F.col("_disc")))
            .select("order_item_id", "order_id", "order_date", as_double(F.col("net_sales")).alias("net_sales"),
                    as_double(F.col("_disc")).alias("net_discounted"),
                    as_double(F.col("net_sales") - F.col("_disc")).alias("difference")))


# Line totals follow quantity × price × trend × season × (1 − discount/100): the
# trend rises linearly from 0.85 in the first trading month by 0.3 over the
# trading history, and the season weights January, October, November and
# December. Weights are held as integer percents for exact arithmetic.
TREND_START_PERCENT = 85
TREND_RISE_PERCENT = 30
SEASON_PERCENT = {1: 75, 10: 110, 11: 140, 12: 160}


def line_total_recompute(raw: RawTables, tolerance: str = "0.01") -> DataFrame:
    """Order lines whose stored total differs by more than a cent from the value-rule total.

    Expected = q × p × (85·T + 30·i) × season% × (100 − d) / (T × 10^6), where i
    is the order month's index since the first trading month and T the index of
    the latest order month (at least 1). The product is exact in DECIMAL and is
    divided once, then rounded half up to cents.
    """
    latest = raw.orders.agg(F.max("order_date").alias("_latest"))
    start = F.lit(TRADING_START)
    horizon = latest.select(F.greatest(months_between_starts(F.col("_latest"), start), F.lit(1))
                            .cast("bigint").alias("_t"))
    o = raw.orders.select(F.col("order_id").alias("_oid"), "order_date").where(F.col("order_date").isNotNull())
    items = raw.order_items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                                  & F.col("discount_percent").isNotNull() & F.col("line_total").isNotNull())
    joined = items.join(o, items["order_id"] == o["_oid"], "inner").crossJoin(F.broadcast(horizon))
    i = months_between_starts(F.col("order_date"), start)
    m = F.month("order_date")
    season = F.when(m == 1, SEASON_PERCENT[1])
    for month in (10, 11, 12):
        season = season.when(m == month, SEASON_PERCENT[month])
    season = season.otherwise(100)
    numerator = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
                 * (F.lit(TREND_START_PERCENT) * F.col("_t") + F.lit(TREND_RISE_PERCENT) * i).cast("decimal(12,0)")
                 * season.cast("decimal(3,0)")
                 * (F.lit(100) - F.col("discount_percent"))).cast("decimal(30,4)")
    expected = F.round(numerator / (F.col("_t") * F.lit(1000000)).cast("decimal(14,0)"), 2)
    rows = joined.select("order_item_id", "order_id", "order_date", "line_total", expected.alias("_exp"))
    return (rows.where(F.abs(F.col("line_total") - F.col("_exp")) > F.lit(tolerance).cast("decimal(4,2)"))
            .select("order_item_id", "order_id", "order_date",
                    as_double(F.col("line_total")).alias("line_total"),
                    as_double(F.col("_exp")).alias("expected_line_total"),
                    as_double(F.col("line_total") - F.col("_exp")).alias("difference")))
