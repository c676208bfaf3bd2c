"""Star-schema marts: customer and product dimensions, the order-line fact, the monthly summary."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.money import as_double
from tillroll.functions.segments import price_segment
from tillroll.plans import staging
from tillroll.schemas import FACT_COLUMNS


def dim_customers(customers: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Customers without phone, plus their age in days at ``as_of`` (default: today)."""
    ref: Column = F.current_date() if as_of is None else F.lit(_dt.date.fromisoformat(str(as_of)))
    stg = staging.stg_customers(customers)
    return stg.select(
        "customer_id", "first_name", "last_name", "email", "city", "country", "signup_date",
        F.datediff(ref, F.col("signup_date")).cast("int").alias("customer_age_days"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Products as stored, classified into a price segment."""
    stg = staging.stg_products(products)
    return stg.select(*staging.PRODUCT_COLUMNS, price_segment(F.col("price")).alias("price_segment"))


def fact_rows(lines: DataFrame, orders: DataFrame, *, keep_orphan_lines: bool = False, customers: DataFrame | None = None) -> DataFrame:
    """Order lines joined to their orders with gross and net sales per line.

    An inner equi-join on order_id: both sides are large, so Spark shuffles
    both on order_id (no hot key: an order has at most a few lines). NULL ids
    never match; repeated rows on either side repeat the pair. With
    ``keep_orphan_lines`` it is a left join instead: lines whose order is
    missing stay, with NULL order attributes. The columns of ``customers`` (its id is ``dim_customer_id``)
    are left-joined to the orders first, so the lines, which are many more, are not shuffled again for them.
    """
    o = staging.stg_orders(orders).where(F.col("order_id").isNotNull())
    if customers is not None:
        o = o.join(customers, F.col("customer_id") == F.col("dim_customer_id"), "left")
    li = staging.stg_order_items(lines)
    if keep_orphan_lines:
        joined = li.join(o.withColumnRenamed("order_id", "_oid"), F.col("order_id") == F.col("_oid"), "left")
    else:
        joined = li.where(F.col("order_id").isNotNull()).join(o, "order_id", "inner")
    return joined.select(
        "order_item_id", "order_id", "order_date", "customer_id", "product_id", "quantity",
        "unit_price", "discount_percent", "line_total", "status", "payment_method", *_amounts(),
        *(customers.columns if customers is not None else []),
    )


def _amounts() -> list[Column]:
    return [(F.col("quantity") * F.col("unit_price")).alias("gross_sales"), F.col("line_total").alias("net_sales")]


def with_amounts(rows: DataFrame) -> DataFrame:
    return rows.select("*", *_amounts())


def fact_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    return fact_rows(order_items, orders).select(*FACT_COLUMNS)


def sales_summary(fact: DataFrame) -> DataFrame:
    """Monthly rollup: distinct orders, items, gross and net revenue, average order value."""
    agg = (fact.groupBy(month_start("order_date").alias("sales_month"))
           .agg(F.countDistinct("order_id").alias("total_orders"),
                F.sum("quantity").cast("bigint").alias("items_sold"),
                F.sum("gross_sales").alias("_gross"),
                F.sum("net_sales").alias("_net")))
    return agg.select(
        "sales_month", "total_orders", "items_sold",
        as_double(F.col("_gross")).alias("gross_revenue"),
        as_double(F.col("_net")).alias("net_revenue"),
        as_double(_unrounded_ratio(F.col("_net"), F.col("total_orders"))).alias("average_order_value"),
    )


def _unrounded_ratio(num: Column, den: Column) -> Column:
    d = den.cast("decimal(20,0)")
    return F.when(d != 0, num / d)




# --- materialisation ---------------------------------------------------------------------------

FACT_PARTITION = "order_month"


def write_fact(store, fact: DataFrame, *, name: str = "fact_orders", meta: dict | None = None) -> int:
    """Publish a fact version partitioned by order month (date filters prune whole folders)."""
    return store.publish(name, fact.select(*FACT_COLUMNS).withColumn(FACT_PARTITION, month_start("order_date")),
                         partition_by=[FACT_PARTITION], meta=meta)


def build_fact(store, order_items: DataFrame, orders: DataFrame, *, meta: dict | None = None) -> int:
    """Publish the fact of these lines and orders; amounts that follow from other columns are added after the rows have moved."""
    rows = fact_orders(order_items, orders).drop("gross_sales", "net_sales").withColumn(FACT_PARTITION, month_start("order_date"))
    return store.publish("fact_orders", with_amounts(rows.hint("rebalance", FACT_PARTITION)).select(*FACT_COLUMNS, FACT_PARTITION),
                         partition_by=[FACT_PARTITION], meta=meta, arranged=True)


def read_fact(store, name: str = "fact_orders") -> DataFrame:
    return store.read(name).select(*FACT_COLUMNS)
