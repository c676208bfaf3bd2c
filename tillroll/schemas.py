"""Typed schemas of the raw shop tables, change feeds and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("stock", T.IntegerType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_percent", PERCENT),
    T.StructField("line_total", MONEY),
])

ORDER_ITEM_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    *ORDER_ITEMS.fields,
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    *CUSTOMERS.fields,
])

ORDER_STATUS_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FACT_ORDERS = T.StructType([
    ORDER_ITEMS["order_item_id"], ORDERS["order_id"], ORDERS["order_date"], ORDERS["customer_id"], ORDER_ITEMS["product_id"],
    ORDER_ITEMS["quantity"], ORDER_ITEMS["unit_price"], ORDER_ITEMS["discount_percent"], ORDER_ITEMS["line_total"],
    ORDERS["status"], ORDERS["payment_method"],
    T.StructField("gross_sales", T.DecimalType(21, 2)),
    T.StructField("net_sales", MONEY),
])

# Columns of the order-line fact, in table order.
FACT_COLUMNS = tuple(FACT_ORDERS.names)
