"""Bring the raw tables up to date from their change feeds, and rebuild the marts from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators.changes import latest_item_images
from tillroll.operators.touched import part_rows
from tillroll.plans import elt
from tillroll.plans.staging import CUSTOMER_COLUMNS, ORDER_COLUMNS, ORDER_ITEM_COLUMNS
from tillroll.plans.star import Star, star_rows
from tillroll.sources.store import TableStore
from tillroll.sources.tables import RawTables
from tillroll.streaming.common import audit


def current_lines(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Lines whose key is in the feed are replaced by the image of its last change, or removed if that is a deletion."""
    near, others = part_rows(lines, changes, "order_item_id")
    kept = near.join(changes.select("order_item_id").distinct(), "order_item_id", "left_anti").unionByName(others)
    return kept.select(*ORDER_ITEM_COLUMNS).unionByName(latest_item_images(changes).select(*ORDER_ITEM_COLUMNS))


def current_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders take the status of their last change, even if that is NULL."""
    last = changes.groupBy("order_id").agg(F.max(F.struct("change_id", "status")).alias("_last"))
    status = F.when(F.col("_last").isNotNull(), F.col("_last.status")).otherwise(F.col("status"))
    return orders.join(last, "order_id", "left").withColumn("status", status).select(*ORDER_COLUMNS)


def current_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """As for lines; the changes of a customer follow each other by time, then by number."""
    last = changes.groupBy("customer_id").agg(F.max(F.struct("updated_at", "update_id", "op", *CUSTOMER_COLUMNS[1:])).alias("last"))
    kept = customers.join(last.select("customer_id"), "customer_id", "left_anti")
    images = last.where("last.op <> 'D'").select("customer_id", *(f"last.{c}" for c in CUSTOMER_COLUMNS[1:]))
    return kept.select(*CUSTOMER_COLUMNS).unionByName(images)


def refresh(store: TableStore, raw: RawTables, line_changes: DataFrame, order_changes: DataFrame, customer_changes: DataFrame) -> RawTables:
    """Write the raw tables of now and return them read back. Each feed gets an audit row, once for each state it was in."""
    feeds = {
        "order_items": (current_lines(raw.order_items, line_changes), line_changes, "order_item_changes", "order_item_id", "change_seq"),
        "orders": (current_orders(raw.orders, order_changes), order_changes, "order_status_changes", "order_id", "change_id"),
        "customers": (current_customers(raw.customers, customer_changes), customer_changes, "customer_updates", "customer_id", "update_id"),
    }
    for table, (rows, changes, source, key, number) in feeds.items():
        store.publish(table, rows)
        read, applied, last = changes.agg(F.count("*"), F.countDistinct(key), F.max(number)).first()
        audit(store, source=source, target=table, batch_id=last or 0, rows_read=read, rows_applied=applied, max_change_seq=last)
    store.publish("products", raw.products)
    return RawTables(**{name: store.read(name) for name in ("customers", "products", "orders", "order_items")})


def run(store: TableStore, raw: RawTables, line_changes: DataFrame, order_changes: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Refresh the raw tables and the marts; returns current sales by month, country and status."""
    now = refresh(store, raw, line_changes, order_changes, customer_changes)
    elt.write_marts(store, now)
    rows = star_rows(Star(store.read("fact_orders"), store.read("dim_products"), store.read("dim_customers")))
    return rows.groupBy(month_start("order_date").alias("sales_month"), "country", "status").agg(
        F.countDistinct("order_id").alias("order_count"), F.sum("quantity").alias("items_sold"), F.sum("net_sales").cast("double").alias("net_revenue"))
