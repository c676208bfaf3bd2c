"""Scans of the raw shop tables stored as Parquet in one folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas

# File stem of each raw table inside a source folder. The orders extract is
# delivered as ``shop_orders``.
TABLE_FILES = {
    "customers": "customers",
    "products": "products",
    "orders": "shop_orders",
    "order_items": "order_items",
    "order_item_changes": "order_item_changes",
    "order_status_changes": "order_status_changes",
    "customer_updates": "customer_updates",
    "landing_lines": "landing_lines",
}

TABLE_SCHEMAS = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDERS,
    "order_items": schemas.ORDER_ITEMS,
    "order_item_changes": schemas.ORDER_ITEM_CHANGES,
    "order_status_changes": schemas.ORDER_STATUS_CHANGES,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "landing_lines": schemas.LANDING_LINES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{TABLE_FILES[name]}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table and conform it to its declared schema.

    The select/cast is a no-op for files written with the declared types; it
    only guards against a writer that widened a column. Filters and column
    pruning placed on the result still reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    schema = TABLE_SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def kept_in(folder: str):
    """A function that writes an intermediate table under ``folder`` and returns it read back.

    What follows starts from the files, so a lost executor never repeats the work behind them.
    """
    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return stored


@dataclass(frozen=True)
class RawTables:
    """The four raw shop tables (lazy scans)."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def load_raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(
        customers=read_table(spark, source_dir, "customers"),
        products=read_table(spark, source_dir, "products"),
        orders=read_table(spark, source_dir, "orders"),
        order_items=read_table(spark, source_dir, "order_items"),
    )
