"""Keyed upserts into the order-line fact, published as new table versions.

The fact is partitioned by order month. An upsert first finds the months it
touches (months of the target rows whose values change, and months of
the rows it inserts) and rewrites only those partitions; the other months are
carried over unchanged by the new version's file list. The months are a small
set (bounded by the calendar, not by the data), so they are collected to the
driver and turned into a partition filter on the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators.touched import may_match, part_stored
from tillroll.plans.marts import FACT_PARTITION, fact_rows
from tillroll.schemas import FACT_COLUMNS
from tillroll.sources.store import TableStore

UPDATED_ON_MATCH = ("quantity", "line_total", "net_sales")


def discounted_net(quantity: Column, price: Column, discount: Column) -> Column:
    """q × p − q × p × d / 100, rounded half up to cents (exact DECIMAL arithmetic)."""
    gross = quantity * price
    return F.round(gross - gross * discount / F.lit(100), 2).cast("decimal(10,2)")


def merge_source(latest_images: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact-shaped source rows of an upsert: latest line images joined to their orders.

    Identical joined rows collapse; a key whose joined rows still differ makes
    the plan fail when it runs (the upsert would be ambiguous).
    """
    o = orders.select("order_id", "order_date", "customer_id", "status", "payment_method")
    joined = latest_images.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                                  "discount_percent", "line_total").join(o, "order_id", "inner")
    rows = joined.select(
        "order_item_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price",
        "discount_percent", "line_total", "status", "payment_method",
        (F.col("quantity") * F.col("unit_price")).alias("gross_sales"),
        discounted_net(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")).alias("net_sales"))
    row = F.struct(*[F.col(c) for c in FACT_COLUMNS if c != "order_item_id"])
    per_key = rows.groupBy("order_item_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = per_key.select(
        "order_item_id",
        F.when(F.col("_lo") != F.col("_hi"),
               F.raise_error(F.concat(F.lit("ambiguous upsert source for order_item_id "),
                                      F.col("order_item_id").cast("string"))))
        .otherwise(F.col("_lo")).alias("_row"))
    return checked.select("order_item_id", *[F.col(f"_row.{c}").alias(c) for c in FACT_COLUMNS if c != "order_item_id"])


def merge_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Matched target rows take the source quantity, line total and net sales; unmatched source rows are added.

    Planned as target LEFT JOIN source (the source holds one row per key, so a
    key repeated in the target never multiplies, and AQE can split a skewed
    target key) plus the source rows whose key is absent from the target (an
    anti join against the target's distinct keys). A full outer join would give
    the same rows but cannot be split for skew. NULL keys never match.
    """
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in FACT_COLUMNS])
    t = target.select(*FACT_COLUMNS)
    joined = t.join(s, t["order_item_id"] == s["_s_order_item_id"], "left")
    matched = F.col("_s_order_item_id").isNotNull()
    updated = joined.select(*[
        (F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)) if c in UPDATED_ON_MATCH else F.col(c)).alias(c)
        for c in FACT_COLUMNS])
    target_keys = t.select(F.col("order_item_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    inserted = source.join(target_keys, source["order_item_id"] == target_keys["_k"], "left_anti")
    return updated.unionByName(inserted.select(*FACT_COLUMNS))


def effective_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """The source rows that an upsert into ``target`` inserts or that change a target row, with the order month they touch.

    A row that changes target rows of several months comes once for each. Rows whose values the target already holds are
    left out, so an upsert that is repeated touches nothing.
    """
    held = target.select(F.col("order_item_id").alias("_k"), F.col(FACT_PARTITION).alias("_month"), *[F.col(c).alias(f"_t_{c}") for c in UPDATED_ON_MATCH])
    joined = source.join(held, F.col("order_item_id") == F.col("_k"), "left")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in UPDATED_ON_MATCH))
    is_new = F.col("_k").isNull()
    month = F.when(is_new, month_start("order_date")).otherwise(F.col("_month"))
    return joined.where(is_new | ~same).select(*FACT_COLUMNS, month.alias(FACT_PARTITION)).distinct()


def month_filter(months: list) -> Column:
    dated = [m for m in months if m is not None]
    cond = F.col(FACT_PARTITION).isin(*dated) if dated else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(FACT_PARTITION).isNull()
    return cond


def upsert_fact(store: TableStore, source: DataFrame, *, name: str = "fact_orders", meta: dict | None = None) -> int:
    """Merge fact-shaped ``source`` rows into the fact table, rewriting only the months in which something changes.

    The source and its effective rows (far fewer than the fact) are used
    several times, to find the touched months and to merge, so they are persisted for the
    duration of the upsert; a lost block is recomputed from its lineage. Only fact rows that may match are
    joined and moved; the others are copied by the tasks that read them.
    """
    spark = store.spark
    target = store.read(name)
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    effective = effective_rows(may_match(target, source, "order_item_id"), source).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in effective.select(FACT_PARTITION).distinct().collect()]
        scoped, untouched = part_stored(target.where(month_filter(months)), effective, "order_item_id")
        merged = merge_rows(scoped, effective.select(*FACT_COLUMNS).distinct()).withColumn(FACT_PARTITION, month_start("order_date"))
        content = merged.hint("rebalance", FACT_PARTITION).unionByName(untouched)
        months_df = spark.createDataFrame([(m,) for m in months], f"{FACT_PARTITION} date")
        return store.publish(name, content, partition_by=[FACT_PARTITION], replace_partitions=months_df, meta=meta, arranged=True)
    finally:
        effective.unpersist()
        source.unpersist()


def append_after_latest(store: TableStore, inserted_lines: DataFrame, orders: DataFrame, *,
                        name: str = "fact_orders", meta: dict | None = None) -> int:
    """Append new fact lines dated strictly after the latest order date already loaded.

    Lines dated on or before that date, undated lines, and every line when the
    target is empty, are skipped. Existing files are kept as they are.
    """
    target = store.read(name)
    latest = target.agg(F.max("order_date").alias("_m"))
    batch = fact_rows(inserted_lines, orders)
    new_rows = (batch.crossJoin(F.broadcast(latest))
                .where(F.col("_m").isNotNull() & (F.col("order_date") > F.col("_m")))
                .select(*FACT_COLUMNS).withColumn(FACT_PARTITION, month_start("order_date")))
    return store.publish(name, new_rows, partition_by=[FACT_PARTITION], append=True, meta=meta)
