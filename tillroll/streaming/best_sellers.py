"""Each month's best-selling products from the change feed, with a fixed number of counters.

A month keeps the counts of its ``counters`` best products at most. When a batch brings more, the count of the best one that has
to go is taken from all (the Misra-Gries rule for merged summaries). So no count is too high, and none is too low by more than
the month's units divided by the number of counters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import month_start
from tillroll.schemas import ORDER_ITEM_CHANGES
from tillroll.sources.store import TableStore
from tillroll.streaming.common import applied, replace_rows, rows_in, stream_path, values_of
from tillroll.streaming.fact_build import ROCKSDB

TABLE = "best_sellers"
STREAM = "order_item_changes"


def counters_for(share: float) -> int:
    """Counters that keep the error within a twentieth of ``share`` of all units."""
    return math.ceil(20 / share)


def merged(counts: DataFrame, counters: int) -> DataFrame:
    """Add up counts (``month``, ``product_id``, ``units``) and keep ``counters`` products a month; NULL stands for the total."""
    added = counts.groupBy("month", "product_id").agg(F.sum("units").alias("units"))
    best = Window.partitionBy("month", F.col("product_id").isNull()).orderBy(F.desc("units"), "product_id")
    ranked = added.withColumn("place", F.row_number().over(best))
    is_total = F.col("product_id").isNull()
    over = F.max(F.when((F.col("place") == counters + 1) & ~is_total, F.col("units"))).over(Window.partitionBy("month"))
    left = ranked.withColumn("over", F.coalesce(over, F.lit(0))).where(is_total | (F.col("place") <= counters))
    return left.select("month", "product_id", F.when(is_total, F.col("units")).otherwise(F.col("units") - F.col("over")).alias("units")).where("units > 0")


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int, counters: int) -> None:
    """Count a micro-batch of sold lines. It is published as a whole, so a batch that is delivered again is left out."""
    if applied(store, TABLE, STREAM, batch_id):
        return
    sold = batch.groupBy("month", "product_id").agg(F.sum("quantity").alias("units")).persist()
    try:
        months = values_of(sold, "month")
        if months:
            counts = sold.union(sold.groupBy("month").agg(F.lit(None).cast("bigint"), F.sum("units")))
            if store.exists(TABLE):
                counts = counts.union(rows_in(store.read(TABLE), "month", months).select("month", "product_id", "units"))
            replace_rows(store, TABLE, merged(counts, counters), "month", months, (STREAM, batch_id))
    finally:
        sold.unpersist()


def start(store: TableStore, changes_path: str, checkpoint_dir: str, *, share: float = 0.01, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream. Spark keeps the numbers of the changes it has seen on disk, so none counts twice."""
    spark = store.spark
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(ORDER_ITEM_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sold = reader.parquet(stream_path(changes_path)).where("op = 'I' and product_id is not null and quantity > 0")
    sold = sold.select("change_seq", month_start(F.to_date("changed_at")).alias("month"), "product_id", F.col("quantity").cast("bigint").alias("quantity"))
    counters = counters_for(share)
    return (sold.dropDuplicates(["change_seq"]).writeStream.foreachBatch(lambda batch, batch_id: apply_batch(store, batch, batch_id, counters))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def best_sellers(store: TableStore, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of a month's units; some with up to a tenth less may be among them."""
    if not store.exists(TABLE):
        return store.spark.createDataFrame([], "month date, product_id bigint, units_estimate bigint")
    counts = store.read(TABLE)
    totals = counts.where("product_id is null").select("month", F.col("units").alias("total"))
    found = counts.where("product_id is not null").join(totals, "month").where(F.col("units") >= 0.95 * share * F.col("total"))
    return found.select("month", "product_id", F.col("units").alias("units_estimate"))
