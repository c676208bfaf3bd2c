"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the lift over chance.

    Pairs are formed within an order, which has a few products, and counted before they are shuffled.
    """
    lines = order_items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    orders = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = lines.agg(F.countDistinct("order_id").alias("n"))
    other = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (lines.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    counted = (pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
               .crossJoin(F.broadcast(total)))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
