"""How long new customers take to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reorder_survival(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of the days until the second order, by year of the first.

    Customers who haven't ordered again count as waiting for as long as they could be observed. Orders are counted by day first, so a
    customer with very many of them has at most one row for each day.
    """
    known = orders.where("customer_id is not null and order_id is not null and order_date is not null")
    once = known.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("day"))
    days = once.groupBy("customer_id", "day").agg(F.count("*").alias("n"))
    firsts = days.groupBy("customer_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("day", "n"))), 1, 2).alias("d"))
    first, next_day = F.col("d")[0], F.get("d", F.lit(1))["day"]
    waited = F.when(first["n"] > 1, 0).otherwise(F.datediff(next_day, first["day"]))
    end = F.broadcast(known.agg(F.max("order_date").alias("end")))
    waits = firsts.crossJoin(end).select(F.year(first["day"]).alias("first_order_year"), waited.isNotNull().alias("again"),
                                         F.coalesce(waited, F.datediff("end", first["day"])).alias("days"))
    times = waits.groupBy("first_order_year", "days").agg(F.count("*").alias("n"), F.count_if("again").alias("reordered"))
    longest_first = Window.partitionBy("first_order_year").orderBy(F.desc("days"))
    risk = times.withColumn("at_risk", F.sum("n").over(longest_first)).where("reordered > 0")
    so_far = Window.partitionBy("first_order_year").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("reordered") / F.col("at_risk")).over(so_far)
    return risk.select("first_order_year", "days", "reordered", "at_risk", share.alias("share_waiting"))
