"""Orders that stay in one status for longer than is usual for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FINAL = ("delivered", "cancelled", "returned")


def late_orders(changes: DataFrame, usual: float = 0.95) -> DataFrame:
    """Stays of orders in a status that are longer than ``usual`` of all ended stays in it; open ones are included.

    Changes follow each other by ``change_id``, and none takes effect before an earlier one. An open stay lasts until the latest change of
    all. The usual time comes from a quantile sketch for each status, within a thousandth of the ranks.
    """
    # Dealt by order first: copies are removed where the windows need the rows, and no task sorts a whole file of changes.
    once = changes.repartition("order_id").groupBy("order_id", "change_id").agg(F.max(F.struct("changed_at", F.lower(F.trim("status")).alias("status"))).alias("c"))
    order = Window.partitionBy("order_id").orderBy("change_id")
    placed = once.select("order_id", "change_id", "c.status", F.max("c.changed_at").over(order).alias("entered_at"),
                         F.lag("c.status").over(order).alias("_before"), F.row_number().over(order).alias("_n"))
    changed = placed.where((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("_before")))
    stays = changed.select("change_id", "order_id", "status", "entered_at", F.lead("entered_at").over(order).alias("left_at"))
    stays = stays.where(~F.col("status").isin(*FINAL))
    end = F.broadcast(changes.agg(F.max("changed_at").alias("_end")))
    hours = (F.unix_micros(F.coalesce("left_at", "_end")) - F.unix_micros("entered_at")) / 3_600_000_000
    stays = stays.crossJoin(end).withColumn("hours", hours)
    # There are as many rows as statuses.
    times = stays.where("left_at is not null").groupBy("status").agg(F.percentile_approx("hours", usual, 1000).alias("usual_hours"))
    late = stays.join(F.broadcast(times), "status").where("hours > usual_hours")
    return late.select("change_id", "order_id", "status", "entered_at", "left_at", "hours", "usual_hours")
