"""Days whose revenue is far from that of the weeks around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(30,3)"


def _median(values: Column) -> Column:
    """The middle value; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = (F.element_at(ordered, F.floor((n + k) / 2).cast("int")) for k in (1, 2))
    return ((low + high) / 2).cast(EXACT)


def unusual_sales_days(fact: DataFrame, days: int = 14, times: int = 6) -> DataFrame:
    """Days that are more than ``times`` the usual deviation from the median of the ``days`` before and after them.

    Medians follow the season and hardly notice a single day. Days without sales count as 0. The windows run over one
    row for each day of the calendar, and sums are exact.
    """
    sold = fact.where("order_date is not null").groupBy(F.col("order_date").alias("day")).agg(F.sum("net_sales").alias("net"))
    span = sold.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(sold, "day", "left")
    every = every.select("day", F.coalesce("net", F.lit(0)).cast("decimal(28,2)").alias("net"))
    around = every.withColumn("near", F.collect_list("net").over(Window.orderBy("day").rowsBetween(-days, days)))
    around = around.withColumn("usual", _median(F.col("near")))
    around = around.withColumn("spread", _median(F.transform("near", lambda x: F.abs(x - F.col("usual")))))
    found = around.where(F.abs(F.col("net") - F.col("usual")) > times * F.col("spread"))
    return found.select("day", *(F.col(c).cast("double").alias(name) for c, name in (("net", "net_revenue"), ("usual", "usual_revenue"), ("spread", "spread"))))
