"""How many different customers were active in any range of days, from one small summary for each day.

A HyperLogLog sketch of a day's customers can be merged with those of other days, and a customer who is in several
counts once. So any range is answered from the daily sketches, without the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14    # 2 ** 14 registers: a standard error of under 1 %
RANGES = (7, 30, 365)


def daily_customers(fact: DataFrame) -> DataFrame:
    """``day`` and a sketch of its ``customers``, for days with orders."""
    known = fact.where("order_date is not null and customer_id is not null")
    return known.groupBy(F.col("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def active_between(daily: DataFrame, first_day, last_day) -> DataFrame:
    """Estimated number of customers who bought from ``first_day`` to ``last_day``, both included, as ``active``."""
    days = daily.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("active"))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def rolling_active_customers(daily: DataFrame) -> DataFrame:
    """For every day from the first to the last, the customers of the last 7, 30 and 365 days.

    Sketches of 1, 2, 4, ... days are merged from two of half as many, and two of these that overlap cover any range. The windows
    run over one row for each day of the calendar.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")
    by_day, covered = Window.orderBy("day"), 1
    days = days.withColumnRenamed("customers", "last_1")
    for length in RANGES:
        while covered * 2 <= length:
            half = F.col(f"last_{covered}")
            days = days.withColumn(f"last_{2 * covered}", _merged(half, F.lag(half, covered).over(by_day)))
            covered *= 2
        part = F.col(f"last_{covered}")
        whole = _merged(part, F.lag(part, length - covered).over(by_day))
        days = days.withColumn(f"active_{length}", F.coalesce(F.hll_sketch_estimate(whole), F.lit(0).cast("bigint")))
    return days.select("day", *(f"active_{length}" for length in RANGES))
