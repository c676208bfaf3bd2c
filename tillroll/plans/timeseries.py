"""Calendar series: gap-filled monthly and daily sales, sign-ups, and the date dimension.

Aggregation happens first (one row per month or day), and only the aggregated
rows are filled up with ``sequence``, so that step depends on the date span, never
on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.filters import NO_FILTERS, Filters
from tillroll.functions.calendar import iso_day_of_week, month_start
from tillroll.functions.money import as_double
from tillroll.plans.dashboard import signup_rows
from tillroll.plans.star import Star, star_rows


def calendar_spine(bounds: DataFrame, lo: str, hi: str, step: str, name: str) -> DataFrame:
    """One row per period from ``lo`` to ``hi`` (a one-row frame of two dates); none when they are NULL."""
    return (bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
            .select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr(f"INTERVAL 1 {step}"))).alias(name)))


def _fill(agg: DataFrame, key: str, step: str, zero_cols: dict[str, str]) -> DataFrame:
    """Add a row of zeros for every period missing between two others.

    Each row brings the periods up to the next one along, so the aggregate is computed once.
    """
    following = F.lead(key).over(Window.orderBy(key))
    upto = F.coalesce(following - F.expr(f"INTERVAL 1 {step}"), F.col(key)).cast("date")
    rows = agg.withColumn("_upto", upto)
    rows = rows.withColumn("_period", F.explode(F.sequence(F.col(key), F.col("_upto"), F.expr(f"INTERVAL 1 {step}"))))
    own = F.col("_period") == F.col(key)
    values = [F.when(own, F.col(c)).otherwise(F.lit(0)).cast(t) for c, t in zero_cols.items()]
    filled = [F.coalesce(v, F.lit(0).cast(t)).alias(c) for v, (c, t) in zip(values, zero_cols.items())]
    return rows.select(F.col("_period").alias(key), *filled).orderBy(key)


def monthly_revenue_gapfilled(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    agg = (star_rows(star, filters).where(F.col("order_date").isNotNull())
           .groupBy(month_start("order_date").alias("month"))
           .agg(as_double(F.round(F.sum("net_sales"), 2)).alias("net_revenue"),
                F.countDistinct("order_id").alias("order_count")))
    return _fill(agg, "month", "MONTH", {"net_revenue": "double", "order_count": "bigint"})


def daily_sales_gapfilled(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    agg = (star_rows(star, filters).where(F.col("order_date").isNotNull())
           .groupBy(F.col("order_date").alias("day"))
           .agg(as_double(F.sum("net_sales")).alias("net_revenue"),
                F.countDistinct("order_id").alias("order_count")))
    return _fill(agg, "day", "DAY", {"net_revenue": "double", "order_count": "bigint"})


def signups_gapfilled(star: Star, filters: Filters = NO_FILTERS) -> DataFrame:
    agg = (signup_rows(star, filters).where(F.col("signup_date").isNotNull())
           .groupBy(month_start("signup_date").alias("month"))
           .agg(F.count("customer_id").alias("new_customers")))
    return _fill(agg, "month", "MONTH", {"new_customers": "bigint"})


def dim_date(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, with its calendar parts."""
    bounds = orders.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    days = calendar_spine(bounds, "_lo", "_hi", "DAY", "date_day")
    d = F.col("date_day")
    dow = iso_day_of_week(d)
    return days.select(
        "date_day", F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), dow.cast("int").alias("iso_day_of_week"),
        month_start(d).alias("month_start"), (dow >= 6).alias("is_weekend"))
