"""Linear revenue trend and forecast.

The monthly history is an aggregate (one row per month, or per group and
month), so indexing it with a window and fitting it with ``regr_slope`` /
``regr_intercept`` is cheap; with a group column the fit is one grouped
aggregation, however many groups there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start

FORECAST_PERIODS = 3


def history_from_summary(summary: DataFrame) -> DataFrame:
    """(month, revenue) rows of the monthly summary with both values present."""
    return (summary.where(F.col("sales_month").isNotNull() & F.col("net_revenue").isNotNull())
            .select(F.col("sales_month").alias("month"), F.col("net_revenue").alias("revenue")))


def indexed(history: DataFrame, group: str | None = None) -> DataFrame:
    """Number the months 0..n-1 in month order (per group)."""
    w = Window.orderBy("month") if group is None else Window.partitionBy(group).orderBy("month")
    return history.withColumn("idx", (F.row_number().over(w) - 1).cast("bigint"))


def fit_trend(history: DataFrame, group: str | None = None) -> DataFrame:
    """Least-squares slope and intercept of revenue on month index; n_months, last_index, last_month.

    Without a group, fewer than two months raises an error when the plan runs.
    With a group, groups with fewer than two months are dropped.
    """
    idx = indexed(history, group)
    keys = [] if group is None else [group]
    agg = (idx.groupBy(*keys)
           .agg(F.regr_slope(F.col("revenue"), F.col("idx").cast("double")).alias("slope"),
                F.regr_intercept(F.col("revenue"), F.col("idx").cast("double")).alias("intercept"),
                F.count(F.lit(1)).alias("n_months"), F.max("month").alias("last_month")))
    if group is None:
        checked = F.when(F.col("n_months") < 2,
                         F.raise_error(F.lit("a trend needs at least two history months"))).otherwise(F.col("slope"))
        agg = agg.withColumn("slope", checked.cast("double"))
    else:
        agg = agg.where(F.col("n_months") >= 2)
    return agg.withColumn("last_index", F.col("n_months") - 1)


def forecast(fit: DataFrame, periods: int = FORECAST_PERIODS, group: str | None = None) -> DataFrame:
    """predicted = slope × (n − 1 + k) + intercept for the next ``periods`` months."""
    keys = [] if group is None else [group]
    k = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("k")
    rows = fit.select(*keys, "slope", "intercept", "last_index", "last_month", k)
    return rows.select(*keys, F.add_months(F.col("last_month"), F.col("k")).alias("month"),
                       (F.col("slope") * (F.col("last_index") + F.col("k")) + F.col("intercept"))
                       .alias("predicted_revenue"))


def growth(history: DataFrame, predicted: DataFrame) -> DataFrame:
    """Growth from the last actual month to the first forecast month, in percent."""
    last = history.agg(F.max_by(F.struct("month", "revenue"), F.col("month")).alias("_l"))
    first = predicted.agg(F.min_by(F.struct("month", "predicted_revenue"), F.col("month")).alias("_f"))
    both = last.crossJoin(first)
    last_actual = F.col("_l.revenue")
    pct = F.when(last_actual == 0, F.lit(0.0)).otherwise(
        (F.col("_f.predicted_revenue") - last_actual) / last_actual * 100)
    return both.select(F.col("_l.month").alias("last_month"), last_actual.alias("last_actual"),
                       F.col("_f.month").alias("next_month"), F.col("_f.predicted_revenue").alias("next_predicted"),
                       pct.alias("growth_percent")).withColumn(
        "direction", F.when(F.col("growth_percent") >= 0, "increase").otherwise("decrease"))


def training_period(history: DataFrame, periods: int = FORECAST_PERIODS) -> DataFrame:
    return history.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                       F.count(F.lit(1)).alias("n_months"), F.lit(periods).cast("int").alias("horizon_months"))


def actual_vs_forecast(history: DataFrame, predicted: DataFrame) -> DataFrame:
    actual = history.select("month", F.lit("actual").alias("series"), "revenue")
    fc = predicted.select("month", F.lit("forecast").alias("series"), F.col("predicted_revenue").alias("revenue"))
    return actual.unionByName(fc).orderBy("month", "series")


def backtest(history: DataFrame, periods: int = FORECAST_PERIODS) -> DataFrame:
    """What the forecast would have been at every earlier month, next to what came.

    The line is refitted over the first 2, 3, ... months and extended by up to ``periods`` months. Fewer than
    two months of history raise an error when the plan runs.
    """
    # A global aggregate has a row whatever the history holds, so the check always runs.
    whole = history.agg(F.array_sort(F.collect_list(F.struct("month", "revenue"))).alias("rows"))
    too_short = F.raise_error(F.lit("a trend needs at least two history months")).cast("array<struct<month:date,revenue:double>>")
    months = whole.select(F.posexplode(F.when(F.size("rows") < 2, too_short).otherwise(F.col("rows"))).alias("idx", "row"))
    months = months.select(F.col("idx").cast("bigint").alias("idx"), "row.*")
    sofar = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("idx").cast("double")
    fits = months.select((F.col("idx") + 1).alias("training_months"), F.regr_slope("revenue", x).over(sofar).alias("slope"),
                         F.regr_intercept("revenue", x).over(sofar).alias("intercept"))
    ahead = fits.where("training_months >= 2").withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    actual = months.select(F.col("idx"), "month", F.col("revenue").alias("actual_revenue"))
    found = ahead.withColumn("idx", F.col("training_months") + F.col("horizon") - 1).join(actual, "idx")
    found = found.withColumn("predicted_revenue", F.col("slope") * F.col("idx") + F.col("intercept"))
    error = F.when(F.col("actual_revenue") != 0, (F.col("predicted_revenue") - F.col("actual_revenue")) / F.col("actual_revenue") * 100)
    return found.select("training_months", "horizon", "month", "predicted_revenue", "actual_revenue", error.alias("error_percent"))


def category_history(star_rows: DataFrame) -> DataFrame:
    """Per category and month with dated rows: exact net revenue as DOUBLE."""
    return (star_rows.where(F.col("order_date").isNotNull())
            .groupBy("category", month_start("order_date").alias("month"))
            .agg(F.sum("net_sales").cast("double").alias("revenue")))


def read_csv(spark, path: str) -> DataFrame:
    """Read a history or forecast CSV back, with its month column parsed as DATE."""
    df = spark.read.option("header", True).csv(path)
    first, value = df.columns[0], df.columns[1]
    return df.select(F.to_date(F.col(first)).alias("month"), F.col(value).cast("double").alias(value))


def write_csv(df: DataFrame, path: str, header_names: list[str]) -> None:
    """Write a small result as a single headed CSV (the forecast files are a few dozen rows)."""
    out = df.toDF(*header_names)
    out.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
