"""Revenue forecasts with a yearly season, by exponential smoothing.

Each month updates a level, a trend and the factor of its calendar month. How fast they follow is chosen for each group
among a few speeds, by the errors of the predictions one month ahead. A group's history is one array of months, folded by
Spark's ``aggregate``, so any number of groups is fitted in one pass without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 12
LEAST_MONTHS = 24
SPEEDS = {"level": (0.05, 0.2, 0.5), "trend": (0.0, 0.05, 0.2), "season": (0.1, 0.3)}
RANGE = 1.96    # standard errors on each side of a prediction that hold 95 in 100 values


def monthly_history(history: DataFrame, group: str) -> DataFrame:
    """One row for each group: its ``months`` of revenue from ``first_month`` on, 0 where it has none."""
    spans = history.groupBy(group).agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.map_from_entries(
        F.collect_list(F.struct("month", F.coalesce("revenue", F.lit(0.0))))).alias("known"))
    every = F.sequence("first_month", "last_month", F.expr("interval 1 month"))
    months = F.transform(every, lambda m: F.coalesce(F.element_at("known", m), F.lit(0.0)))
    return spans.select(group, "first_month", "last_month", months.alias("months"))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)


def _share(value: Column, whole: Column) -> Column:
    return F.when(whole > 0, value / whole).otherwise(1.0)


def fit(groups: DataFrame, group: str) -> DataFrame:
    """Level, trend and season at the end of each history of at least two years, and the mean error on the way there."""
    year = lambda n: F.slice("months", 1 + n * YEAR, YEAR)
    known = groups.where(F.size("months") >= LEAST_MONTHS).withColumn("means", F.array(_mean(year(0)), _mean(year(1))))
    first, second = F.col("means")[0], F.col("means")[1]
    season = F.zip_with(year(0), year(1), lambda a, b: (_share(a, first) + _share(b, second)) / 2)
    start = known.select("*", season.alias("season"), ((second - first) / YEAR).alias("trend"))
    speeds = [F.explode(F.array(*map(F.lit, choices))).alias(f"{name}_speed") for name, choices in SPEEDS.items()]
    for speed in speeds:
        start = start.select("*", speed)

    def month(state: Column, revenue: Column) -> Column:
        factor, expected = state["season"][0], (state["level"] + state["trend"]) * state["season"][0]
        own = F.when(factor > 0.01, revenue / factor).otherwise(state["level"] + state["trend"])
        level = F.col("level_speed") * own + (1 - F.col("level_speed")) * (state["level"] + state["trend"])
        trend = F.col("trend_speed") * (level - state["level"]) + (1 - F.col("trend_speed")) * state["trend"]
        new = F.col("season_speed") * _share(revenue, level) + (1 - F.col("season_speed")) * factor
        return F.struct(level.alias("level"), trend.alias("trend"), F.concat(F.slice(state["season"], 2, YEAR - 1), F.array(new)).alias("season"),
                        (state["error"] + F.pow(revenue - expected, F.lit(2.0))).alias("error"))

    # The mean of a year stands for its middle.
    before = F.struct((first - F.col("trend") * (YEAR + 1) / 2).alias("level"), "trend", "season", F.lit(0.0).alias("error"))
    fitted = start.withColumn("state", F.aggregate("months", before, month))
    best = fitted.groupBy(group).agg(F.min_by(F.struct("last_month", "state", F.size("months").alias("n")), F.struct("state.error", *(f"{s}_speed" for s in SPEEDS))).alias("best"))
    # The season, the level and the trend are learned from the same months, which makes the errors smaller than later ones.
    deviation = F.sqrt(F.col("best.state.error") / (F.col("best.n") - YEAR - 2))
    return best.select(group, "best.last_month", "best.state.level", "best.state.trend", "best.state.season", deviation.alias("deviation"))


def forecast_seasonal(history: DataFrame, periods: int = 3, group: str = "category") -> DataFrame:
    """Revenue of each group in the next ``periods`` months, with a range that is meant to hold 95 in 100 actual values.

    ``history`` has ``month`` and ``revenue`` for each group. Groups with less than two years of history are left out.
    """
    ahead = fit(monthly_history(history, group), group).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    factor = F.element_at("season", ((F.col("k") - 1) % YEAR + 1).cast("int"))
    predicted = (F.col("level") + F.col("trend") * F.col("k")) * factor
    margin = RANGE * F.col("deviation") * F.sqrt("k")
    return ahead.select(group, F.add_months("last_month", F.col("k")).alias("month"), predicted.alias("predicted_revenue"),
                        (predicted - margin).alias("lower_revenue"), (predicted + margin).alias("upper_revenue"))
