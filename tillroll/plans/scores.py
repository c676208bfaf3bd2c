"""Scores of customers by how recently, how often and for how much they bought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIFTHS = 5
ACCURACY = 100_000
MEASURES = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "net"}


def customer_totals(fact: DataFrame) -> DataFrame:
    """Latest order date, number of orders and exact revenue of each customer."""
    known = fact.where("customer_id is not null and order_date is not null")
    return known.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"), F.countDistinct("order_id").alias("order_count"),
                                            F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(28,2)").alias("net"))


def fifths(customers: DataFrame, column: str, total: int) -> list:
    """The values that customers must exceed to be in the second, third, fourth and highest fifth.

    They are those that a sort of all customers would find at these places. A quantile sketch tells between which
    two values each one lies. Below that, customers are only counted; between, there are a few in 100,000 of them, and equal values are one row.
    """
    ranks = [-(-k * total // FIFTHS) for k in range(1, FIFTHS)]
    places = [min(max(rank / total + side / ACCURACY, 0.0), 1.0) for rank in ranks for side in (-2, 2)]
    ends = customers.agg(F.percentile_approx(column, places, ACCURACY)).first()[0]
    value = F.col(column)
    brackets = list(zip(ends[::2], ends[1::2]))
    below = customers.agg(*(F.count_if(value < F.lit(low)) for low, _ in brackets)).first()
    near = customers.where(reduce(Column.__or__, (value.between(F.lit(low), F.lit(high)) for low, high in brackets)))
    counts = sorted(near.groupBy(column).count().toLocalIterator())
    limits = []
    for rank, (low, high), seen in zip(ranks, brackets, below):
        for found, n in counts:
            if low <= found <= high:
                seen += n
                if seen >= rank:
                    limits.append(found)
                    break
    return limits


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Add a score from 1 (lowest fifth) to 5 (highest) for each of the totals. Equal values have equal scores.

    ``customers`` is read several times, so pass a stored table.
    """
    total = customers.count()
    scores = {}
    for score, column in MEASURES.items():
        over = [(F.col(column) > F.lit(limit)).cast("int") for limit in fifths(customers, column, total)] if total else []
        scores[score] = reduce(Column.__add__, over, F.lit(1))
    return customers.select("customer_id", "last_order_date", "order_count", F.col("net").cast("double").alias("net_revenue"),
                            *(column.alias(name) for name, column in scores.items()))
