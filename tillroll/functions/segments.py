"""Product price segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment boundaries: below 50 is Budget, below 150 Mid Range, the rest Premium.
BUDGET_BELOW = 50
MID_RANGE_BELOW = 150


def price_segment(price: Column) -> Column:
    """Budget / Mid Range / Premium; a NULL price falls through to Premium."""
    return (F.when(price < BUDGET_BELOW, F.lit("Budget"))
            .when(price < MID_RANGE_BELOW, F.lit("Mid Range"))
            .otherwise(F.lit("Premium")))
