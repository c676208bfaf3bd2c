"""Exact money arithmetic on DECIMAL columns.

Sums of DECIMAL columns are exact in Spark (DECIMAL(10,2) sums to
DECIMAL(20,2)); values are converted to DOUBLE only at the very end, so
results do not depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    return c.cast("double")


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator as an exact decimal quotient rounded half up.

    NULL when the denominator is 0 or NULL. The quotient of a DECIMAL(20,2) by a
    count keeps at least 17 fractional digits, so rounding it to ``scale`` equals
    rounding the true quotient.
    """
    den = denominator.cast("decimal(20,0)")
    return F.when(den != 0, F.round(numerator / den, scale))
