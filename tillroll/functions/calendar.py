"""Date expressions: month starts, month distances and weekdays."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First trading day of the shop; orders are dated from here on.
TRADING_START = _dt.date(2023, 1, 1)


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as DATE (``trunc`` keeps the DATE type)."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 … Sunday 7."""
    return ((F.dayofweek(d) + 5) % 7) + 1
