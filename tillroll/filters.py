"""The dashboard filter set: an optional order-date range and value lists."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: _dt.date | str | None) -> _dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _as_tuple(values) -> tuple:
    if values is None:
        return ()
    if isinstance(values, str):
        return (values,)
    return tuple(values)


@dataclass(frozen=True)
class Filters:
    """Filters of the dashboard; an empty list or a missing date means "no filter".

    Dates bound ``order_date`` inclusively. Lists keep rows whose value is in the
    list, compared exactly; NULL never matches.
    """

    start_date: _dt.date | str | None = None
    end_date: _dt.date | str | None = None
    countries: tuple[str, ...] = field(default_factory=tuple)
    categories: tuple[str, ...] = field(default_factory=tuple)
    brands: tuple[str, ...] = field(default_factory=tuple)
    payment_methods: tuple[str, ...] = field(default_factory=tuple)
    statuses: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))
        for name in ("countries", "categories", "brands", "payment_methods", "statuses"):
            object.__setattr__(self, name, _as_tuple(getattr(self, name)))

    @property
    def has_product_filter(self) -> bool:
        return bool(self.categories or self.brands)

    def predicate(self, date_col: str = "order_date", country_col: str = "country",
                  category_col: str = "category", brand_col: str = "brand",
                  payment_col: str = "payment_method", status_col: str = "status") -> Column | None:
        """Conjunction of the active filters over star-row columns, or None when none is active."""
        preds: list[Column] = []
        if self.start_date is not None:
            preds.append(F.col(date_col) >= F.lit(self.start_date))
        if self.end_date is not None:
            preds.append(F.col(date_col) <= F.lit(self.end_date))
        for values, col in ((self.countries, country_col), (self.categories, category_col),
                            (self.brands, brand_col), (self.payment_methods, payment_col),
                            (self.statuses, status_col)):
            if values:
                preds.append(F.col(col).isin(*values))
        if not preds:
            return None
        return reduce(lambda a, b: a & b, preds)


NO_FILTERS = Filters()
