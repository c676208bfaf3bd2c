"""Presentation helpers for report tables: column names, labels and formatted values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upper_columns(df: DataFrame) -> DataFrame:
    """Fold column names to upper case."""
    return df.toDF(*[c.upper() for c in df.columns])


def display_projection(df: DataFrame, drop: tuple[str, ...] = (), rename: dict[str, str] | None = None) -> DataFrame:
    """Drop and rename report columns; names that are absent are ignored."""
    present = [c for c in drop if c in df.columns]
    out = df.drop(*present)
    mapping = {k: v for k, v in (rename or {}).items() if k in out.columns}
    return out.withColumnsRenamed(mapping) if mapping else out


def name_or_blank(first: Column, last: Column) -> Column:
    """first + ' ' + last with missing parts as empty text (never NULL)."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def title_label(c: Column) -> Column:
    return F.initcap(c)


def prefix(c: Column, length: int) -> Column:
    """The first ``length`` characters of a display string."""
    return F.substring(c, 1, length)


def month_label(d: Column) -> Column:
    """Month as 'Jan 2025'."""
    return F.date_format(d, "MMM yyyy")


def currency(x: Column) -> Column:
    """'$1,234.50', or '-' when the value is missing."""
    return F.when(x.isNull(), F.lit("-")).otherwise(F.concat(F.lit("$"), F.format_number(x, 2)))


def integer_text(x: Column) -> Column:
    """'1,234', or '-' when the value is missing."""
    return F.when(x.isNull(), F.lit("-")).otherwise(F.format_number(x, 0))


def lenient_date(text: Column) -> Column:
    """Parse ISO dates; text that is not a date becomes NULL instead of failing."""
    return F.try_to_date(text, "yyyy-MM-dd")


def zero_safe_ratio(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0 or NULL."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))
