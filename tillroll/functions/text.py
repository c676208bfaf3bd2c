"""String expressions: display names and dashboard searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """first || ' ' || last, NULL when either part is NULL (SQL concatenation)."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def normalise_query(q: str | None) -> str:
    """Search text as the dashboard reads it: outer spaces stripped, lower case."""
    return (q or "").strip().lower()


def regex_match_any(q: str, *cols: str) -> Column:
    """True where any lower-cased column contains a match of regex ``q``; NULL text never matches."""
    checks = [F.coalesce(F.lower(F.col(c)).rlike(q), F.lit(False)) for c in cols]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def literal_match_any(q: str, *cols: str) -> Column:
    """True where any lower-cased column contains ``q`` as a literal substring."""
    checks = [F.coalesce(F.lower(F.col(c)).contains(F.lit(q)), F.lit(False)) for c in cols]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out
