"""Category spelling: operational systems key categories in by hand, so case and
surrounding spaces vary. Comparisons trim and ignore case; outputs use the
canonical spelling of the column's domain."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm(col: str | Column) -> Column:
    """Trimmed, lower-case form used for every category comparison."""
    return F.lower(F.trim(_c(col)))


def canonical(col: str | Column, domain: Iterable[str]) -> Column:
    """Canonical spelling of a category; values outside the domain stay trimmed."""
    c = _c(col)
    n = norm(c)
    expr = F.trim(c)
    for value in reversed(list(domain)):
        expr = F.when(n == value.lower(), F.lit(value)).otherwise(expr)
    return expr


def in_domain(col: str | Column, domain: Iterable[str]) -> Column:
    """True when the value matches the domain after trimming and ignoring case."""
    return norm(col).isin([v.lower() for v in domain])


def is_canonical(col: str | Column, domain: Iterable[str]) -> Column:
    """True when the value is exactly one of the canonical spellings."""
    return _c(col).isin(list(domain))


def is_value(col: str | Column, value: str) -> Column:
    """Null-safe category test: false (never null) unless the value matches."""
    return F.coalesce(norm(col) == value.lower(), F.lit(False))
