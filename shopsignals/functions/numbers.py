"""Sum and ratio expressions that handle empty input safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if that is 0."""
    return try_divide(col(numerator) * 100.0, col(denominator))
