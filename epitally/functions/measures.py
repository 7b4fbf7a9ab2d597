"""Sums, percentages and rates with consistent null and zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, try_divide, when

from epitally.functions.columns import ColumnOrName, as_column


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return unrounded ``part / whole * 100``: null if ``part`` is null, else 0 if ``whole`` is 0."""
    return when(isnotnull(part), zero_if_null(try_divide(part, whole) * 100))


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``; null if either is null or ``previous`` is 0."""
    return try_divide(as_column(current) - as_column(previous), previous) * 100


def per_100k(cases: ColumnOrName, population: ColumnOrName) -> Column:
    """Cases per 100,000 residents. Null unless there are residents."""
    return when(as_column(population) > 0, try_divide(cases, population) * 100_000)


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that products can be compared without rounding."""
    return as_column(value).cast("decimal(38, 0)")
