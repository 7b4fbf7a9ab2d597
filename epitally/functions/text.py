"""Expressions for formatting numbers and lists as report text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    format_number,
    format_string,
    isnull,
    lit,
    when,
)

from epitally.functions.columns import ColumnOrName, as_column

MAX_CAPTION_NAMES = 3


def format_thousands(number: ColumnOrName) -> Column:
    """Format an integer with thousands separators, e.g. ``1,234``."""
    return format_number(number, 0)


def format_one_decimal(number: ColumnOrName) -> Column:
    """Format to one decimal without separators, rounding the double's exact value half to even."""
    return call_function("format_number", number, lit("0.0"))


def format_share(total: ColumnOrName, pct: ColumnOrName) -> Column:
    """Format as ``1,034 cases (29.4% of total)``, or ``no data`` if the total is null."""
    text = format_string(
        "%s cases (%s%% of total)", format_thousands(total), format_one_decimal(pct)
    )
    return when(isnull(total), "no data").otherwise(text)


def format_peak(
    total: ColumnOrName, pct: ColumnOrName, previous: ColumnOrName
) -> Column:
    """Format as ``4,656 cases — 11.4% up from 4,179``, with fallback text for nulls."""
    increase = format_string(
        "%s%% up from %s", format_one_decimal(pct), format_thousands(previous)
    )
    comparison = when(isnull(pct), "no previous data").otherwise(increase)
    text = format_string("%s cases — %s", format_thousands(total), comparison)
    return when(isnull(total), "no data").otherwise(text)


def format_region_caption(
    names: ColumnOrName, n_regions: ColumnOrName, n_all_regions: Column | int
) -> Column:
    """Format as ``All regions``, or up to three ``names`` plus ``and N others`` for the rest."""
    n_regions = as_column(n_regions)
    joined_names = array_join(F.slice(names, 1, MAX_CAPTION_NAMES), ", ")
    n_others = n_regions - MAX_CAPTION_NAMES
    return (
        when(n_regions == n_all_regions, "All regions")
        .when(n_others > 0, format_string("%s and %s others", joined_names, n_others))
        .otherwise(joined_names)
    )
