"""Shares, dominant groups, changes and peaks. Window functions run only on aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, lag, row_number

from epitally.functions.labels import label_rank, top_label_by_total
from epitally.functions.measures import percent, percent_change
from epitally.operators.aggregates import sum_by_dimension
from epitally.schema import AGE_ORDER


def share_of_total(df: DataFrame, dimension: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``total`` per value of ``dimension`` and its ``pct`` of the grand total."""
    grand_total = F.sum("total").over(Window.partitionBy(*by))
    return sum_by_dimension(df, dimension, by).withColumn(
        "pct", percent("total", grand_total)
    )


def order_age_bands(
    totals_df: DataFrame, order: Sequence[str] = AGE_ORDER, by: Sequence[str] = ()
) -> DataFrame:
    """Add a sort ``position`` to an age breakdown: known bands by age, other labels, then null."""
    age_window = Window.partitionBy(*by).orderBy(
        label_rank("age_band", order), "age_band"
    )
    return totals_df.withColumn("position", row_number().over(age_window))


def find_dominant_label(
    df: DataFrame, dimension: str, order: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``dimension`` label with the largest ``total`` and its ``pct`` of the grand total.

    Ties are broken by position in ``order``, then by code point, with nulls last. Groups whose
    counts are all null are omitted.
    """
    return (
        sum_by_dimension(df, dimension, by)
        .groupBy(*by)
        .agg(
            top_label_by_total(dimension, "total", order).alias("top"),
            F.sum("total").alias("whole"),
        )
        .filter("top IS NOT NULL")
        .select(
            *by,
            col("top.label").alias(dimension),
            "top.total",
            percent("top.total", "whole").alias("pct"),
        )
    )


def dominant_age(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the age band with the most cases. Ties go to the youngest band."""
    return find_dominant_label(df, "age_band", AGE_ORDER, by)


def dominant_sex(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the sex with the most cases. Ties go to the label that sorts first."""
    return find_dominant_label(df, "sex", by=by)


def change_vs_previous(trend_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_year``, ``prev_total`` and ``change_pct`` to a trend, dropping null years.

    The previous year is the nearest earlier year in the trend, even across a gap.
    """
    year_window = Window.partitionBy(*by).orderBy("year")
    return (
        trend_df.filter("year IS NOT NULL")
        .withColumns(
            {f"prev_{name}": lag(name).over(year_window) for name in ("year", "total")}
        )
        .withColumn("change_pct", percent_change("total", "prev_total"))
    )


def flag_peak(trend_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`change_vs_previous` and set ``is_peak`` on the largest total (earliest on ties)."""
    total_desc_window = Window.partitionBy(*by).orderBy(
        desc_nulls_last("total"), "year"
    )
    is_peak = (row_number().over(total_desc_window) == 1) & isnotnull("total")
    return change_vs_previous(trend_df, by).withColumn("is_peak", is_peak)


def peak_year(trend_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the peak year and its change from the previous year. No row if all totals are null."""
    return flag_peak(trend_df, by).filter("is_peak").drop("is_peak")
