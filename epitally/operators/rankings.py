"""Rankings of regions and facilities by case count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, negative, rank, row_number, when

from epitally.functions.measures import to_wide_decimal, percent
from epitally.operators.aggregates import sum_by_dimension, total_cases
from epitally.operators.slicing import filter_selectable_rows
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.ordering import with_ordered_window_columns
from epitally.scaling.scratch import checkpoint


def region_ranking(df: DataFrame, register: DataFrame) -> DataFrame:
    """Rank official regions by cases per year, with their share and year-over-year rank change.

    Ties share a rank. ``places_gained`` is null for a region with no rows in the previous year.
    """
    year_window = Window.partitionBy("year")
    ranked = (
        total_cases(filter_selectable_rows(df), ["year", "region"])
        .join(register.select("region"), "region")
        .select(
            "year",
            "region",
            "total_cases",
            percent("total_cases", F.sum("total_cases").over(year_window)).alias("pct"),
            rank().over(year_window.orderBy(desc("total_cases"))).alias("place"),
        )
    )
    region_window = Window.partitionBy("region").orderBy("year")
    is_consecutive_year = lag("year").over(region_window) + 1 == col("year")
    rank_change = lag("place").over(region_window) - col("place")
    return ranked.withColumn("places_gained", when(is_consecutive_year, rank_change))


def get_top_facilities(df: DataFrame, facilities: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` facilities by cases per year and region, breaking ties by lowest id.

    Spark keeps only each task's top ``n`` before the shuffle, so a skewed region stays cheap.
    """
    keys = ["year", "region"]
    totals = sum_by_dimension(
        df.dropna(subset=[*keys, "facility_id", "cases"]), "facility_id", keys
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("total"), "facility_id")
    top_n = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= n
    )
    return (
        top_n.join(totals.groupBy(*keys).agg(F.sum("total").alias("whole")), keys)
        .join(facilities.select("facility_id", "facility_name"), "facility_id", "left")
        .select(
            *keys,
            "place",
            "facility_id",
            "facility_name",
            "total",
            percent("total", "whole").alias("pct"),
        )
    )


def burden_concentration(df: DataFrame, core_pct: int = 80) -> DataFrame:
    """Rank all facilities with cases by their yearly total and add the cumulative share.

    ``is_core`` is true if higher-ranked facilities have less than ``core_pct`` percent of cases.
    """
    valid_df = df.filter("year IS NOT NULL AND facility_id IS NOT NULL")
    totals = checkpoint(
        sum_by_dimension(valid_df, "facility_id", ["year"]).filter("total > 0")
    )
    ranked = with_ordered_window_columns(
        totals.withColumn("largest_first", negative("total")),
        group=["year"],
        order=["largest_first", "facility_id"],
        running=["total"],
    )
    yearly_totals = checkpoint(
        totals.groupBy("year").agg(F.sum("total").alias("whole"))
    )
    preceding_total = to_wide_decimal(expr("running_total - total"))
    return skew_aware_join(ranked, yearly_totals, ["year"]).select(
        "year",
        "facility_id",
        "total",
        col("position").alias("place"),
        percent("running_total", "whole").alias("cumulative_pct"),
        (preceding_total * 100 < to_wide_decimal("whole") * core_pct).alias("is_core"),
    )
