"""Data quality checks to run on reports before relying on their totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    levenshtein,
    lit,
    nullif,
    row_number,
    sequence,
    when,
)

from epitally.functions.columns import text_array
from epitally.functions.labels import top_label_by_total, normalize_region_name
from epitally.functions.measures import percent_change, sum_or_zero
from epitally.operators.cleaning import aggregate_cells
from epitally.operators.slicing import filter_regions
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.scratch import checkpoint
from epitally.schema import SOURCE_COLUMN_MAPPING


def column_profile(
    raw_df: DataFrame, columns: Sequence[str] = tuple(SOURCE_COLUMN_MAPPING)
) -> DataFrame:
    """Return null, blank and distinct counts and the most frequent value for each of ``columns``.

    Values are compared as strings, and ties are broken by code point order.
    """
    column_name = coalesce(*(when(grouping(column) == 0, column) for column in columns))
    value = coalesce(*(col(column).cast("string") for column in columns))
    frequencies = (
        raw_df.groupingSets([[column] for column in columns], *columns)
        .agg(column_name.alias("column_name"), count("*").alias("n"))
        .select("column_name", value.alias("value"), "n")
    )
    # Add zero-count rows so that every column is profiled even when the input is empty.
    placeholder_rows = raw_df.sparkSession.range(1, numPartitions=1).select(
        explode(text_array(columns)), lit(None), lit(0)
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            expr("sum(IF(trim(value) = '', n, 0)) AS n_blank"),
            expr("count(value) AS n_distinct"),
            top_label_by_total("value", expr("IF(value IS NULL, NULL, n)")).alias(
                "top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.label AS top_value",
            "coalesce(top.total, 0) AS top_rows",
        )
    )


def measure_duplicate_inflation(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Measure how much duplicate rows inflate the total of each group that has duplicates."""
    return (
        df.groupBy("report_id", *by, "cases")
        .agg(count("*").alias("copies"))
        .groupBy(*by)
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_reports"),
            sum_or_zero(expr("cases * copies")).alias("total_all"),
            sum_or_zero("cases").alias("total_once"),
        )
        .filter("n_rows > n_reports")
        .withColumn("inflation_pct", percent_change("total_all", "total_once"))
    )


def match_region_names(
    df: DataFrame, register: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match raw region names to official ones by edit distance between normalized names.

    ``status`` is ``matched``, ``ambiguous`` if several candidates tie, or ``unmatched`` if none
    is within ``max_distance``. Each distinct raw name is compared once, and only with official
    names whose length allows a match.
    """
    raw_names = aggregate_cells(filter_regions(df), "region").select(
        col("region").alias("raw_name"),
        normalize_region_name("region").alias("tidy"),
        "n_rows",
        expr("coalesce(cases, 0) AS total_cases"),
    )
    length = F.length("official")
    official_names = register.select(
        "region", normalize_region_name("region").alias("official")
    ).withColumn(
        "length", explode(sequence(length - max_distance, length + max_distance))
    )
    distance = nullif(levenshtein("tidy", "official", max_distance), lit(-1))
    candidates = (
        skew_aware_join(
            raw_names.withColumn("length", F.length("tidy")),
            official_names,
            ["length"],
            "left",
        )
        .groupBy("raw_name", "n_rows", "total_cases", distance.alias("distance"))
        .agg(F.min("region").alias("region"), count("*").alias("n_names"))
    )
    distance_window = Window.partitionBy("raw_name").orderBy(asc_nulls_last("distance"))
    return (
        candidates.withColumn("place", row_number().over(distance_window))
        .filter("place = 1")
        .selectExpr(
            "raw_name",
            """CASE WHEN distance IS NULL THEN 'unmatched'
                    WHEN n_names > 1 THEN 'ambiguous'
                    ELSE 'matched' END AS status""",
            "IF(distance IS NOT NULL AND n_names = 1, region, NULL) AS region",
            "distance",
            "n_rows",
            "total_cases",
        )
    )


def count_outliers(
    df: DataFrame, min_reports: int = 10, mad_factor: float = 10
) -> DataFrame:
    """Return reports whose count is more than ``mad_factor`` MADs from their facility's median.

    The median absolute deviation (``mad``) is floored at 1 for the comparison. Both medians are
    exact and computed from a histogram of the facility's counts, so a facility with billions of
    reports reduces to a few hundred rows.
    """
    reports = df.select("report_id", "facility_id", "cases").dropna()
    histogram = (
        reports.distinct()
        .groupBy("facility_id", "cases")
        .agg(count("*").alias("n"))
        .withColumn("n_reports", F.sum("n").over(Window.partitionBy("facility_id")))
        .filter(col("n_reports") >= min_reports)
    )
    deviation = expr("abs(cases - median_cases)")
    histogram = _with_median(histogram, col("cases"), "median_cases")
    histogram = _with_median(histogram, deviation, "mad")
    outlier_counts = histogram.filter(deviation > mad_factor * expr("greatest(mad, 1)"))
    outlier_counts = checkpoint(
        outlier_counts.select("facility_id", "cases", "median_cases", "mad")
    )
    outlier_reports = skew_aware_join(reports, outlier_counts, ["facility_id", "cases"])
    return outlier_reports.select("report_id", *outlier_counts.columns).distinct()


def _with_median(histogram: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add each facility's median of ``value``, weighting each row by ``n`` out of ``n_reports``."""
    facility_window = Window.partitionBy("facility_id")
    cumulative_window = facility_window.orderBy(value, "cases").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_median_bin = expr("2 * reached >= n_reports AND 2 * (reached - n) <= n_reports")
    return (
        histogram.withColumn("reached", F.sum("n").over(cumulative_window))
        .withColumn(output_col, avg(when(is_median_bin, value)).over(facility_window))
        .drop("reached")
    )
