"""Trend lines, forecasts and nowcasts of monthly cases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    median,
    month,
    when,
)

from epitally.functions.months import Period
from epitally.operators.series import region_month_window
from epitally.operators.slicing import filter_regions
from epitally.scaling.scratch import checkpoint

_ROUNDING_TOLERANCE = 1e-9
_MIN_SEASONAL_FACTOR = 0.1


def facility_trends(df: DataFrame, period: Period, min_months: int = 6) -> DataFrame:
    """Fit a least-squares line to each facility's monthly cases, using only reported months.

    ``slope`` is in cases per month and ``intercept`` is the fitted value for the period's first
    month. ``r_squared`` is null if the monthly totals are constant.
    """

    def regression_stat(function_name: str) -> Column:
        value = expr(f"{function_name}(total, month_no)")
        return when(F.abs(value) < _ROUNDING_TOLERANCE, 0.0).otherwise(value)

    return (
        df.filter(period.holds_report())
        .filter("facility_id IS NOT NULL AND cases IS NOT NULL")
        .groupBy("facility_id", period.month_no().alias("month_no"))
        .agg(F.sum("cases").alias("total"))
        .groupBy("facility_id")
        .agg(
            count("*").alias("n_months"),
            regression_stat("regr_slope").alias("slope"),
            regression_stat("regr_intercept").alias("intercept"),
            when(expr("min(total) < max(total)"), regression_stat("regr_r2")).alias(
                "r_squared"
            ),
        )
        .filter(col("n_months") >= min_months)
    )


def forecast_monthly_totals(
    monthly_df: DataFrame, year: int, lookback_months: int = 6
) -> DataFrame:
    """Return the one-month-ahead ``forecast`` and ``actual`` total per region and month of ``year``.

    ``monthly_df`` comes from :func:`~epitally.operators.series.compute_monthly_totals`. A forecast
    is the region's level times the month's seasonal factor. The seasonal factor is the median, over
    prior years, of the ratio of that month's all-region total to the year's median monthly total.
    The level is the trimmed mean (excluding the highest and lowest values) of the previous
    ``lookback_months`` deseasonalized totals. Both are robust to a single mistyped count.
    """
    pooled_total = F.sum("total").over(Window.partitionBy("month_no"))
    yearly_median = median("pooled").over(
        Window.partitionBy("region", F.year("month_start"))
    )
    prior_ratio = expr(
        f"IF(year(month_start) < {year:d} AND usual > 0, pooled / usual, NULL)"
    )
    seasonal_factor = median(prior_ratio).over(
        Window.partitionBy("region", month("month_start"))
    )
    recent_values = collect_list(expr("total / season")).over(
        region_month_window().rowsBetween(-lookback_months, -1)
    )
    trimmed_sql = (
        "IF(size(recent) > 2, slice(sort_array(recent), 2, size(recent) - 2), recent)"
    )
    level_sql = (
        "try_divide(aggregate(kept, 0D, (sum, value) -> sum + value), size(kept))"
    )
    return (
        monthly_df.withColumn("pooled", pooled_total)
        .repartition("region")
        .withColumn("usual", yearly_median)
        .withColumn(
            "season",
            greatest(coalesce(seasonal_factor, lit(1.0)), lit(_MIN_SEASONAL_FACTOR)),
        )
        .withColumn("recent", recent_values)
        .filter(F.year("month_start") == year)
        .withColumn("kept", expr(trimmed_sql))
        .selectExpr(
            "region",
            "month_start",
            "total AS actual",
            f"greatest({level_sql} * season, 0) AS forecast",
        )
    )


def nowcast(df: DataFrame, period: Period) -> DataFrame:
    """Estimate final totals for January to November of the period's last year, as of year end.

    ``completeness`` is estimated from prior years: of the cases submitted within twelve months, the
    fraction submitted within a given lag. The nowcast is ``known_cases`` / ``completeness``.
    """
    last_year = period.last_year
    lag_sql = "(year(submitted_at) - year) * 12 + month(submitted_at) - report_month"
    received_df = checkpoint(
        filter_regions(df.filter(period.holds_report()))
        .filter(
            f"cases > 0 AND submitted_at < make_timestamp_ntz({last_year + 1}, 1, 1, 0, 0, 0)"
        )
        .groupBy(
            expr(f"IF(year = {last_year}, region, NULL) AS region"),
            expr(f"IF(year = {last_year}, report_month, {lag_sql}) AS months"),
        )
        .agg(F.sum("cases").alias("cases"))
    )
    completeness_df = (
        received_df.filter("region IS NULL AND months <= 12")
        .withColumn("report_month", expr("explode(sequence(1, 11))"))
        .groupBy("report_month")
        .agg(
            expr(
                "sum(IF(months <= 12 - report_month, cases, 0)) / sum(cases) AS completeness"
            )
        )
    )
    return (
        received_df.filter("region IS NOT NULL AND months <= 11")
        .selectExpr("region", "months AS report_month", "cases AS known_cases")
        .join(completeness_df, "report_month", "left")
        .selectExpr(
            "region",
            "report_month",
            "known_cases",
            "completeness",
            "try_divide(known_cases, completeness) AS nowcast",
        )
    )
