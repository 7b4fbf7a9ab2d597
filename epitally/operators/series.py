"""Monthly time series per official region, with outbreak and level shift detection.

:func:`compute_monthly_totals` returns one row per region and month, which is the input to the
other operators.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    row_number,
    stddev_samp,
    when,
    year,
)

from epitally.functions.measures import to_wide_decimal, percent_change
from epitally.functions.months import Period
from epitally.operators.rates import with_total_cases


def region_month_window() -> WindowSpec:
    """Return a window partitioned by region and ordered by month."""
    return Window.partitionBy("region").orderBy("month_no")


def compute_monthly_totals(
    df: DataFrame, register: DataFrame, period: Period
) -> DataFrame:
    """Compute the ``total`` per official region and month of the period, filling gaps with 0."""
    reports = df.filter(period.holds_report()).withColumn("month_no", period.month_no())
    calendar = register.select("region", explode(period.all_months()).alias("month_no"))
    return with_total_cases(calendar, reports, ["region", "month_no"]).select(
        "region",
        "month_no",
        period.month_start("month_no").alias("month_start"),
        col("total_cases").alias("total"),
    )


def compute_running_totals(monthly: DataFrame) -> DataFrame:
    """Compute year-to-date and rolling 12-month totals and each month's year-over-year change."""
    ytd_window = Window.partitionBy("region", year("month_start")).orderBy("month_no")
    rolling_12m_total = F.sum("total").over(region_month_window().rowsBetween(-11, 0))
    return monthly.select(
        "region",
        "month_start",
        "total",
        F.sum("total").over(ytd_window).alias("year_to_date"),
        when(expr("month_no >= 11"), rolling_12m_total).alias("last_12"),
        percent_change("total", lag("total", 12).over(region_month_window())).alias(
            "change_pct"
        ),
    )


def detect_outbreaks(
    monthly: DataFrame, lookback_months: int = 12, sigmas: int = 3, min_cases: int = 5
) -> DataFrame:
    """Return months more than ``sigmas`` standard deviations above the trailing mean.

    The mean and standard deviation are computed over the preceding ``lookback_months``.
    """
    baseline_window = region_month_window().rowsBetween(-lookback_months, -1)
    total = to_wide_decimal("total")
    rolling_stats = monthly.withColumns(
        {
            "baseline": avg("total").over(baseline_window),
            "deviation": stddev_samp("total").over(baseline_window),
            "sum": F.sum(total).over(baseline_window),
            "squares": F.sum(total * total).over(baseline_window),
        }
    )
    # Compare in exact integer arithmetic so that a total equal to the threshold is never flagged.
    scaled_excess = total * lookback_months - col("sum")
    scaled_variance = col("squares") * lookback_months - expr("sum * sum")
    exceeds_threshold = (scaled_excess > 0) & (
        scaled_excess * scaled_excess * (lookback_months - 1)
        > scaled_variance * (sigmas**2 * lookback_months)
    )
    is_eligible = (col("month_no") >= lookback_months) & (col("total") >= min_cases)
    return rolling_stats.filter(is_eligible & exceeds_threshold).select(
        "region",
        "month_start",
        "total",
        "baseline",
        (col("baseline") + sigmas * col("deviation")).alias("threshold"),
    )


def detect_level_shifts(monthly: DataFrame, min_months: int = 6) -> DataFrame:
    """Find the least-squares change point that splits each region's series into two levels.

    Both segments have at least ``min_months`` months. Ties go to the earliest month, and a constant
    series produces no row.
    """
    region_window = Window.partitionBy("region")
    sum_before = F.sum("total").over(
        region_month_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_splits = monthly.select(
        "region",
        col("month_start").alias("shift_month"),
        col("month_no").alias("n_before"),
        (count("*").over(region_window) - col("month_no")).alias("n_after"),
        sum_before.alias("before"),
        (F.sum("total").over(region_window) - sum_before).alias("after"),
        (F.min("total").over(region_window) < F.max("total").over(region_window)).alias(
            "varies"
        ),
    ).filter(col("varies") & (least("n_before", "n_after") >= min_months))
    # Minimizing the within-segment sum of squares maximizes the between-segment sum of squares.
    # Decimal arithmetic preserves exact ties.
    contrast = to_wide_decimal("before") * col("n_after") - to_wide_decimal(
        "after"
    ) * col("n_before")
    split_score = contrast * contrast / expr("n_before * n_after")
    return (
        candidate_splits.withColumn(
            "place",
            row_number().over(region_window.orderBy(split_score.desc(), "n_before")),
        )
        .filter("place = 1")
        .selectExpr(
            "region",
            "shift_month",
            "before / n_before AS mean_before",
            "after / n_after AS mean_after",
        )
    )
