"""Monthly reporting completeness, to distinguish a drop in cases from missing reports.

Each facility's reports are pre-aggregated to one bit or sum per month before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    expr,
    isnotnull,
    sort_array,
    struct,
    to_date,
    when,
    year,
)

from epitally.functions.measures import percent
from epitally.functions.months import Period, has_month

_IS_OPEN_SQL = """(opened_on IS NULL OR opened_on <= month_start)
    AND (closed_on IS NULL OR closed_on >= last_day(month_start))"""


def _filter_reports_to_period(df: DataFrame, period: Period) -> DataFrame:
    in_period_df = df.filter(isnotnull("facility_id") & period.holds_report())
    return in_period_df.withColumn("month_no", period.month_no())


def reporting_completeness(
    df: DataFrame, facilities_df: DataFrame, period: Period, due_day: int = 10
) -> DataFrame:
    """Count expected, reporting and on-time facilities per region and month.

    A facility is expected to report if it was open for the entire month. A report is on time if
    submitted by the end of ``due_day`` in the following month.
    """
    due_date = date_add(period.month_start(expr("month_no + 1")), due_day - 1)
    month_if_on_time = when(to_date("submitted_at") <= due_date, col("month_no"))
    reported_months_df = (
        _filter_reports_to_period(df, period)
        .groupBy("facility_id")
        .agg(
            period.month_set("month_no").alias("reported"),
            period.month_set(month_if_on_time).alias("on_time"),
        )
    )
    return (
        facilities_df.join(reported_months_df, "facility_id", "left")
        .withColumn("month_no", explode(period.all_months()))
        .withColumn("month_start", period.month_start("month_no"))
        .filter(_IS_OPEN_SQL)
        .groupBy("region", "month_start")
        .agg(
            count("*").alias("n_expected"),
            count_if(has_month("reported", "month_no")).alias("n_reported"),
            count_if(has_month("on_time", "month_no")).alias("n_on_time"),
        )
        .withColumn("reported_pct", percent("n_reported", "n_expected"))
    )


def find_reporting_gaps(
    df: DataFrame, period: Period, min_months: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_months`` missing months between a facility's reported months."""
    reported_months = F.filter(
        period.all_months(), lambda month: has_month("reported", month)
    )
    return (
        _filter_reports_to_period(df, period)
        .groupBy("facility_id")
        .agg(period.month_set("month_no").alias("reported"))
        .select("facility_id", reported_months.alias("months"))
        .selectExpr("*", "posexplode(months) AS (place, stopped)")
        .selectExpr(
            "facility_id", "stopped", "get(months, place + 1) - stopped - 1 AS n_months"
        )
        .filter(col("n_months") >= min_months)
        .select(
            "facility_id",
            period.month_start(expr("stopped + 1")).alias("first_missing"),
            period.month_start(expr("stopped + n_months")).alias("last_missing"),
            "n_months",
        )
    )


def missed_cases(df: DataFrame, facilities_df: DataFrame, period: Period) -> DataFrame:
    """Return reported cases and imputed missed cases per region and year.

    A month in which an open facility did not report is linearly interpolated between its nearest
    reported months on either side. If only one exists its value is used, and if neither exists the
    estimate is 0. Null and negative counts are treated as missing reports.
    """
    point = struct("month_no", "value")
    series_df = (
        _filter_reports_to_period(df.filter("cases >= 0"), period)
        .groupBy("facility_id", "month_no")
        .agg(F.sum("cases").alias("value"))
        .groupBy("facility_id")
        .agg(sort_array(collect_list(point)).alias("points"))
    )
    # Each segment spans (previous reported month, next reported month], or ends at a period bound.
    segment_sql = f"sequence(coalesce(a.month_no, -1) + 1, coalesce(z.month_no, {period.n_months}))"
    interpolation_sql = "a.value + (month_no - a.month_no) / (z.month_no - a.month_no) * (z.value - a.value)"
    estimate_sql = (
        f"IF(is_reported, 0, coalesce({interpolation_sql}, a.value, z.value, 0))"
    )
    return (
        facilities_df.join(series_df, "facility_id", "left")
        .withColumn("i", expr("explode(sequence(0, coalesce(array_size(points), 0)))"))
        .withColumns({"a": expr("get(points, i - 1)"), "z": expr("get(points, i)")})
        .withColumn("month_no", explode(expr(segment_sql)))
        .withColumn("month_start", period.month_start("month_no"))
        .withColumn("is_reported", expr("month_no <=> z.month_no"))
        .filter(f"month_no < {period.n_months} AND (is_reported OR {_IS_OPEN_SQL})")
        .groupBy("region", year("month_start").alias("year"))
        .agg(
            expr("count_if(is_reported) AS n_reported"),
            expr("count_if(NOT is_reported) AS n_missing"),
            expr("sum(IF(is_reported, z.value, 0)) AS reported_cases"),
            expr(f"sum({estimate_sql}) AS missed_cases"),
        )
        .withColumn("adjusted_cases", expr("reported_cases + missed_cases"))
    )
