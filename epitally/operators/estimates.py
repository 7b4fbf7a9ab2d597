"""Sampling and approximate aggregations, for when exact results are not required."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    percentile_approx,
    row_number,
)

from epitally.functions.months import Period, to_wall_clock_seconds
from epitally.operators.slicing import filter_regions, filter_selectable_rows
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.scratch import checkpoint

_DELAY_PERCENTILES = (50, 90, 99)


def draw_audit_sample(
    df: DataFrame, register_df: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of ``size`` reports per year and official region, with ``weight``.

    Selects the reports with the lowest hash of their id (``ticket``), so the sample depends on
    ``seed`` but not on row order or duplicates. A per-stratum histogram of hash bit lengths gives
    an upper bound on the selected hashes, so only a few candidates need to be sorted.
    """
    stratum_keys = ["year", "region"]
    hashed_df = (
        filter_selectable_rows(df)
        .withColumn(
            "ticket", expr(f"shiftrightunsigned(xxhash64({seed:d}, report_id), 1)")
        )
        .selectExpr(
            "report_id",
            *stratum_keys,
            "cases",
            "ticket",
            "int(log2(ticket + 1D)) AS bits",
        )
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    n_shorter_hashes = F.sum("n").over(stratum_window.orderBy("bits")) - col("n")
    candidate_buckets_df = (
        hashed_df.groupBy(*stratum_keys, "bits")
        .agg(count_distinct("report_id").alias("n"))
        .withColumns(
            {
                "stratum_size": F.sum("n").over(stratum_window),
                "n_shorter": n_shorter_hashes,
            }
        )
        .filter(col("n_shorter") < size)
        .join(register_df.select("region"), "region")
    )
    return (
        skew_aware_join(
            hashed_df, checkpoint(candidate_buckets_df), [*stratum_keys, "bits"]
        )
        .distinct()
        .withColumn(
            "draw", row_number().over(stratum_window.orderBy("ticket", "report_id"))
        )
        .filter(col("draw") <= size)
        .select(
            "report_id",
            *stratum_keys,
            "cases",
            "stratum_size",
            greatest(col("stratum_size") / size, lit(1.0)).alias("weight"),
        )
    )


def estimate_age_totals(
    df: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return an ``estimate`` of cases per year and age band from a random sample of rows."""
    valid_df = (
        filter_selectable_rows(df)
        .filter("cases IS NOT NULL")
        .select("year", "age_band", "cases")
    )
    return (
        valid_df.sample(fraction=1 / downsample_factor, seed=seed)
        .groupBy("year", "age_band")
        .agg(
            count("*").alias("n_sampled"),
            (F.sum("cases") * downsample_factor).alias("estimate"),
        )
    )


def compute_delay_quantiles(
    df: DataFrame, period: Period, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the median, 90th and 99th percentile reporting delay per year and region.

    The delay is measured in whole seconds from the end of the reported month to submission. Each
    task emits a bounded-size quantile sketch, with a relative rank error of at most ``rank_error``.
    """
    month_end = period.month_start(period.month_no() + 1)
    delay = to_wall_clock_seconds("submitted_at") - to_wall_clock_seconds(month_end)
    probabilities = [percentile / 100 for percentile in _DELAY_PERCENTILES]
    quantiles = percentile_approx("delay", probabilities, round(1 / rank_error))
    return (
        filter_regions(df.filter(period.holds_report()))
        .withColumn("delay", delay)
        .groupBy("year", "region")
        .agg(count("*").alias("n_rows"), quantiles.alias("delays"))
        .selectExpr(
            "* EXCEPT (delays)",
            *(f"delays[{i}] AS p{p}_seconds" for i, p in enumerate(_DELAY_PERCENTILES)),
        )
    )
