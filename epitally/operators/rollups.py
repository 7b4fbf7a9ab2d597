"""Cubes, rollups and crosstabs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from epitally.functions.measures import percent, sum_or_zero
from epitally.operators.aggregates import compute_marginal_totals
from epitally.operators.cleaning import aggregate_cells
from epitally.operators.slicing import filter_regions, filter_selectable_rows
from epitally.scaling.scratch import checkpoint
from epitally.schema import AGE_ORDER, DIMENSIONS, UNMATCHED, WORKING_AGE_BANDS

# Crosstab column name for each official age band, youngest first.
AGE_COLUMNS = (
    "age_0_4",
    "age_5_14",
    "age_15_19",
    "age_20_24",
    "age_25_49",
    "age_50_up",
)


def build_case_cube(cells: DataFrame) -> DataFrame:
    """Compute totals for all 16 grouping sets of year, region, age band and sex.

    ``rolled_up`` distinguishes subtotals from null labels: it is a bitmask with 8, 4, 2 and 1 set
    for the respective rolled-up dimensions. The input is pre-aggregated by all four, so the cube
    never expands report-level rows.
    """
    return (
        filter_regions(cells)
        .cube(*DIMENSIONS)
        .agg(
            expr("CAST(grouping_id() AS INT) AS rolled_up"),
            expr("sum(n_rows) AS n_rows"),
            expr("sum(cases) AS total"),
            expr("count(DISTINCT region) AS n_regions"),
        )
        .select("rolled_up", *DIMENSIONS, "n_rows", "total", "n_regions")
    )


def province_rollup(df: DataFrame, register: DataFrame) -> DataFrame:
    """Roll up yearly cases by ``tier`` (region, province, all), with the share of the parent."""
    rollup_df = (
        aggregate_cells(filter_selectable_rows(df), "year", "region")
        .join(register.select("region", "province"), "region", "left")
        .fillna({"province": UNMATCHED})
        .groupingSets(
            [("year", "province", "region"), ("year", "province"), ("year",)],
            "year",
            "province",
            "region",
        )
        .agg(
            expr("decode(grouping_id(), 0, 'region', 1, 'province', 'all') AS tier"),
            sum_or_zero("cases").alias("total_cases"),
        )
    )
    parent_window = Window.partitionBy(
        "year", "tier", expr("IF(tier = 'region', province, NULL)")
    )
    share = percent("total_cases", F.sum("total_cases").over(parent_window))
    return rollup_df.select(
        "year",
        "tier",
        "province",
        "region",
        "total_cases",
        when(expr("tier != 'all'"), share).alias("pct_of_parent"),
    )


def build_age_crosstab(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot cases into one column per official age band, plus ``age_other`` and a total."""
    age_band = col("age_band")
    is_official = coalesce(age_band.isin(*AGE_ORDER), lit(False))
    conditions = {
        name: age_band == label
        for name, label in zip(AGE_COLUMNS, AGE_ORDER, strict=True)
    }
    conditions["age_other"] = ~is_official
    cases = col("cases")
    return df.groupBy(*by).agg(
        *(
            sum_or_zero(when(condition, cases)).alias(name)
            for name, condition in conditions.items()
        ),
        sum_or_zero(cases).alias("total_cases"),
    )


def compute_working_age_share(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of cases aged 15 to 49 and flag whether they are the majority."""
    working_age_cases = when(col("age_band").isin(*WORKING_AGE_BANDS), col("cases"))
    return (
        df.groupBy(*by)
        .agg(
            sum_or_zero("cases").alias("total_cases"),
            sum_or_zero(working_age_cases).alias("productive_cases"),
        )
        .withColumn("pct", percent("productive_cases", "total_cases"))
        .withColumn("is_majority", expr("pct > 50"))
    )


def compute_change_contributions(
    df: DataFrame, from_year: int, to_year: int
) -> DataFrame:
    """Compute the contribution of each region, age band and sex to the change between two years."""
    year, cases = col("year"), col("cases")
    comparison_df = filter_regions(
        df.filter(year.isin(from_year, to_year))
    ).withColumns(
        {
            "total_before": when(year == from_year, cases),
            "total_after": when(year == to_year, cases),
        }
    )
    deltas = checkpoint(
        compute_marginal_totals(
            comparison_df, [], measures=["total_before", "total_after"]
        )
        .fillna(0)
        .withColumn("delta", expr("total_after - total_before"))
    )
    # The deltas of any single dimension sum to the total change.
    total_change = deltas.filter("dimension = 'sex'").agg(F.sum("delta")).scalar()
    return deltas.withColumn("pct_of_change", try_divide("delta", total_change) * 100)
