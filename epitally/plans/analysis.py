"""Analytical queries across slices: rollups, rankings, rates, time series and spatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.months import Period
from epitally.operators import (
    estimates,
    geography,
    hierarchy,
    rankings,
    rates,
    rollups,
    series,
)
from epitally.operators.slicing import filter_selectable_rows
from epitally.plans import inputs
from epitally.plans.inputs import DEFAULT_YEAR, STUDY_PERIOD
from epitally.schema import DIMENSIONS


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly cases by region, province and overall, with each row's share of its parent."""
    register = inputs.load_region_register(spark, data_dir)
    return rollups.province_rollup(inputs.reports(spark, data_dir), register)


def age_sex_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an age-by-sex crosstab per year and region, with one column per age band."""
    cells = filter_selectable_rows(inputs.load_cells(spark, data_dir, *DIMENSIONS))
    return rollups.build_age_crosstab(cells, ["year", "region", "sex"])


def productive_age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether most cases are of working age (15 to 49) in each year and region."""
    cells = filter_selectable_rows(
        inputs.load_cells(spark, data_dir, "year", "region", "age_band")
    )
    return rollups.compute_working_age_share(cells, ["year", "region"])


def surge_contributions(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the contribution of each region, age band and sex to the year-over-year change."""
    return rollups.compute_change_contributions(
        inputs.load_cells(spark, data_dir, *DIMENSIONS), year - 1, year
    )


def preview_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's age distribution from a 10% sample."""
    return estimates.estimate_age_totals(inputs.reports(spark, data_dir))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank official regions by cases in each year, with their share and change in rank."""
    register = inputs.load_region_register(spark, data_dir)
    return rankings.region_ranking(inputs.reports(spark, data_dir), register)


def top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five facilities by reported cases for each year and region."""
    facilities = inputs.load_facilities(spark, data_dir)
    return rankings.get_top_facilities(inputs.reports(spark, data_dir), facilities)


def burden_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all facilities by yearly cases and flag the top ones that account for 80% of cases."""
    return rankings.burden_concentration(inputs.reports(spark, data_dir))


def facility_network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each facility's own cases and those of its descendants in the supervision hierarchy."""
    facilities = inputs.load_facilities(spark, data_dir)
    return hierarchy.compute_network_totals(inputs.reports(spark, data_dir), facilities)


def case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per 100,000 residents for every region and year."""
    return rates.compute_case_rates(
        inputs.reports(spark, data_dir), inputs.load_population(spark, data_dir)
    )


def standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-sex standardised rates and observed vs. expected cases per region and year."""
    cells = inputs.load_cells(spark, data_dir, *DIMENSIONS)
    return rates.standardised_rates(cells, inputs.load_population(spark, data_dir))


def monthly_series(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build a gap-filled monthly series per region, with running totals and year-over-year change."""
    return series.compute_running_totals(
        inputs.load_monthly_totals(spark, data_dir, period)
    )


def outbreak_signals(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Detect months in which a region's cases are well above its trailing 12-month baseline."""
    return series.detect_outbreaks(inputs.load_monthly_totals(spark, data_dir, period))


def find_level_shifts(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find the month of the strongest level shift in each region's cases."""
    return series.detect_level_shifts(
        inputs.load_monthly_totals(spark, data_dir, period)
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of neighbouring regions with high case rates in each month."""
    population = inputs.load_population(spark, data_dir)
    borders = inputs.load_borders(spark, data_dir)
    return geography.find_hotspot_clusters(
        inputs.reports(spark, data_dir), population, borders
    )


def smooth_region_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly rates for maps, spatially smoothed over neighbouring regions."""
    population = inputs.load_population(spark, data_dir)
    borders = inputs.load_borders(spark, data_dir)
    return geography.smooth_rates(inputs.reports(spark, data_dir), population, borders)
