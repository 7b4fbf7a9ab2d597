"""Queries that fit a model to the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.months import Period
from epitally.jobs.publishing import publish_table
from epitally.models import (
    allocation,
    correction_risk,
    profiles,
    rate_model,
    scan,
    trends,
)
from epitally.operators.slicing import filter_selectable_rows
from epitally.plans import inputs
from epitally.plans.inputs import STUDY_PERIOD
from epitally.scaling.scratch import new_scratch_path


def allocate_unknown_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate cases of unknown age or sex to the known age-sex groups, per year and region."""
    reports_df = filter_selectable_rows(inputs.reports(spark, data_dir))
    return allocation.allocate_unknown_cases(reports_df, ["year", "region"])


def fit_facility_trends(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit a linear trend to each facility's monthly cases."""
    return trends.facility_trends(inputs.reports(spark, data_dir), period)


def forecast_monthly_cases(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Forecast one month ahead for each region, backtested on the last year of the period."""
    return trends.forecast_monthly_totals(
        inputs.load_monthly_totals(spark, data_dir, period), period.last_year
    )


def nowcast_recent_months(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Nowcast final totals for recent months from reports received and typical reporting delays."""
    return trends.nowcast(inputs.reports(spark, data_dir), period)


def fit_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mutually adjusted effects of year, age band, sex and province on case rates."""
    population = inputs.load_population(spark, data_dir)
    register = inputs.load_region_register(spark, data_dir)
    return rate_model.fit_rate_model(
        inputs.reports(spark, data_dir), population, register
    )


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters of neighbouring regions and months with excess cases, with their p-values."""
    population = inputs.load_population(spark, data_dir)
    borders = inputs.load_borders(spark, data_dir)
    return scan.space_time_scan(inputs.reports(spark, data_dir), population, borders)


def cluster_facility_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign facilities to four clusters by age-sex profile and write each cluster's mean profile."""
    clustered = profiles.cluster_profiles(
        profiles.facility_profiles(inputs.reports(spark, data_dir))
    )
    out_dir = out_dir or new_scratch_path(spark, "profiles")
    publish_table(profiles.mean_profiles(clustered), out_dir, "mean_profiles")
    return clustered.drop("profile")


def predict_corrections(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_PERIOD.last_year,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save a correction risk model on data before ``year``, then score later reports."""
    reports_df = inputs.reports(spark, data_dir)
    corrections = inputs.load_corrections(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "risk-model")
    correction_risk.train(reports_df, corrections, until=date(year, 1, 1)).save(out_dir)
    model = correction_risk.RiskModel.load(spark, out_dir)
    scored = model.score(
        reports_df.filter(f"submitted_at >= TIMESTAMP_NTZ '{year:04d}-01-01'")
    )
    return correction_risk.mark_corrected(
        scored.select("report_id", "risk"), corrections
    )
