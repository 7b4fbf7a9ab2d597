"""Data quality queries: value profiling, file validation and reporting completeness."""

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.months import Period
from epitally.jobs.loading import quarantine_lines
from epitally.operators import attendance, estimates, intake, quality
from epitally.plans import inputs
from epitally.plans.inputs import STUDY_PERIOD
from epitally.scaling.scratch import new_scratch_path
from epitally.sources.deliveries import from_numbered_lines
from epitally.sources.tables import read_table


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid CSV lines, quarantine the rest and return the quarantined lines with reasons."""
    deliveries = from_numbered_lines(read_table(spark, data_dir, "csv_lines"))
    _, quarantined = quarantine_lines(
        deliveries, out_dir or new_scratch_path(spark, "validated")
    )
    return quarantined


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered CSV file."""
    return intake.infer_column_types(
        from_numbered_lines(read_table(spark, data_dir, "csv_lines"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five source columns: null, blank and distinct counts, and the mode."""
    return quality.column_profile(read_table(spark, data_dir, "case_reports"))


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate reports inflate the total for each year and region."""
    return quality.measure_duplicate_inflation(
        inputs.reports(spark, data_dir), ["year", "region"]
    )


def match_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each region spelling to the most likely official region, with its case count."""
    register = inputs.load_region_register(spark, data_dir)
    return quality.match_region_names(inputs.reports(spark, data_dir), register)


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose count is an outlier for their facility, suggesting a data entry error."""
    return quality.count_outliers(inputs.reports(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 20 reports per year and official region."""
    return estimates.draw_audit_sample(
        inputs.reports(spark, data_dir), inputs.load_region_register(spark, data_dir)
    )


def reporting_completeness(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the reporting and on-time rates of open facilities per region and month."""
    facilities = inputs.load_facilities(spark, data_dir)
    return attendance.reporting_completeness(
        inputs.reports(spark, data_dir), facilities, period
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find reporting gaps of three or more months after which the facility resumed reporting."""
    return attendance.find_reporting_gaps(inputs.reports(spark, data_dir), period)


def estimate_missed_cases(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Estimate yearly cases per region, including imputed cases for non-reporting facilities."""
    facilities = inputs.load_facilities(spark, data_dir)
    return attendance.missed_cases(inputs.reports(spark, data_dir), facilities, period)


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute approximate quantiles of the reporting delay per year and region."""
    return estimates.compute_delay_quantiles(inputs.reports(spark, data_dir), period)
