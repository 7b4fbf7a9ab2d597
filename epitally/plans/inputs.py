"""Input table loaders and default query parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.months import Period
from epitally.operators.cleaning import prepare, prepare_cells
from epitally.operators.series import compute_monthly_totals
from epitally.sources.tables import read_table, read_table_with_inferred_schema

# Defaults for the standard report: year, regions, study period and the run date on its extracts.
DEFAULT_YEAR = 2022
DEFAULT_REGIONS = (
    "KOTA ARVENDRA",
    "KABUPATEN BELUMIRAZ",
    "KABUPATEN CORISOVAN",
    "KOTA DAVUTAVIR",
    "KABUPATEN ELZOLUNEK",
)
STUDY_PERIOD = Period(2019, 2023)
RUN_DATE = date(2024, 1, 31)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the case reports."""
    return prepare(read_table(spark, data_dir, "case_reports"))


def load_full_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the case reports, inferring the schema to keep every source column."""
    return prepare(read_table_with_inferred_schema(spark, data_dir, "case_reports"))


def load_cells(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Load the case reports pre-aggregated by ``keys``."""
    return prepare_cells(read_table(spark, data_dir, "case_reports"), *keys)


def load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the corrections."""
    return prepare(read_table(spark, data_dir, "case_corrections"))


def load_region_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register of official regions."""
    return read_table(spark, data_dir, "region_register")


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the population estimates."""
    return read_table(spark, data_dir, "region_population")


def load_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the region adjacency table."""
    return read_table(spark, data_dir, "region_borders")


def load_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reporting facilities (clinics and hospitals)."""
    return read_table(spark, data_dir, "facilities")


def load_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log of users' dashboard filter selections."""
    return read_table(spark, data_dir, "dashboard_requests")


def load_monthly_totals(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    """Load the case totals for every official region and every month in ``period``."""
    return compute_monthly_totals(
        reports(spark, data_dir), load_region_register(spark, data_dir), period
    )
