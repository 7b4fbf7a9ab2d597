"""Queries that apply corrections to case reports and track their version history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.months import Period
from epitally.jobs.corrections import CorrectedTable
from epitally.jobs.publishing import publish_table
from epitally.operators import versions
from epitally.plans import inputs
from epitally.plans.inputs import STUDY_PERIOD
from epitally.scaling.scratch import new_scratch_path


def merge_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the reports, merge the corrections into them and return the resulting table."""
    table = CorrectedTable(
        spark, out_dir or new_scratch_path(spark, "corrected"), keep_totals=False
    )
    table.add_reports(inputs.reports(spark, data_dir))
    table.add_corrections(inputs.load_corrections(spark, data_dir))
    return table.reports()


def refresh_cell_totals(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_PERIOD.last_year,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the report totals and update them incrementally with two batches of corrections.

    The first batch contains the corrections made before ``year``; the second contains the rest.
    """
    table = CorrectedTable(spark, out_dir or new_scratch_path(spark, "corrected"))
    table.add_reports(inputs.reports(spark, data_dir))
    corrections = inputs.load_corrections(spark, data_dir)
    is_first_batch = F.year("corrected_at") < year
    table.add_corrections(corrections.filter(is_first_batch))
    table.add_corrections(corrections.filter(~is_first_batch))
    return table.totals()


def report_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each corrected report with its validity interval (SCD Type 2)."""
    corrections = inputs.load_corrections(spark, data_dir)
    history = versions.report_history(inputs.reports(spark, data_dir), corrections)
    return publish_table(
        history, out_dir or new_scratch_path(spark, "history"), "history"
    )


def totals_as_known(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute yearly totals as of the end of each quarter in the period and the following year."""
    first_as_of = date(period.first_year, 4, 1)
    last_as_of = date(period.last_year + 2, 1, 1)
    corrections = inputs.load_corrections(spark, data_dir)
    return versions.compute_point_in_time_totals(
        inputs.reports(spark, data_dir), corrections, first_as_of, last_as_of
    )
