"""Queries that write tables and files, then read the output back and return it.

Each writes to ``out_dir``, which defaults to a new path in the session's shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally.functions.months import Period
from epitally.jobs import extracts, loading
from epitally.jobs.publishing import publish_csv, publish_table
from epitally.operators import disclosure, rollups
from epitally.operators.slicing import Regions
from epitally.plans import inputs
from epitally.plans.inputs import DEFAULT_REGIONS, DEFAULT_YEAR, RUN_DATE, STUDY_PERIOD
from epitally.scaling.scratch import new_scratch_path
from epitally.schema import DIMENSIONS
from epitally.sources import flat_files
from epitally.sources.tables import read_table_with_inferred_schema


def build_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all reports, with renamed columns and cleaned values, to a table partitioned by year."""
    raw_df = read_table_with_inferred_schema(spark, data_dir, "case_reports")
    return loading.build_clean_table(
        raw_df, out_dir or new_scratch_path(spark, "clean")
    ).read(loading.CASES_TABLE)


def csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all cleaned reports as spreadsheet-ready CSV."""
    reports_df = inputs.load_full_reports(spark, data_dir)
    path = flat_files.csv_export(reports_df, out_dir or new_scratch_path(spark, "csv"))
    return flat_files.read_csv_export(spark, path, reports_df.schema)


def json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, gzip: bool = True
) -> DataFrame:
    """Write all cleaned reports as JSON Lines, gzip-compressed by default."""
    reports_df = inputs.load_full_reports(spark, data_dir)
    path = flat_files.json_export(
        reports_df, out_dir or new_scratch_path(spark, "json"), gzip=gzip
    )
    return flat_files.read_json_export(spark, path, reports_df.schema)


def export_slice(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    regions: Regions = None,
    fmt: str = "csv",
    prefix: str = "cases",
    run_date: date | None = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a slice with a date-stamped name; defaults to the latest year, all regions and CSV."""
    reports_df = inputs.load_full_reports(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "extract")
    path = extracts.export_slice(
        reports_df, year, regions, out_dir, prefix, fmt, run_date
    )
    export_name = lit(path.rsplit("/", 1)[1]).alias("export_name")
    return extracts.READERS[fmt.lower()](spark, path, reports_df.schema).select(
        export_name, "*"
    )


def export_slice_csv(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    regions: Regions = DEFAULT_REGIONS,
    run_date: date | None = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a slice, by default the standard report's, as CSV with a date-stamped name."""
    return export_slice(
        spark, data_dir, year, regions, "csv", run_date=run_date, out_dir=out_dir
    )


def export_slice_json(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_PERIOD.last_year,
    regions: Regions = None,
    run_date: date | None = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one year, by default for all regions, as JSON Lines with a date-stamped name."""
    return export_slice(
        spark, data_dir, year, regions, "json", run_date=run_date, out_dir=out_dir
    )


def export_all_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV extract for each year and official region, plus a manifest of the extracts."""
    reports_df = inputs.load_full_reports(spark, data_dir)
    register = inputs.load_region_register(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "extracts")
    return extracts.export_all_slices(reports_df, register, out_dir).drop("folder")


def case_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cube of case totals by year, region, age band and sex, including all subtotals."""
    cube = rollups.build_case_cube(inputs.load_cells(spark, data_dir, *DIMENSIONS))
    return publish_table(cube, out_dir or new_scratch_path(spark, "cube"), "cube")


def _load_official_cells(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    cells = inputs.load_cells(spark, data_dir, *DIMENSIONS)
    return disclosure.build_official_cells(
        cells, inputs.load_region_register(spark, data_dir), period
    )


def _publish_release(release: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_scratch_path(release.sparkSession, "release")
    # Official regions are never null, so a null read back from CSV must have been an empty string.
    return publish_csv(release, out_dir, "release").fillna({"region": ""})


def small_cell_release(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish yearly totals by region, age band and sex as CSV, suppressing counts from 1 to 4."""
    release = disclosure.suppress_small_cells(
        _load_official_cells(spark, data_dir, period)
    )
    return _publish_release(release, out_dir)


def complementary_suppression(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish yearly totals and subtotals, suppressed so subtraction cannot reveal small counts."""
    release = disclosure.suppress_with_subtotals(
        _load_official_cells(spark, data_dir, period)
    )
    return _publish_release(release, out_dir)
