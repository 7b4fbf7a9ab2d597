"""Reporting queries: cleaning, filter options, slices, metrics, chart data and insights."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import aggregates, choices, cleaning, insights, reports, slicing
from epitally.operators.slicing import Regions, filter_selectable_rows
from epitally.plans import inputs
from epitally.plans.inputs import DEFAULT_REGIONS, DEFAULT_YEAR
from epitally.scaling.scratch import checkpoint
from epitally.schema import DIMENSIONS
from epitally.sources.tables import read_table, read_table_with_inferred_schema

_SLICE_KEYS = ("year", "region")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the source columns to their analysis names, leaving values unchanged."""
    return cleaning.rename_columns(
        read_table_with_inferred_schema(spark, data_dir, "case_reports")
    )


def normalize_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw age label with its normalised value, the rule applied and its totals."""
    return cleaning.audit_age_labels(read_table(spark, data_dir, "case_reports"))


def filter_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the cleaned reports for the given year."""
    return slicing.filter_year(inputs.load_full_reports(spark, data_dir), year)


def filter_regions(
    spark: SparkSession, data_dir: str, regions: Regions = DEFAULT_REGIONS
) -> DataFrame:
    """Return the cleaned reports for the given regions across all years."""
    return slicing.filter_regions(inputs.load_full_reports(spark, data_dir), regions)


def filter_slice(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    regions: Regions = DEFAULT_REGIONS,
) -> DataFrame:
    """Return the cleaned reports for the given year and regions."""
    return slicing.filter_slice(
        inputs.load_full_reports(spark, data_dir), year, regions
    )


def latest_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports for the default slice: the latest year and all regions."""
    return slicing.latest_slice(inputs.load_full_reports(spark, data_dir))


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years available as filter options, in descending order."""
    return choices.distinct_years(inputs.reports(spark, data_dir))


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct region spellings available as filter options, in ascending order."""
    return choices.numbered_regions(inputs.reports(spark, data_dir))


def slice_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and cases for each selectable year and region, flagging empty slices."""
    return choices.count_rows_per_slice(inputs.reports(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year across all regions."""
    return aggregates.row_count(
        filter_selectable_rows(inputs.reports(spark, data_dir)), ["year"]
    )


def total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases per year and region."""
    return aggregates.total_cases(
        filter_selectable_rows(inputs.reports(spark, data_dir)), _SLICE_KEYS
    )


def region_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct regions with data in each year."""
    return aggregates.region_count(
        filter_selectable_rows(inputs.reports(spark, data_dir)), ["year"]
    )


def _load_slice_cells(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    """Load cells repartitioned by year and region, so downstream steps reuse a single shuffle."""
    return filter_selectable_rows(
        inputs.load_cells(spark, data_dir, *_SLICE_KEYS, *labels)
    ).repartition(*_SLICE_KEYS)


def cases_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age distribution per year and region, with the bands in age order."""
    cells = _load_slice_cells(spark, data_dir, "age_band")
    return insights.order_age_bands(
        aggregates.sum_by_dimension(cells, "age_band", _SLICE_KEYS), by=_SLICE_KEYS
    )


def order_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's age band totals across all regions, in chart display order."""
    totals = aggregates.cases_by_age(
        filter_selectable_rows(inputs.reports(spark, data_dir)), ["year"]
    )
    return insights.order_age_bands(totals, by=["year"])


def cases_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case totals and shares by sex for each year and region."""
    return insights.share_of_total(
        filter_selectable_rows(inputs.reports(spark, data_dir)), "sex", _SLICE_KEYS
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age band's share of yearly cases across all regions."""
    reports_df = filter_selectable_rows(inputs.reports(spark, data_dir))
    return insights.share_of_total(reports_df, "age_band", ["year"])


def yearly_trend(
    spark: SparkSession, data_dir: str, regions: Regions = DEFAULT_REGIONS
) -> DataFrame:
    """Compute yearly case totals for the given regions, with one series per age band."""
    return aggregates.yearly_trend(
        inputs.reports(spark, data_dir), regions, ["age_band"]
    )


def _compute_region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.sum_by_dimension(
        filter_selectable_rows(inputs.reports(spark, data_dir)), "year", ["region"]
    )


def change_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's yearly total and its change from the previous year with data."""
    return insights.change_vs_previous(
        _compute_region_trends(spark, data_dir), ["region"]
    )


def peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's year with the most cases and the increase leading up to it."""
    return insights.peak_year(_compute_region_trends(spark, data_dir), ["region"])


def dominant_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age band with the most cases, and its share, per year and region."""
    return insights.dominant_age(
        _load_slice_cells(spark, data_dir, "age_band"), _SLICE_KEYS
    )


def dominant_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sex with the most cases, and its share, per year, region and age band."""
    cells = _load_slice_cells(spark, data_dir, "age_band", "sex")
    return insights.dominant_sex(cells, [*_SLICE_KEYS, "age_band"])


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the official regions with data per year and age band, and add a caption."""
    cells = inputs.load_cells(spark, data_dir, *_SLICE_KEYS, "age_band")
    official_cells = checkpoint(
        cells.join(
            inputs.load_region_register(spark, data_dir).select("region"), "region"
        )
    )
    total_regions = aggregates.region_count(official_cells).scalar()
    return reports.region_coverage(official_cells, total_regions, ["year", "age_band"])


def slice_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    regions: Regions = DEFAULT_REGIONS,
) -> DataFrame:
    """Return a single row with the key metrics and dominant groups of a slice."""
    return reports.slice_summary(
        inputs.load_cells(spark, data_dir, *DIMENSIONS), year, regions
    )


def insight_cards(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    regions: Regions = DEFAULT_REGIONS,
) -> DataFrame:
    """Build the text insights for a slice: dominant age band, dominant sex and peak year."""
    return reports.insight_cards(
        inputs.load_cells(spark, data_dir, *DIMENSIONS), year, regions
    )


def opening_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default dashboard view: metrics for the latest year and all regions."""
    return reports.opening_summary(
        checkpoint(inputs.load_cells(spark, data_dir, *DIMENSIONS))
    )


def summary_by_year(
    spark: SparkSession, data_dir: str, regions: Regions = None
) -> DataFrame:
    """Summarise every year, including the change from the previous year and the peak."""
    return reports.summary_by_year(
        inputs.load_cells(spark, data_dir, *DIMENSIONS), regions
    )


def facility_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly summary, trend and peak for each reporting facility."""
    cells = inputs.load_cells(spark, data_dir, "facility_id", *DIMENSIONS).dropna(
        subset="facility_id"
    )
    # Repartition by facility up front so the three breakdowns need no further shuffle.
    return reports.summary_by_year(cells.repartition("facility_id"), by=["facility_id"])
