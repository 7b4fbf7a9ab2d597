"""End-to-end report job: load CSV deliveries, then write the panels and extract for one slice."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_list,
    count,
    lit,
    size,
    when,
)

from epitally.functions.text import format_region_caption
from epitally.jobs.extracts import checked_year, export_name, write_extract, writer_for
from epitally.jobs.loading import CASES_TABLE, load_folder
from epitally.operators.choices import distinct_years, numbered_regions
from epitally.operators.cleaning import aggregate_cells
from epitally.operators.reports import insight_cards, report_panels
from epitally.operators.slicing import Regions, filter_slice
from epitally.scaling.scratch import checkpoint
from epitally.scaling.tasks import run_concurrently
from epitally.schema import DIMENSIONS
from epitally.sources.store import Store


@dataclass(frozen=True)
class Report:
    """A report's stored tables and the path to its extract directory."""

    year: int
    years: DataFrame
    regions: DataFrame
    panels: DataFrame
    caption: DataFrame
    cards: DataFrame
    extract: str


def build_report(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    year: int | None = None,
    regions: Regions = None,
    fmt: str = "csv",
    prefix: str = "cases",
    run_date: date | None = None,
) -> Report:
    """Build a report from the CSV deliveries in ``input_dir`` (default: latest year, all regions).

    The input is parsed once into the year-partitioned case table and the file ledger under
    ``<out_dir>/clean``. The available years and regions are written to ``<out_dir>/choices``. If
    the slice is empty, the job then raises :class:`~epitally.errors.EmptySliceError`. Otherwise the
    panels, caption, cards and extract are written to ``<out_dir>/report``. The extract reads only
    the selected year's partition.
    """
    writer_for(fmt)
    cases_df = load_folder(spark, input_dir, f"{out_dir}/clean").read(CASES_TABLE)
    cells_df = checkpoint(aggregate_cells(cases_df, *DIMENSIONS))
    with Store(spark, f"{out_dir}/choices").commit(replace=True) as choices_commit:
        run_concurrently(
            spark,
            lambda: choices_commit.write("years", distinct_years(cells_df)),
            lambda: choices_commit.write("regions", numbered_regions(cells_df)),
        )

    year = checked_year(cells_df, year, regions)
    available_regions_df = choices_commit.read("regions")
    extract_name = export_name(prefix, year, run_date)
    with Store(spark, f"{out_dir}/report").commit(replace=True) as report_commit:

        def export_extract() -> None:
            slice_df = filter_slice(cases_df, year, regions).drop("file_id")
            write_extract(slice_df, report_commit.path("extract"), extract_name, fmt)

        run_concurrently(
            spark,
            export_extract,
            lambda: report_commit.write(
                "panels", report_panels(cells_df, year, regions)
            ),
            lambda: report_commit.write(
                "cards", insight_cards(cells_df, year, regions)
            ),
            lambda: report_commit.write(
                "caption", _build_selection_caption(available_regions_df, regions)
            ),
        )
    return Report(
        year,
        choices_commit.read("years"),
        available_regions_df,
        report_commit.read("panels"),
        report_commit.read("caption"),
        report_commit.read("cards"),
        f"{report_commit.path('extract')}/{extract_name}",
    )


def _build_selection_caption(
    available_regions_df: DataFrame, regions: Regions
) -> DataFrame:
    """Return a one-row caption for the requested regions that exist, in the order requested."""
    requested = lit(list(regions or ())).cast("array<string>")
    matched = collect_list(
        when(array_contains(requested, col("region")), col("region"))
    )
    names = array_intersect(requested, matched)
    summary_df = available_regions_df.agg(
        count("region").alias("n_all"), names.alias("names")
    )
    n_regions = col("n_all") if regions is None else size("names").cast("bigint")
    return summary_df.select(
        n_regions.alias("n_regions"),
        format_region_caption("names", n_regions, col("n_all")).alias("caption"),
    )
