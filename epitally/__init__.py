"""Spark pipelines to ingest and analyze case counts by year, region, age band and sex."""

from epitally.jobs.report import build_report
from epitally.operators.aggregates import (
    cases_by_age,
    cases_by_sex,
    region_count,
    row_count,
    total_cases,
    yearly_trend,
)
from epitally.operators.choices import (
    distinct_regions,
    distinct_years,
    numbered_regions,
)
from epitally.operators.cleaning import normalize_age_band, prepare, rename_columns
from epitally.operators.insights import (
    change_vs_previous,
    dominant_age,
    dominant_sex,
    order_age_bands,
    peak_year,
    share_of_total,
)
from epitally.operators.reports import (
    chart,
    insight_cards,
    opening_summary,
    region_coverage,
    report_panels,
    slice_summary,
    summary_by_year,
)
from epitally.operators.slicing import (
    filter_regions,
    filter_slice,
    filter_year,
    latest_slice,
)
from epitally.sources.store import Store

__all__ = [
    "Store",
    "build_report",
    "cases_by_age",
    "cases_by_sex",
    "change_vs_previous",
    "chart",
    "distinct_regions",
    "distinct_years",
    "dominant_age",
    "dominant_sex",
    "filter_regions",
    "filter_slice",
    "filter_year",
    "insight_cards",
    "latest_slice",
    "normalize_age_band",
    "numbered_regions",
    "opening_summary",
    "order_age_bands",
    "peak_year",
    "prepare",
    "region_count",
    "region_coverage",
    "rename_columns",
    "report_panels",
    "row_count",
    "share_of_total",
    "slice_summary",
    "summary_by_year",
    "total_cases",
    "yearly_trend",
]
