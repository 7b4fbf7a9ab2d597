"""Reporting tables: summaries, insight cards, captions and chart panels.

Each operator scans its input once: rows are aggregated to marginal totals per year, and everything
else is derived from that small result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from epitally.functions.labels import label_rank, top_label_by_total
from epitally.functions.measures import percent, zero_if_null
from epitally.functions.text import (
    MAX_CAPTION_NAMES,
    format_peak,
    format_region_caption,
    format_share,
)
from epitally.operators.aggregates import compute_marginal_totals
from epitally.operators.insights import flag_peak
from epitally.operators.slicing import (
    Regions,
    filter_regions,
    filter_slice,
    filter_year,
    get_latest_year,
    filter_selectable_rows,
)
from epitally.schema import AGE_ORDER

FIGURES = ("age", "sex", "trend")


def summarize_marginal_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate marginal totals to one summary row per ``keys``.

    ``totals`` is the output of :func:`~epitally.operators.aggregates.compute_marginal_totals`, and
    ``extra_aggs`` are additional aggregate expressions. The result also includes ``total``, which
    unlike ``total_cases`` stays null when all counts are null.
    """

    def cases_for_dimension(dimension: str) -> Column:
        return expr(f"IF(dimension = '{dimension}', cases, NULL)")

    summary = totals.groupBy(*keys).agg(
        *extra_aggs,
        F.sum(cases_for_dimension("sex")).alias("total"),
        zero_if_null(F.sum(cases_for_dimension("sex"))).alias("total_cases"),
        expr("count_if(dimension = 'region') AS n_regions"),
        top_label_by_total("label", cases_for_dimension("age_band"), AGE_ORDER).alias(
            "_age"
        ),
        top_label_by_total("label", cases_for_dimension("sex")).alias("_sex"),
    )
    return summary.select(
        "*",
        expr("_age.label AS top_age_band"),
        expr("_age.total AS top_age_total"),
        percent("_age.total", "total").alias("top_age_pct"),
        expr("_sex.label AS top_sex"),
        expr("_sex.total AS top_sex_total"),
        percent("_sex.total", "total").alias("top_sex_pct"),
    ).drop("_age", "_sex")


def slice_summary(df: DataFrame, year: int, regions: Regions = None) -> DataFrame:
    """Return one row with a slice's total, region count and top groups; no rows if it is empty."""
    totals = compute_marginal_totals(filter_slice(df, year, regions), ["year"])
    return summarize_marginal_totals(totals, ["year"]).drop("total")


def summary_by_year(
    df: DataFrame, regions: Regions = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`slice_summary` for every year, with year-over-year change and a peak flag."""
    keys = [*by, "year"]
    summary = summarize_marginal_totals(
        compute_marginal_totals(filter_selectable_rows(df, regions), keys), keys
    )
    return flag_peak(summary, by).drop("total")


def _summary_with_peak(
    df: DataFrame, year: int | Column, regions: Regions
) -> DataFrame:
    peak_struct = expr(
        "IF(is_peak, struct(year, total_cases, change_pct, prev_total), NULL)"
    )
    peak = F.max(peak_struct).over(Window.partitionBy())
    return filter_year(summary_by_year(df, regions).withColumn("peak", peak), year)


def opening_summary(df: DataFrame) -> DataFrame:
    """Return the default summary: the latest year across all regions, plus the peak year."""
    return _summary_with_peak(df, get_latest_year(df), None).selectExpr(
        "year",
        "total_cases",
        "n_regions",
        "top_age_band",
        "top_age_pct",
        "top_sex",
        "top_sex_pct",
        "peak.year AS peak_year",
        "peak.total_cases AS peak_total",
        "peak.change_pct AS peak_change_pct",
    )


def insight_cards(df: DataFrame, year: int, regions: Regions = None) -> DataFrame:
    """Return the three insight cards for a slice; no rows if it is empty.

    The dominant groups are computed for ``year``, and the peak across all years. On the peak
    card, ``pct`` is the year-over-year change.
    """

    def build_card(
        name: str, label: str, total: str, pct: str, detail: Column
    ) -> Column:
        return struct(
            lit(name).alias("card"),
            expr(f"CAST({label} AS STRING) AS label"),
            expr(f"{total} AS total"),
            expr(f"{pct} AS pct"),
            detail.alias("detail"),
        )

    age_cols = ("top_age_total", "top_age_pct")
    sex_cols = ("top_sex_total", "top_sex_pct")
    peak_cols = ("peak.total_cases", "peak.change_pct")
    cards = array(
        build_card("dominant_age", "top_age_band", *age_cols, format_share(*age_cols)),
        build_card("dominant_sex", "top_sex", *sex_cols, format_share(*sex_cols)),
        build_card(
            "peak_year",
            "peak.year",
            *peak_cols,
            format_peak(*peak_cols, "peak.prev_total"),
        ),
    )
    return _summary_with_peak(df, year, regions).select(inline(cards))


def region_coverage(
    df: DataFrame, n_all_regions: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct regions and add a ``caption`` listing the first few in code point order."""
    distinct_regions = (
        filter_regions(df).select(*dict.fromkeys([*by, "region"])).distinct()
    )
    row_num = row_number().over(Window.partitionBy(*by).orderBy("region"))
    caption_names = sort_array(
        collect_list(expr(f"IF(_place <= {MAX_CAPTION_NAMES}, region, NULL)"))
    )
    return (
        distinct_regions.withColumn("_place", row_num)
        .groupBy(*by)
        .agg(count("*").alias("n_regions"), caption_names.alias("_names"))
        .filter("n_regions > 0")
        .withColumn(
            "caption", format_region_caption("_names", "n_regions", n_all_regions)
        )
        .drop("_names")
    )


def get_chart_sort_order(figure_col: str) -> list[Column]:
    """Return display sort keys over ``label`` and ``year`` for the chart type in ``figure_col``."""
    rank = (
        when(col(figure_col) == "age", label_rank("label", AGE_ORDER))
        .when(col(figure_col) == "sex", label_rank("label"))
        .otherwise(col("year"))
    )
    return [rank, col("label")]


def chart(
    df: DataFrame, figure: str, year: int | None = None, regions: Regions = None
) -> DataFrame:
    """Return the data for one of :data:`FIGURES`, defaulting to the latest year and all regions."""
    if figure not in FIGURES:
        raise ValueError(f"Unknown figure {figure!r}; choose from {', '.join(FIGURES)}")
    panels = report_panels(df, get_latest_year(df) if year is None else year, regions)
    entries = panels.filter(col("panel") == figure).select(
        "position", "label", "total", "pct"
    )
    return entries.orderBy("position")


def report_panels(
    df: DataFrame, year: int | Column, regions: Regions = None
) -> DataFrame:
    """Return the data for every tile and chart of a slice; no rows if it is empty.

    Panels ``total`` and ``regions`` hold one value each, ``age`` and ``sex`` the year's breakdowns
    with their shares, and ``trend`` all years. ``position`` is the display order and ``is_top``
    flags a chart's largest entry.
    """
    # The stack() below maps marginal totals to panels. Each region row counts as one region,
    # and the marginal totals of any single dimension sum to the yearly total.
    entries = (
        compute_marginal_totals(filter_regions(df, regions), ["year"])
        .withColumn("in_slice", col("year").eqNullSafe(year))
        .selectExpr(
            "in_slice",
            """stack(5,
                'total',   in_slice AND dimension = 'region',   NULL,  NULL, coalesce(cases, 0),
                'regions', in_slice AND dimension = 'region',   NULL,  NULL, 1L,
                'age',     in_slice AND dimension = 'age_band', label, NULL, cases,
                'sex',     in_slice AND dimension = 'sex',      label, NULL, cases,
                'trend',   dimension = 'sex', CAST(year AS STRING),    year, cases
            ) AS (panel, applies, label, year, cases)""",
        )
        .filter("applies")
        .groupBy("panel", "label", "year")
        .agg(F.sum("cases").alias("total"), F.max("in_slice").alias("in_slice"))
        .withColumn("has_slice", expr("max(in_slice) OVER ()"))
        .filter("has_slice")
    )
    panel_window = Window.partitionBy("panel")
    has_share = expr("panel IN ('age', 'sex')")
    is_rankable = isnotnull("total") & (has_share | isnotnull("year"))
    rank = row_number().over(
        panel_window.orderBy(is_rankable.desc(), desc("total"), "position")
    )
    position = row_number().over(panel_window.orderBy(*get_chart_sort_order("panel")))
    return entries.withColumn("position", position).select(
        "panel",
        "position",
        "label",
        "total",
        when(has_share, percent("total", F.sum("total").over(panel_window))).alias(
            "pct"
        ),
        (is_rankable & (rank == 1)).alias("is_top"),
    )
