"""The space-time scan statistic (Kulldorff 1997; Kulldorff et al. 1998).

Spark aggregates the reports and scores every zone over every window of consecutive months. The
search is then repeated on Monte Carlo replicates, distributed across tasks, to estimate the null
distribution of the maximum score.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, struct

from epitally.models.scan_significance import simulate_null_scores
from epitally.operators.geography import build_border_edges, expand_region_months
from epitally.scaling.joins import broadcast_if_small
from epitally.scaling.limits import collect_with_size_check, get_shuffle_partitions
from epitally.scaling.scratch import checkpoint
from epitally.sources.tables import create_local_df

_ZONE_KEYS = ["centre", "radius"]
_ZONE_SCHEMA = "centre string, radius int, regions array<string>"
_RANKED_ZONE_SCHEMA = f"cluster_rank int, {_ZONE_SCHEMA}, p_value double"

Zone = tuple[str, int]


def space_time_scan(
    df: DataFrame,
    population: DataFrame,
    borders: DataFrame,
    max_radius: int | None = None,
    max_months: int | None = None,
    replicates: int = 999,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Find clusters of neighbouring regions and consecutive months with more cases than expected.

    A zone is a ``centre`` plus all regions within ``radius`` hops in the border graph. Every zone is
    searched over every time window, unless limited by ``max_radius`` or ``max_months``. A zone's
    expected count is its population share of each month's cases, so a uniform rise is not a
    cluster. Clusters are ranked by ``log_likelihood_ratio`` and share no region. The ``p_value`` is
    adjusted for multiple testing across all zones and windows, and ``is_significant`` compares it
    with ``alpha``.

    One report can hold several cases, sometimes thousands, so totals are heavily overdispersed
    relative to Poisson counts. The simulations therefore place whole reports, with their actual
    counts. Only positive counts are used.
    """
    spark = df.sparkSession
    region_months = expand_region_months(population).withColumn(
        "month", expr("year * 12 + report_month - 1")
    )
    join_keys = ["region", "year", "report_month"]
    report_counts = (
        df.filter("cases > 0")
        .groupBy(*join_keys, "cases")
        .agg(count("*").alias("n_reports"))
    )
    report_sizes = checkpoint(region_months.join(report_counts, join_keys, "left"))
    cells = checkpoint(_compute_expected_cases(report_sizes))
    cell_rows = collect_with_size_check(cells, "region months")
    edges = collect_with_size_check(build_border_edges(borders), "borders")
    zones = _build_zones({cell.region for cell in cell_rows}, edges, max_radius)
    zones_df = create_local_df(
        spark, [(*zone, zones[zone]) for zone in zones], _ZONE_SCHEMA
    )
    zones_df = zones_df.repartition(get_shuffle_partitions(df), *_ZONE_KEYS)

    candidates = checkpoint(_find_best_time_windows(cells, zones_df, max_months))
    clusters = _select_non_overlapping_zones(
        collect_with_size_check(candidates, "scan zones"), zones
    )
    histogram = report_sizes.dropna().groupBy("month", "cases").agg(F.sum("n_reports"))
    histogram = sorted(
        collect_with_size_check(histogram, "different counts in a month")
    )
    simulation_args = (
        cell_rows,
        histogram,
        list(zones.values()),
        max_months,
        replicates,
        seed,
    )
    null_scores = simulate_null_scores(spark, *simulation_args) if clusters else []

    def compute_p_value(score: float) -> float:
        # Tied replicates count against the cluster; the tolerance absorbs floating-point error.
        return (
            1 + sum(null_score >= score * (1 - 1e-9) for null_score in null_scores)
        ) / (1 + replicates)

    ranked = [
        (rank, *zone, zones[zone], compute_p_value(score))
        for rank, (zone, score) in enumerate(clusters, 1)
    ]
    return (
        create_local_df(spark, ranked, _RANKED_ZONE_SCHEMA)
        .join(candidates, _ZONE_KEYS)
        .selectExpr(
            "cluster_rank",
            *_ZONE_KEYS,
            "size(regions) AS n_regions",
            "array_join(regions, '|') AS regions",
            "make_date(first div 12, pmod(first, 12) + 1, 1) AS first_month",
            "make_date(last div 12, pmod(last, 12) + 1, 1) AS last_month",
            "observed",
            "expected",
            "observed / expected AS ratio",
            "score AS log_likelihood_ratio",
            "p_value",
        )
        .withColumn("is_significant", col("p_value") <= alpha)
        .orderBy("cluster_rank")
    )


def _compute_expected_cases(report_sizes: DataFrame) -> DataFrame:
    """Return ``cases`` and ``expected`` cases per region and month, with the monthly ``total``."""
    month_window = Window.partitionBy("month")
    rate = F.sum("cases").over(month_window) / F.sum("residents").over(month_window)
    return (
        report_sizes.groupBy("region", "month", "residents")
        .agg(expr("coalesce(sum(cases * n_reports), 0) AS cases"))
        .withColumns(
            {
                "expected": rate * col("residents"),
                "total": F.sum("cases").over(month_window),
            }
        )
    )


def _build_zones(
    regions: set[str], edges: list[Row], max_radius: int | None
) -> dict[Zone, list[str]]:
    """Map each zone to its regions, deduplicating identical zones by keeping the smallest radius."""
    neighbours = defaultdict(set)
    for edge in edges:
        neighbours[edge.region] |= {edge.neighbour} & regions
    zones, radius = {}, 0
    active_zones = {centre: frozenset([centre]) for centre in sorted(regions)}
    while active_zones and (max_radius is None or radius <= max_radius):
        next_zones = {}
        for centre, members in active_zones.items():
            zones.setdefault(members, (centre, radius))
            if (
                expanded := members.union(*(neighbours[region] for region in members))
            ) != members:
                next_zones[centre] = expanded
        active_zones, radius = next_zones, radius + 1
    return {zone: sorted(members) for members, zone in zones.items()}


def _find_best_time_windows(
    cells: DataFrame, zones_df: DataFrame, max_months: int | None
) -> DataFrame:
    """Return each zone's time window with the highest ``score``, among those with excess cases.

    The score is conditional on monthly totals, so a zone is compared with all other regions over
    the same months.
    """
    score_sql = """observed * ln(observed / expected)
        + coalesce((total - observed) * ln(try_divide(total - observed, total - expected)), 0)"""
    measures = ("observed", "expected", "total")
    cumulative_window = Window.partitionBy(*_ZONE_KEYS).orderBy("month")
    # A time window's total is the cumulative sum at its end minus that just before its start.
    start = struct(
        "month", *(expr(f"sum_{name} - {name} AS {name}") for name in measures)
    )
    lookback_window = (
        cumulative_window.rangeBetween(1 - max_months, 0)
        if max_months
        else cumulative_window
    )
    return (
        zones_df.withColumn("region", explode("regions"))
        .join(broadcast_if_small(cells), "region")
        .groupBy(*_ZONE_KEYS, "month")
        .agg(F.sum("cases"), F.sum("expected"), F.max("total"))
        .toDF(*_ZONE_KEYS, "month", *measures)
        .withColumns(
            {f"sum_{name}": F.sum(name).over(cumulative_window) for name in measures}
        )
        .withColumn("starts", collect_list(start).over(lookback_window))
        .withColumn("start", explode("starts"))
        .selectExpr(
            *_ZONE_KEYS,
            "start.month AS first",
            "month AS last",
            *(f"sum_{name} - start.{name} AS {name}" for name in measures),
        )
        .filter("observed > expected * (1 + 1e-9) AND expected > 0")
        .withColumn("score", expr(score_sql))
        .groupBy(*_ZONE_KEYS)
        .agg(expr("max(struct(score, first, last, observed, expected)) AS run"))
        .select(*_ZONE_KEYS, "run.*")
    )


def _select_non_overlapping_zones(
    candidates: list[Row], zones: dict[Zone, list[str]]
) -> list[tuple[Zone, float]]:
    """Greedily select non-overlapping zones and return them with their scores, highest first."""
    used_regions, clusters = set(), []
    # Round scores so that ties go to the smallest radius regardless of summation order.
    for candidate in sorted(
        candidates, key=lambda row: (-float(f"{row.score:.9e}"), row.radius, row.centre)
    ):
        zone = (candidate.centre, candidate.radius)
        if used_regions.isdisjoint(zones[zone]):
            used_regions.update(zones[zone])
            clusters.append((zone, candidate.score))
    return clusters
