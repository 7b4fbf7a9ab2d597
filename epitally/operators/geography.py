"""Spatial analyses on the region adjacency graph.

Spark aggregates reports to one row per region and period. Each period's graph is then processed in
a single task; its size is bounded by the region register, regardless of the number of reports.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from epitally.functions.measures import to_wide_decimal, per_100k
from epitally.operators.rates import sum_residents_by_region, with_total_cases
from epitally.scaling.tasks import task_function


def build_border_edges(borders_df: DataFrame) -> DataFrame:
    """Return deduplicated border edges in both directions, excluding self-loops."""
    symmetric_edges_sql = (
        "stack(2, region, neighbour, neighbour, region) AS (region, neighbour)"
    )
    return (
        borders_df.where("region != neighbour")
        .selectExpr(symmetric_edges_sql)
        .distinct()
    )


def _with_neighbours(df: DataFrame, borders_df: DataFrame) -> DataFrame:
    adjacency_list = sort_array(collect_list("neighbour")).alias("neighbours")
    return df.join(
        build_border_edges(borders_df).groupBy("region").agg(adjacency_list),
        "region",
        "left",
    )


def _get_edge_indices(regions: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return source and target row indices for edges with both endpoints in ``regions``."""
    neighbours = regions["neighbours"].explode()
    targets = pd.Index(regions["region"]).get_indexer(neighbours)
    return neighbours.index.to_numpy()[targets >= 0], targets[targets >= 0]


def expand_region_months(population_df: DataFrame) -> DataFrame:
    """Return one row per ``report_month`` for each region and year with positive ``residents``."""
    populated_df = sum_residents_by_region(population_df).where("residents > 0")
    return populated_df.withColumn("report_month", expr("explode(sequence(1, 12))"))


def find_hotspot_clusters(
    df: DataFrame,
    population_df: DataFrame,
    borders_df: DataFrame,
    threshold_ratio: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Group each month's hotspot regions into connected components of the adjacency graph.

    A region is a hotspot if it has cases and its rate exceeds ``threshold_ratio`` times the month's
    pooled rate. Each cluster is named after its first region in code point order.
    """
    month_keys = ["year", "report_month"]
    month_window = Window.partitionBy(*month_keys)
    # Cross-multiply to compare rates exactly, so a rate equal to the threshold is not a hotspot.
    scaled_rate = (
        to_wide_decimal("total_cases")
        * F.sum("residents").over(month_window)
        * threshold_ratio.denominator
    )
    scaled_threshold = (
        to_wide_decimal("residents")
        * F.sum("total_cases").over(month_window)
        * threshold_ratio.numerator
    )
    hotspots_df = (
        with_total_cases(
            _with_neighbours(expand_region_months(population_df), borders_df),
            df,
            ["region", *month_keys],
        )
        .withColumn(
            "is_hot", expr("total_cases > 0") & (scaled_rate > scaled_threshold)
        )
        .where("is_hot")
        .select(*month_keys, "region", col("total_cases").alias("cases"), "neighbours")
    )
    clusters_df = hotspots_df.groupBy(*month_keys).applyInPandas(
        _label_connected_components,
        "year int, report_month int, region string, cases bigint, cluster_name string",
    )
    cluster_window = Window.partitionBy(*month_keys, "cluster_name")
    return clusters_df.withColumns(
        {
            "cluster_regions": count("*").over(cluster_window),
            "cluster_cases": F.sum("cases").over(cluster_window),
        }
    )


@task_function
def _label_connected_components(hot: pd.DataFrame) -> pd.DataFrame:
    """Label each connected component with its minimum region name, using label propagation."""
    hot = hot.sort_values("region", ignore_index=True)
    sources, targets = _get_edge_indices(hot)
    labels = np.arange(len(hot))
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        labels = labels[labels]
    return hot.drop(columns="neighbours").assign(
        cluster_name=hot["region"].to_numpy()[labels]
    )


def smooth_rates(
    df: DataFrame,
    population_df: DataFrame,
    borders_df: DataFrame,
    prior_strength: int = 1_000_000,
) -> DataFrame:
    """Shrink each region's yearly rate per 100,000 towards its neighbours' mean smoothed rate.

    A region's raw rate has weight ``residents / (residents + prior_strength)``, so small regions
    are smoothed most. A region without neighbours keeps its raw rate. Only positive counts are used.
    """
    populated_df = _with_neighbours(
        sum_residents_by_region(population_df).where("residents > 0"), borders_df
    )
    rates_df = with_total_cases(
        populated_df, df.where("cases > 0"), ["region", "year"]
    ).select(
        "year",
        "region",
        per_100k("total_cases", "residents").alias("raw_rate"),
        (col("residents") / prior_strength).alias("own_odds"),
        "neighbours",
    )
    schema = "year int, region string, raw_rate double, smooth_rate double"
    return rates_df.groupBy("year").applyInPandas(_solve_smoothed_rates, schema)


@task_function
def _solve_smoothed_rates(regions: pd.DataFrame) -> pd.DataFrame:
    """Solve for the fixed point of the smoothing equations by preconditioned conjugate gradients.

    Iterative averaging would need millions of iterations for very small populations. Scaling each
    equation by the region's degree makes the system symmetric and positive definite.
    """
    regions = regions.sort_values("region", ignore_index=True)
    sources, targets = _get_edge_indices(regions)
    n = len(regions)
    degree = np.bincount(sources, minlength=n)
    self_weight = np.maximum(degree, 1) * regions["own_odds"].to_numpy()
    raw_rates = regions["raw_rate"].to_numpy()

    def matvec(vector: np.ndarray) -> np.ndarray:
        return self_weight * vector + np.bincount(
            sources, vector[sources] - vector[targets], minlength=n
        )

    rates = raw_rates.copy()
    residual = self_weight * raw_rates - matvec(rates)
    direction = residual / (self_weight + degree)
    error = initial_error = residual @ direction
    while error > 1e-32 * initial_error:
        matvec_direction = matvec(direction)
        step_size = error / (direction @ matvec_direction)
        rates += step_size * direction
        residual -= step_size * matvec_direction
        preconditioned_residual = residual / (self_weight + degree)
        previous_error = error
        error = residual @ preconditioned_residual
        direction = preconditioned_residual + direction * (error / previous_error)
    smoothed_rates = np.clip(rates, raw_rates.min(), raw_rates.max())
    return regions[["year", "region", "raw_rate"]].assign(smooth_rate=smoothed_rates)
