"""Distributed Monte Carlo simulation of the space-time scan statistic's null distribution."""

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Row, SparkSession

from epitally.scaling.tasks import task_function


def simulate_null_scores(
    spark: SparkSession,
    cells: list[Row],
    histogram: list[tuple[int, int, int]],
    zones: list[list[str]],
    max_months: int | None,
    replicates: int,
    seed: int,
) -> list[float]:
    """Return the maximum scan score of each replicate under the null hypothesis.

    Reports are randomly assigned to regions in proportion to population. ``cells`` holds the
    ``expected`` cases per ``region`` and ``month``, and ``histogram`` the number of reports per
    month and case count. Each replicate has its own seed, so results don't depend on partitioning.
    """
    region_index = {
        region: i for i, region in enumerate(sorted({cell.region for cell in cells}))
    }
    in_zone = np.zeros((len(region_index), len(zones)), bool)
    for i, zone in enumerate(zones):
        in_zone[[region_index[region] for region in zone], i] = True
    # Calendar gaps only matter if the window length is limited, and can be capped at that limit.
    months = sorted({cell.month for cell in cells})
    steps = (
        min(later - earlier, max_months or 1) for earlier, later in pairwise(months)
    )
    month_index = dict(zip(months, accumulate(steps, initial=0)))
    expected = np.zeros((month_index[months[-1]] + 1, len(region_index)))
    for cell in cells:
        expected[month_index[cell.month], region_index[cell.region]] = cell.expected
    reports = np.array(
        [(month_index[month], count, n) for month, count, n in histogram]
    )

    inputs_bc = spark.sparkContext.broadcast((expected, reports, in_zone))
    scores_df = spark.range(replicates).mapInPandas(
        lambda batches: _simulate_replicates(
            batches, *inputs_bc.value, max_months, seed
        ),
        "score double",
    )
    return [score for (score,) in scores_df.collect()]


@task_function
def _simulate_replicates(
    batches: Iterator[pd.DataFrame],
    expected: np.ndarray,
    reports: np.ndarray,
    in_zone: np.ndarray,
    max_months: int | None,
    seed: int,
) -> Iterator[pd.DataFrame]:
    sample_cases = _make_case_sampler(expected, reports)
    compute_max_score = _make_max_score_fn(
        expected, in_zone.astype(float), max_months or len(expected)
    )
    for batch in batches:
        samples = (
            sample_cases(np.random.default_rng([seed, replicate]))
            for replicate in batch["id"]
        )
        yield pd.DataFrame({"score": [compute_max_score(cases) for cases in samples]})


def _make_case_sampler(expected: np.ndarray, reports: np.ndarray) -> Callable:
    """Build a sampler that assigns reports to random regions and sums cases by month and region.

    Reports with a frequent case count share one multinomial draw, so the cost does not grow with
    the number of reports.
    """
    monthly_totals = expected.sum(axis=1, keepdims=True)
    probs = expected / np.where(monthly_totals > 0, monthly_totals, 1)
    is_common = reports[:, 2] > expected.shape[1]
    months, counts, n_reports = reports[is_common].T
    rare_months, rare_counts = np.repeat(
        reports[~is_common, :2], reports[~is_common, 2], axis=0
    ).T
    # Concatenate the monthly CDFs, offset so that each month occupies its own unit interval.
    bin_edges = (
        np.minimum(probs.cumsum(axis=1), 1) + np.arange(len(probs))[:, None]
    ).ravel()[:-1]

    def sample_cases(rng: np.random.Generator) -> np.ndarray:
        cell_indices = np.searchsorted(
            bin_edges, rare_months + rng.random(len(rare_months)), "right"
        )
        cases = np.bincount(cell_indices, rare_counts, expected.size).reshape(
            expected.shape
        )
        np.add.at(
            cases, months, counts[:, None] * rng.multinomial(n_reports, probs[months])
        )
        return cases

    return sample_cases


def _make_max_score_fn(
    expected: np.ndarray, in_zone: np.ndarray, max_months: int
) -> Callable:
    """Build a function that returns a case matrix's maximum score over all zones and windows."""
    window_lengths = range(1, min(max_months, len(expected)) + 1)

    def iter_window_sums(
        by_region: np.ndarray, zones: np.ndarray = in_zone
    ) -> Iterator[np.ndarray]:
        prefix_sums = np.pad(
            np.einsum("mr,rz->mz", by_region.cumsum(axis=0), zones), ((1, 0), (0, 0))
        )
        return (prefix_sums[n:] - prefix_sums[:-n] for n in window_lengths)

    # Per window length: expected cases inside and outside each zone, and the standard deviation.
    baselines = []
    for inside, total in zip(
        iter_window_sums(expected),
        iter_window_sums(expected, np.ones((len(in_zone), 1))),
    ):
        variance = inside * (total - inside) / np.maximum(total, 1)
        stddev = np.sqrt(np.where(variance > 1e-9 * total, variance, np.inf))
        baselines.append((inside, total - inside, stddev))

    def compute_max_score(cases: np.ndarray) -> float:
        max_score = 1e-12
        for excess, (inside, outside, stddev) in zip(
            iter_window_sums(cases - expected), baselines
        ):
            # A score is bounded by its squared z-score, so prune windows that can't beat the max.
            is_candidate = excess > np.sqrt(max_score) * stddev
            if is_candidate.any():
                expected_counts = np.array(
                    [inside[is_candidate], outside[is_candidate]]
                )
                observed = np.round(
                    expected_counts + [excess[is_candidate], -excess[is_candidate]]
                )
                max_score = max(
                    max_score,
                    (observed * np.log(np.maximum(observed, 1) / expected_counts))
                    .sum(axis=0)
                    .max(),
                )
        return max_score

    return compute_max_score
