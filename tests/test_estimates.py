"""Test sample- and sketch-based estimates against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from epitally.functions.months import Period
from epitally.operators import estimates
from epitally.plans import analysis, inputs
from tests.support import get_data_dir, make_register_df, reports, rows, make_table_df


def make_requests_df(spark, selections):
    records = [
        (i, datetime(2024, 1, 1), *selection, None)
        for i, selection in enumerate(selections)
    ]
    return make_table_df(spark, "dashboard_requests", records)


def test_audit_sample_is_uniform_and_ignores_order_and_duplicates(spark):
    stratum_sizes = {f"R{i}": 150 for i in range(15)} | {"EXACT": 20, "FEW": 3}
    regions = [
        region
        for region, n in (stratum_sizes | {"UNOFFICIAL": 5, None: 5}).items()
        for _ in range(n)
    ]
    cases_df = reports(
        spark,
        [{"region": region} for region in regions] + [{"year": None, "region": "FEW"}],
    )
    register_df = make_register_df(spark, *stratum_sizes)
    sample = rows(estimates.draw_audit_sample(cases_df, register_df))

    strata = Counter((region, size, weight) for _, _, region, _, size, weight in sample)
    assert strata == {
        (region, n, max(n / 20, 1)): min(n, 20) for region, n in stratum_sizes.items()
    }
    assert all(regions[row[0] - 1] == row[2] for row in sample)
    positions = [((row[0] - 1) % 150 + 0.5) / 150 for row in sample if row[4] == 150]
    assert sum(positions) / len(positions) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(positions))
    )

    duplicated_df = cases_df.union(cases_df.filter("report_id < 500")).repartition(7)
    assert rows(estimates.draw_audit_sample(duplicated_df, register_df)) == sample
    assert rows(estimates.draw_audit_sample(cases_df, register_df, seed=1)) != sample


def test_estimated_age_totals_are_within_sampling_error(spark):
    valid_df = inputs.reports(spark, get_data_dir("sf0.01")).dropna(
        subset=["year", "region", "cases"]
    )
    counts = defaultdict(list)
    for year, band, n in rows(valid_df.select("year", "age_band", "cases")):
        counts[year, band].append(n)
    preview = rows(analysis.preview_age_totals(spark, get_data_dir("sf0.01")))

    n_rows = sum(map(len, counts.values()))
    assert sum(row[2] for row in preview) == pytest.approx(
        n_rows / 10, abs=2 * math.sqrt(n_rows)
    )
    assert {key for key in counts if len(counts[key]) >= 200} <= {
        row[:2] for row in preview
    }
    within_tolerance = [
        abs(row[3] - sum(counts[row[:2]])) <= 12 * math.hypot(*counts[row[:2]])
        for row in preview
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(0)
    month_end = datetime(2022, 3, 1)
    delays = {
        "A": [rng.expovariate(1e-6) - 1e5 for _ in range(6000)],
        "B": [-0.25],
        "C": [1e6, 2e6],
    }
    records = [
        {
            "region": region,
            "report_month": 2,
            "submitted_at": month_end + timedelta(seconds=delay),
        }
        for region in delays
        for delay in delays[region]
    ] + [{"report_month": 13}, {"year": None}, {"region": None}]
    result = rows(
        estimates.compute_delay_quantiles(reports(spark, records), Period(2019, 2023))
    )
    assert [row[1:3] for row in result] == [
        (region, len(values)) for region, values in delays.items()
    ]
    for _, region, n, *quantiles in result:
        sorted_delays = sorted(map(math.floor, delays[region]))
        rank_tolerance = 0.002 * n + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_delays
            assert bisect_left(sorted_delays, value) <= probability * n + rank_tolerance
            assert (
                bisect_right(sorted_delays, value) >= probability * n - rank_tolerance
            )
