"""Test the supervision hierarchy and region adjacency operators against brute-force references."""

import random

import numpy as np
import pytest

from epitally.operators.geography import find_hotspot_clusters, smooth_rates
from epitally.operators.hierarchy import compute_network_totals
from tests.support import MALE, assert_rows_equal, reports, rows, make_table_df


def make_chain(ids):
    return dict(zip(ids, [None, *ids]))


def make_cycle(ids):
    return dict(zip(ids, [ids[-1], *ids]))


def shuffled(ids):
    return random.Random(0).sample(ids, len(ids))


def assert_network_totals(spark, parents):
    own_cases = {facility: facility % 7 - 1 for facility in parents}
    subtree_cases = {facility: [] for facility in parents}
    for facility in parents:
        ancestor, visited = facility, set()
        while ancestor in parents and ancestor not in visited:
            visited.add(ancestor)
            subtree_cases[ancestor].append(own_cases[facility])
            ancestor = parents[ancestor]
    facilities = [
        (key, None, None, None, parent, None, None) for key, parent in parents.items()
    ]
    records = [
        {"facility_id": key, "cases": n or None}
        for key, n in (own_cases | {None: 9, -5: 9}).items()
    ]
    totals_df = compute_network_totals(
        reports(spark, records), make_table_df(spark, "facilities", facilities)
    )
    assert_rows_equal(
        totals_df,
        [
            (key, len(counts), own_cases[key], sum(counts))
            for key, counts in subtree_cases.items()
        ],
    )


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param({}, id="none"),
        pytest.param({1: 1, 2: 77, 3: None}, id="own, unknown and no parent"),
        pytest.param(make_chain(shuffled(range(300))), id="long chain"),
        pytest.param(
            make_cycle(shuffled(range(32))) | make_cycle(range(40, 53)),
            id="circles only",
        ),
        pytest.param(make_chain(range(40)) | {0: 1}, id="long tail on a circle"),
    ],
)
def test_network_totals(spark, parents):
    assert_network_totals(spark, parents)


def test_network_totals_on_random_graph(spark, either_size):
    rng = random.Random(3)
    assert_network_totals(
        spark, {i: i // 20 * 20 + rng.randrange(21) for i in range(200)}
    )


def make_population_df(spark, residents, year=2022):
    records = [(region, year, "0-4", MALE, n) for region, n in residents.items()]
    return make_table_df(spark, "region_population", records)


def test_hotspot_clusters_span_long_chains_and_split_at_region_on_threshold(spark):
    path = shuffled([f"R{i:02}" for i in range(41)])
    # The pooled rate is 1 in 25, so 10 cases among 200 residents is exactly 1.25 times that.
    cases = dict.fromkeys(path, 100) | {path[30]: 10}
    residents = dict.fromkeys(path, 200) | {"EMPTY": 4010 * 25 - 41 * 200}
    result_df = find_hotspot_clusters(
        reports(spark, [{"region": region, "cases": n} for region, n in cases.items()]),
        make_population_df(spark, residents),
        make_table_df(spark, "region_borders", list(zip(path, path[1:]))),
    )
    clusters = (path[:30], path[31:])
    assert_rows_equal(
        result_df,
        [(2022, 1, r, 100, min(c), len(c), 100 * len(c)) for c in clusters for r in c],
    )


@pytest.mark.parametrize(
    "sizes", [[1, 2, 30], [1, 50_000, 10**9], [400_000, 3_000_000]]
)
def test_smoothed_rates_match_linear_system_solution(spark, sizes):
    rng = random.Random(1)
    regions = [f"R{i:02}" for i in range(30)]
    residents = np.array(rng.choices(sizes, k=30))
    cases = np.array([rng.randrange(-3, 20) for _ in regions])
    edges = {(rng.randrange(27), rng.randrange(27)) for _ in range(45)}
    edges |= {(0, 1), (1, 0), (29, 29)}
    borders = [(regions[a], regions[b]) for a, b in edges] + [
        (regions[28], "NO RESIDENTS")
    ]

    adjacency = np.zeros((30, 30))
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = a != b
    degree = adjacency.sum(axis=1)
    raw_rates = cases.clip(0) / residents * 1e5
    self_weight = np.where(degree > 0, residents / (residents + 1e6), 1)
    neighbour_weights = ((1 - self_weight) / degree.clip(1))[:, None] * adjacency
    expected = np.linalg.solve(np.eye(30) - neighbour_weights, self_weight * raw_rates)

    result_df = smooth_rates(
        reports(
            spark,
            [
                {"region": region, "cases": n}
                for region, n in zip(regions, cases.tolist())
            ],
        ),
        make_population_df(
            spark, dict(zip(regions, residents.tolist())) | {"NO RESIDENTS": 0}
        ),
        make_table_df(spark, "region_borders", borders),
    )
    assert np.array([row[2:] for row in rows(result_df)]) == pytest.approx(
        np.c_[raw_rates, expected], rel=1e-8
    )
