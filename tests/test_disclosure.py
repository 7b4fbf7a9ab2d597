"""Test that small counts are neither published nor recoverable, and that suppression is minimal."""

import random
from collections import defaultdict
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest

from epitally.functions.months import Period
from epitally.operators.disclosure import (
    SUBTOTAL,
    build_official_cells,
    suppress_with_subtotals,
)
from epitally.plans.exports import complementary_suppression, small_cell_release
from epitally.schema import AGE_ORDER, SEXES
from tests.support import get_data_dir, make_register_df, reports

BANDS = (*AGE_ORDER, SUBTOTAL)
COLUMNS = (*SEXES, SUBTOTAL)
TABLE_CELLS = list(product(BANDS, COLUMNS))
# One equation per row and column: the sum of its cells minus its subtotal equals 0.
SUM_CONSTRAINTS = np.array(
    [
        [(a == band) * (-1 if s == SUBTOTAL else 1) for a, s in TABLE_CELLS]
        for band in BANDS
    ]
    + [
        [(s == sex) * (-1 if a == SUBTOTAL else 1) for a, s in TABLE_CELLS]
        for sex in COLUMNS
    ]
)


def find_recoverable_cells(suppressed):
    """Return the suppressed cells whose values are uniquely determined by the sum constraints."""
    equations = SUM_CONSTRAINTS[:, suppressed]
    projection_diag = np.diag(np.linalg.pinv(equations) @ equations)
    return {
        cell
        for cell, leverage in zip(suppressed, projection_diag)
        if leverage > 1 - 1e-9
    }


@pytest.fixture(scope="module")
def tables(spark):
    """Return the true and published values of all cells for each region."""
    rng = random.Random(0)
    pools = (
        [1, 3] + [5, 8, 20, 60] * 3,
        [0, 0, 0, 0, 2, 9],
        [0, 1, 4, 7, 7, 30],
        [0],
        [-3, 0, 3, 8],
    )
    counts = {
        f"R{i}": np.reshape(rng.choices(pools[i % 5], k=12), (6, 2)) for i in range(60)
    }
    records = [
        {"region": region, "age_band": AGE_ORDER[a], "sex": SEXES[s], "cases": int(n)}
        for region, cells in counts.items()
        for (a, s), n in np.ndenumerate(cells)
    ]
    cells_df = build_official_cells(
        reports(spark, records), make_register_df(spark, *counts), Period(2022, 2022)
    )
    published = defaultdict(dict)
    for row in suppress_with_subtotals(cells_df).collect():
        assert row.is_suppressed == (row.cases is None)
        published[row.region][row.age_band, row.sex] = row.cases
    with_row_totals = {
        region: np.c_[cells, cells.sum(axis=1)] for region, cells in counts.items()
    }
    return [
        (
            np.r_[with_row_totals[region].ravel(), with_row_totals[region].sum(axis=0)],
            [published[region][cell] for cell in TABLE_CELLS],
        )
        for region in counts
    ]


def test_published_counts_are_correct_and_not_small(tables):
    for true_values, published in tables:
        assert all(
            p is None or (p == t and not 1 <= p <= 4)
            for t, p in zip(true_values, published)
        )


def test_suppressed_cells_are_not_recoverable_from_subtotals(tables):
    for _, published in tables:
        assert not find_recoverable_cells(
            [i for i, value in enumerate(published) if value is None]
        )


def test_suppression_is_minimal(tables):
    for true_values, published in tables:
        small_cells = [i for i, value in enumerate(true_values) if 1 <= value <= 4]
        other_cells = [i for i in range(len(true_values)) if i not in small_cells]
        for size in range(published.count(None) - len(small_cells)):
            for complementary_cells in combinations(other_cells, size):
                assert find_recoverable_cells(
                    [*small_cells, *complementary_cells]
                ) & set(small_cells)


@pytest.mark.parametrize(
    "spare_zeros, n_hidden, n_zeros_shown", [(False, 6, 10), (True, 7, 11)]
)
def test_spare_zeros_can_suppress_more_cells(
    spark, spare_zeros, n_hidden, n_zeros_shown
):
    counts = [(0, 1, 9), (1, 0, 4), (2, 0, 1), (2, 1, 1)]
    records = [
        {"age_band": AGE_ORDER[a], "sex": SEXES[s], "cases": n} for a, s, n in counts
    ]
    cells_df = build_official_cells(
        reports(spark, records), make_register_df(spark, "A"), Period(2022, 2022)
    )
    published = [
        row.cases
        for row in suppress_with_subtotals(cells_df, spare_zeros=spare_zeros).collect()
    ]
    assert (published.count(None), published.count(0)) == (n_hidden, n_zeros_shown)


@pytest.mark.parametrize("release", [small_cell_release, complementary_suppression])
def test_output_files_contain_no_small_counts(spark, tmp_path, release):
    n_rows = release(spark, get_data_dir("sf0.001"), out_dir=str(tmp_path)).count()
    lines_per_file = [
        path.read_text("utf-8-sig").splitlines()
        for path in Path(tmp_path).rglob("part-*")
    ]
    assert {lines[0] for lines in lines_per_file} == {
        "year,region,age_band,sex,cases,is_suppressed"
    }
    counts = [line.split(",")[-2] for lines in lines_per_file for line in lines[1:]]
    assert len(counts) == n_rows and "" in counts and not set(counts) & set("1234")
