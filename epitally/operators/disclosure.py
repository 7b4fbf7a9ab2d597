"""Statistical disclosure control: suppress counts that could identify people in published tables."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from epitally.functions.months import Period
from epitally.operators.rates import with_total_cases
from epitally.scaling.limits import get_shuffle_partitions
from epitally.scaling.tasks import task_function
from epitally.schema import AGE_ORDER, DIMENSIONS, SEXES

SUBTOTAL = "ALL"

# Valid patterns for a row's three cells (two sexes and their subtotal): never suppress exactly one.
_SUPPRESSION_PATTERNS = ((0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0), (1, 1, 1))


def build_official_cells(
    df: DataFrame, register_df: DataFrame, period: Period
) -> DataFrame:
    """Return ``total_cases`` for every combination of year and official region, age band and sex."""
    grid_df = register_df.select("region")
    for name, labels in (
        ("year", period.years),
        ("age_band", AGE_ORDER),
        ("sex", SEXES),
    ):
        grid_df = grid_df.withColumn(name, explode(lit(list(labels))))
    return with_total_cases(grid_df, df, list(DIMENSIONS))


def _flag_small_cells(cells_df: DataFrame, min_count: int) -> DataFrame:
    return cells_df.withColumn(
        "is_suppressed", col("total_cases").between(1, min_count - 1)
    )


def _mask_suppressed_cells(cells_df: DataFrame) -> DataFrame:
    return cells_df.selectExpr(
        *DIMENSIONS, "IF(is_suppressed, NULL, total_cases) AS cases", "is_suppressed"
    )


def suppress_small_cells(cells_df: DataFrame, min_count: int = 5) -> DataFrame:
    """Suppress positive counts below ``min_count`` in the output of :func:`build_official_cells`."""
    return _mask_suppressed_cells(_flag_small_cells(cells_df, min_count))


def suppress_with_subtotals(
    cells_df: DataFrame, min_count: int = 5, spare_zeros: bool = False
) -> DataFrame:
    """Add subtotals and suppress cells so that no small count can be recovered by subtraction.

    ``cells_df`` comes from :func:`build_official_cells`. Each year and region forms an age-by-sex
    table with subtotals labelled ``ALL``. Secondary suppression minimizes the number of additional
    cells, breaking ties by fewest zeros, then fewest subtotals, then smallest counts. Suppressing a
    zero offers little protection, so ``spare_zeros`` does so only as a last resort, even if more
    cells are suppressed as a result. The output does not distinguish primary from secondary
    suppression.

    Totals across regions or years are not protected and must not be published with this output.
    """
    table_keys = ["year", "region"]
    with_subtotals_df = (
        cells_df.withColumn("age_band", explode(array("age_band", lit(SUBTOTAL))))
        .withColumn("sex", explode(array("sex", lit(SUBTOTAL))))
        .repartition(get_shuffle_partitions(cells_df), *table_keys)
        .groupBy(*DIMENSIONS)
        .agg(F.sum("total_cases").alias("total_cases"))
    )
    flagged_df = _flag_small_cells(with_subtotals_df, min_count)

    def suppress_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        return _add_secondary_suppression(group_pdf, spare_zeros)

    return _mask_suppressed_cells(
        flagged_df.groupBy(*table_keys).applyInPandas(suppress_group, flagged_df.schema)
    )


@task_function
def _add_secondary_suppression(table: pd.DataFrame, spare_zeros: bool) -> pd.DataFrame:
    """Apply minimum-cost secondary suppression to one table, by dynamic programming over its rows.

    In a three-column table, no suppressed value can be derived if and only if no row or column has
    exactly one suppressed cell. The state therefore only tracks whether each column has zero, one
    or multiple suppressed cells so far.
    """
    if not table["is_suppressed"].any():
        return table
    table = table.sort_values(["age_band", "sex"])
    cells = list(table.itertuples())
    best_plans = {(0, 0, 0): ((0, 0, 0, 0, 0), ())}
    for start in range(0, len(cells), 3):
        options = list(_get_suppression_options(cells[start : start + 3], spare_zeros))
        next_plans = {}
        for state, (cost, flags) in best_plans.items():
            for pattern, pattern_cost in options:
                next_state = tuple(min(a + b, 2) for a, b in zip(state, pattern))
                plan = (
                    tuple(a + b for a, b in zip(cost, pattern_cost)),
                    flags + pattern,
                )
                next_plans[next_state] = min(plan, next_plans.get(next_state, plan))
        best_plans = next_plans
    _, flags = min(plan for state, plan in best_plans.items() if 1 not in state)
    return table.assign(is_suppressed=[bool(flag) for flag in flags])


def _get_suppression_options(row_cells: list, spare_zeros: bool):
    """Yield each pattern that suppresses a row's small cells, with its costs in priority order."""
    for pattern in _SUPPRESSION_PATTERNS:
        if all(flag >= cell.is_suppressed for flag, cell in zip(pattern, row_cells)):
            secondary_cells = [
                cell
                for flag, cell in zip(pattern, row_cells)
                if flag > cell.is_suppressed
            ]
            n_zeros = sum(cell.total_cases == 0 for cell in secondary_cells)
            n_subtotals = sum(
                SUBTOTAL in (cell.age_band, cell.sex) for cell in secondary_cells
            )
            n_cases = sum(abs(cell.total_cases) for cell in secondary_cells)
            yield pattern, (
                n_zeros * spare_zeros,
                len(secondary_cells),
                n_zeros,
                n_subtotals,
                n_cases,
            )
