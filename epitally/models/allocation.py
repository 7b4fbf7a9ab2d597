"""Proportional allocation of cases with unknown age or sex to the known groups."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, pandas_udf

from epitally.functions.columns import text_array
from epitally.functions.labels import label_index
from epitally.functions.measures import zero_if_null
from epitally.scaling.tasks import task_function
from epitally.schema import AGE_ORDER, SEXES

# Each group's counts form an age band by sex grid, where index 0 means "unknown".
_GRID_SHAPE = (len(AGE_ORDER) + 1, len(SEXES) + 1)


def allocate_unknown_cases(
    df: DataFrame, by: Sequence[str] = (), passes: int = 20
) -> DataFrame:
    """Return ``known_cases`` and an ``estimate`` of all cases per official age band and sex.

    Uses expectation-maximisation with uniform initial estimates. Each pass distributes a count over
    the cells compatible with its labels, in proportion to their current estimates. Only positive
    counts are used, and each group's estimates sum to their total.
    """
    band_index = zero_if_null(label_index("age_band", AGE_ORDER) + 1)
    cell_index = band_index * _GRID_SHAPE[1] + zero_if_null(
        label_index("sex", SEXES) + 1
    )
    dense_counts_sql = f"transform(sequence(0, {_GRID_SHAPE[0] * _GRID_SHAPE[1] - 1}), i -> coalesce(sums[i], 0))"
    estimate_udf = pandas_udf(lambda counts: _run_em(counts, passes), "array<double>")
    return (
        df.where("cases > 0")
        .groupBy(*by, cell_index.alias("slot"))
        .agg(F.sum("cases").alias("cases"))
        .groupBy(*by)
        .agg(expr("map_from_entries(collect_list(struct(slot, cases))) AS sums"))
        .withColumn("counts", expr(dense_counts_sql))
        .withColumn("estimates", estimate_udf("counts"))
        .withColumn("age_band", explode(text_array(AGE_ORDER)))
        .withColumn("sex", explode(text_array(SEXES)))
        .select(
            *by,
            "age_band",
            "sex",
            get("counts", cell_index).alias("known_cases"),
            get("estimates", cell_index).alias("estimate"),
        )
    )


@task_function
def _run_em(counts: pd.Series, passes: int) -> pd.Series:
    """Run EM on a batch of flattened grids, allocating the unknown margins to the known cells."""
    grids = np.array(counts.tolist(), dtype=float).reshape(-1, *_GRID_SHAPE)
    unknown_by_axes = {
        (2,): grids[:, 1:, :1],
        (1,): grids[:, :1, 1:],
        (1, 2): grids[:, :1, :1],
    }
    estimates = np.ones_like(grids[:, 1:, 1:])
    for _ in range(passes):
        updated = grids[:, 1:, 1:].copy()
        for axes, cases in unknown_by_axes.items():
            marginals = estimates.sum(axis=axes, keepdims=True)
            updated += cases * estimates / np.where(marginals > 0, marginals, 1)
        estimates = updated
    padded = np.pad(estimates, ((0, 0), (1, 0), (1, 0)))
    return pd.Series(list(padded.reshape(-1, _GRID_SHAPE[0] * _GRID_SHAPE[1])))
