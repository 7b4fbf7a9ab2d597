"""Summary metrics, breakdowns by dimension and the yearly trend.

Each row holds a case count, so totals are sums of ``cases`` and include duplicate rows. Null labels
form their own group, and a group whose counts are all null has a null total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from epitally.functions.measures import sum_or_zero
from epitally.operators.slicing import Regions, filter_regions


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``is_empty``, including rows with a zero or null case count."""
    return df.groupBy(*by).agg(
        expr("count(*) AS n_rows"), expr("count(*) = 0 AS is_empty")
    )


def total_cases(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_cases``, which is 0 if there are no non-null counts."""
    return df.groupBy(*by).agg(sum_or_zero("cases").alias("total_cases"))


def region_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_regions``, the exact number of distinct regions."""
    return df.groupBy(*by).agg(count_distinct("region").alias("n_regions"))


def sum_by_dimension(
    df: DataFrame, dimension: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``total`` for each value of ``dimension`` in the input, unsorted."""
    return df.groupBy(*by, dimension).agg(F.sum("cases").alias("total"))


def cases_by_age(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``total`` per age band, sorted by label."""
    return sum_by_dimension(df, "age_band", by).orderBy(*by, "age_band")


def cases_by_sex(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``total`` per sex."""
    return sum_by_dimension(df, "sex", by)


def yearly_trend(
    df: DataFrame, regions: Regions = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``total`` per year in the selected regions, oldest first. Gaps are not filled."""
    return sum_by_dimension(filter_regions(df, regions), "year", by).orderBy(
        *by, "year"
    )


def compute_marginal_totals(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str] = ("region", "age_band", "sex"),
    measures: Sequence[str] = ("cases",),
) -> DataFrame:
    """Sum ``measures`` by ``keys``, dimension and label for several dimensions in a single pass.

    Unlike grouping sets, this preserves the input partitioning, so an input that is already
    partitioned by one of the keys is not shuffled again.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    unpivot_sql = f"stack({len(dimensions)}, {stack_args}) AS (dimension, label)"
    return (
        df.select(*keys, *measures, expr(unpivot_sql))
        .groupBy(*keys, "dimension", "label")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
