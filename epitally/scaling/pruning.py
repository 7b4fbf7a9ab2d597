"""Range partitioning and data skipping for looking up a batch's IDs in a much larger table."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from epitally.functions.columns import quoted
from epitally.scaling.joins import semi_join

_BLOCK_BITS = 16
_MAX_BLOCKS = 100_000
_MAX_RANGES = 16


def partition_by_id_range(
    df: DataFrame, key: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort rows so that each output file holds one sorted range of ``key``.

    ``partition_cols`` are the partition columns of the target table.
    """
    return df.repartitionByRange(*partition_cols, key).sortWithinPartitions(
        *partition_cols, key
    )


def deduplicate_by_id_range(
    df: DataFrame, key: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Partition rows like :func:`partition_by_id_range` and drop exact duplicates.

    Sorting makes duplicates adjacent, so this needs no extra shuffle or hash table.
    """
    value_cols = [
        quoted(name) for name in df.columns if name not in (*partition_cols, key)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, key, *value_cols).orderBy(key)
    )
    numbered_df = df.repartitionByRange(*partition_cols, key).withColumn(
        "_copy", row_number
    )
    return (
        numbered_df.filter("_copy = 1")
        .drop("_copy")
        .sortWithinPartitions(*partition_cols, key)
    )


def filter_by_batch_ids(
    table_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``table_df`` whose integer ``key`` is in the checkpointed ``batch_df``.

    A filter on a few ranges covering the batch's IDs is applied before the semi join. If the table
    was written with :func:`partition_by_id_range`, Parquet skips the files and pages outside them.
    """
    block_bounds_df = batch_df.groupBy(shiftright(key, _BLOCK_BITS)).agg(
        F.min(key), F.max(key)
    )
    id_ranges = sorted(
        (low, high) for _, low, high in block_bounds_df.take(_MAX_BLOCKS + 1)
    )
    if len(id_ranges) <= _MAX_BLOCKS:
        predicates = [
            f"{key} BETWEEN {low}L AND {high}L"
            for low, high in compute_covering_ranges(id_ranges)
        ]
        table_df = table_df.filter(" OR ".join(predicates) or "false")
    return semi_join(table_df, batch_df.select(key))


def compute_covering_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most ``_MAX_RANGES``, splitting at the widest gaps."""
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    widest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_RANGES - 1]
    split_points = sorted(
        {0, len(ranges), *(i for i in widest_gap_indices if gaps[i] >> _BLOCK_BITS)}
    )
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]
