"""Row numbers, running sums and lead values over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lead,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from epitally.functions.measures import zero_if_null
from epitally.scaling.limits import MAX_GROUP_ROWS_KEY, limit, get_shuffle_partitions
from epitally.scaling.scratch import checkpoint


def with_ordered_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    running: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group by the ``order`` columns, ascending with nulls first.

    Adds a 1-based ``position``, ``running_<c>`` (the running sum) for each ``running`` column and
    ``next_<c>`` (the lead value) for each ``following`` column. The ordering must have no ties,
    and ``df`` is scanned more than once, so it should be stored or checkpointed.

    A regular window sorts each group in a single task, so it is used only if the largest group is
    within the row limit. Otherwise, groups are range-partitioned and numbered in parallel.
    """
    max_group_size = df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    if max_group_size <= limit(df.sparkSession, MAX_GROUP_ROWS_KEY):
        return _apply_group_window(df, group, order, running, following)
    return _apply_range_partitioned_window(df, group, order, running, following)


def _apply_group_window(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    running: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        "*",
        row_number().over(window).cast("bigint").alias("position"),
        *(
            zero_if_null(F.sum(name).over(running_window)).alias(f"running_{name}")
            for name in running
        ),
        *(lead(name).over(window).alias(f"next_{name}") for name in following),
    )


def _apply_range_partitioned_window(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    running: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    # Range bounds are randomly sampled, so checkpoint to give both consumers the same partitioning.
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *group, *order)
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    partitioned_df = partitioned_df.withColumn("_piece", struct("_range", *group))

    segment_stats_df = partitioned_df.groupBy("_piece").agg(
        count("*").alias("_size"),
        *(F.sum(name).alias(f"_sum_{name}") for name in running),
        *(min_by(name, struct(*order)).alias(f"_first_{name}") for name in following),
    )
    group_window = Window.partitionBy(*(f"_piece.{name}" for name in group))
    ordered_window = group_window.orderBy("_piece._range")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets_df = segment_stats_df.select(
        "_piece",
        "_size",
        count("*").over(group_window).alias("_pieces"),
        F.sum("_size").over(preceding_window).alias("_rows_before"),
        *(
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in running
        ),
        *(
            lead(f"_first_{name}").over(ordered_window).alias(f"_after_{name}")
            for name in following
        ),
    ).filter("_pieces > 1")

    is_last_in_segment = col("position") == col("_size")
    adjusted_cols = {"position": col("position") + zero_if_null("_rows_before")}
    for name in running:
        adjusted_cols[f"running_{name}"] = col(f"running_{name}") + zero_if_null(
            f"_before_{name}"
        )
    for name in following:
        local_lead = col(f"next_{name}")
        next_segment_first = col(f"_after_{name}")
        adjusted_cols[f"next_{name}"] = when(
            is_last_in_segment, next_segment_first
        ).otherwise(local_lead)
    return (
        _apply_group_window(partitioned_df, ["_piece"], order, running, following)
        .join(broadcast(offsets_df), "_piece", "left")
        .withColumns(adjusted_cols)
        .drop("_range", *offsets_df.columns)
    )
