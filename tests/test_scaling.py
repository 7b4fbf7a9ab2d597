"""Test that skew handling and size checks take effect without changing query results."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number, spark_partition_id

from epitally.errors import EpitallyError, SizeLimitError
from epitally.scaling import limits
from epitally.scaling.hot_keys import repartition_with_salt
from epitally.scaling.joins import skew_aware_join, salted_join
from epitally.scaling.ordering import with_ordered_window_columns
from epitally.scaling.pruning import compute_covering_ranges, filter_by_batch_ids
from epitally.scaling.scratch import checkpoint, new_scratch_path, get_checkpoint_dir
from epitally.session import setting
from epitally.sources.tables import create_local_df
from tests.support import LARGE_DATA_CONFIG, get_physical_plan, rows, settings

LARGE_DATA_NO_AQE_CONFIG = LARGE_DATA_CONFIG | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def skewed(spark):
    key_expr = "CASE pmod(id, 10) WHEN 0 THEN NULL WHEN 1 THEN id WHEN 2 THEN id ELSE 7 END AS key"
    return spark.range(2000, numPartitions=12).selectExpr(key_expr, "id")


def largest_partition_share(df):
    partition_sizes = [n for _, n in rows(df.groupBy(spark_partition_id()).count())]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(300).selectExpr("id div 2 AS key", "id AS value")
    assert rows(salted_join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_skew_aware_join_broadcasts_only_within_size_limit(spark, skewed):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS text")
    with settings(
        spark, LARGE_DATA_NO_AQE_CONFIG | {limits.MAX_BROADCAST_BYTES_KEY: 110_000}
    ):
        assert "SortMergeJoin" not in get_physical_plan(
            skew_aware_join(skewed, lookup_df, ["key"], "left")
        )
    with settings(
        spark, LARGE_DATA_NO_AQE_CONFIG | {limits.MAX_BROADCAST_BYTES_KEY: 100_000}
    ):
        joined_df = skew_aware_join(skewed, lookup_df, ["key"], "left")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert (
            largest_partition_share(joined_df)
            < 0.45
            < 0.7
            < largest_partition_share(skewed.join(lookup_df, "key", "left"))
        )


def test_repartition_with_salt_splits_only_hot_key(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_rows = rows(
            repartition_with_salt(skewed, ["key"]).withColumn(
                "task", spark_partition_id()
            )
        )
    assert [row[:2] for row in partitioned_rows] == rows(skewed)
    assert (
        len({partition_id for key, _, partition_id in partitioned_rows if key is None})
        == 1
    )
    assert (
        len({partition_id for key, _, partition_id in partitioned_rows if key == 7}) > 2
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_range_partitioned_window_matches_single_window(spark, skewed, group):
    df = skewed.selectExpr(
        "*", "nullif(pmod(id, 7), 0) AS a", "IF(id < 900, NULL, id - 950) AS v"
    )
    options = {"order": ["a", "id"], "running": ["v"], "following": ["v", "a"]}
    expected = rows(with_ordered_window_columns(df, group, **options))
    with settings(spark, LARGE_DATA_NO_AQE_CONFIG):
        range_partitioned_df = with_ordered_window_columns(df, group, **options)
        assert "_piece" in get_physical_plan(range_partitioned_df)
        assert rows(range_partitioned_df) == expected


def test_checkpoint_can_be_joined_to_its_source(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_window = Window.partitionBy("key").orderBy("id")
        first_per_key_df = checkpoint(
            skewed.withColumn("n", row_number().over(key_window)).filter("n = 1")
        )
        assert skew_aware_join(skewed, first_per_key_df, ["key", "id"]).count() == 401


def test_collect_raises_above_row_limit(spark):
    with settings(spark, {limits.MAX_LOCAL_ROWS_KEY: 3}):
        assert len(limits.collect_with_size_check(spark.range(3), "numbers")) == 3
        with pytest.raises(SizeLimitError, match="more than 3 numbers"):
            limits.collect_with_size_check(spark.range(4), "numbers")


def test_id_range_count_is_capped_and_all_intervals_are_covered():
    intervals = [(i**3 << 10, (i**3 << 10) + 5) for i in range(-50, 50)]
    ranges = compute_covering_ranges(intervals)
    assert len(ranges) == 16 and compute_covering_ranges([]) == []
    assert all(
        any(start <= low and high <= end for start, end in ranges)
        for low, high in intervals
    )
    assert compute_covering_ranges([(1, 2), (9, 10), (10**6, 10**6)]) == [
        (1, 10),
        (10**6, 10**6),
    ]


def test_id_range_filters_are_pushed_down_to_parquet_scan(spark, tmp_path):
    spark.range(0, 10**7, 10**4).write.parquet(f"{tmp_path}/t")
    batch_ids = [(-(2**63),), (0,), (1,), (5_000_000,), (2**63 - 1,)]
    filtered_df = filter_by_batch_ids(
        spark.read.parquet(f"{tmp_path}/t"),
        create_local_df(spark, batch_ids, "id bigint"),
        "id",
    )
    assert "PushedFilters: [Or(" in get_physical_plan(filtered_df)
    assert rows(filtered_df) == [(0,), (5_000_000,)]


def test_overlapping_config_overrides_restore_original_value(spark):
    first_override = setting(spark, "spark.x", 1)
    second_override = setting(spark, "spark.x", 2)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get("spark.x") == "2"
    assert spark.conf.get("spark.x", None) is None


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        get_checkpoint_dir(spark).rstrip("/") + "/x-"
    )
    assert get_checkpoint_dir(spark) == (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_missing_checkpoint_dir_raises(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(EpitallyError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=stub_context))
