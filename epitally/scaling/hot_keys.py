"""Hot key detection and salting to spread skewed data across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod, xxhash64

from epitally.functions.columns import ColumnOrName
from epitally.scaling.limits import get_shuffle_partitions
from epitally.scaling.scratch import checkpoint

SALT_COLUMN = "_salt"
# There are fewer hot buckets than tasks, so under 1 in 64 non-hot keys falls into a hot bucket.
_BUCKETS_PER_TASK = 64


class HotKeys:
    """The keys in ``df`` with more rows than an average task, and the task count each one needs.

    There are fewer hot keys than tasks, so the list is always small enough to broadcast.
    """

    def __init__(self, df: DataFrame, keys: Sequence[ColumnOrName]):
        self._hash = xxhash64(*keys)
        counts_df = df.groupBy(self._hash.alias("_hash")).agg(count("*").alias("_rows"))
        rows_per_task = counts_df.agg(F.sum("_rows")).scalar() / get_shuffle_partitions(
            df
        )
        num_tasks = ceil(col("_rows") / rows_per_task).cast("int").alias("_tasks")
        self._hot = checkpoint(
            counts_df.select("_hash", num_tasks).filter("_tasks > 1")
        )

    def with_one_salt(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is derived from the input partition ID, so it also spreads identical rows and is
        stable across task retries.
        """
        return self._salted(df, "pmod(spark_partition_id(), coalesce(_tasks, 1))")

    def with_every_salt(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key. Non-hot keys have a single salt."""
        return self._salted(lookup_df, "explode(sequence(0, coalesce(_tasks, 1) - 1))")

    def without_hot_copies(
        self,
        df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
    ) -> DataFrame:
        """Deduplicate the rows of hot keys, map-side first. Other rows pass through unchanged.

        ``deduplicate`` is the aggregation that decides which rows to keep for each key.
        """
        if self._hot.isEmpty():
            return df
        hot_keys_df = broadcast(self._hot)
        join_condition = self._hash == col("_hash")
        deduplicated_df = deduplicate(df.join(hot_keys_df, join_condition, "left_semi"))
        return df.join(hot_keys_df, join_condition, "left_anti").unionByName(
            deduplicated_df
        )

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(broadcast(self._hot), self._hash == col("_hash"), "left")
        return joined_df.withColumn(SALT_COLUMN, expr(salt_expr)).drop(
            "_hash", "_tasks"
        )


def hash_bucket(df: DataFrame, key: str) -> Column:
    """Return a hash bucket for :class:`HotKeys` to count in place of a nearly unique ``key``.

    With bucketed keys, each task shuffles one count per bucket instead of one per row. A bucket
    that contains a hot key is always hot itself.
    """
    return pmod(xxhash64(key), lit(_BUCKETS_PER_TASK * get_shuffle_partitions(df)))


def repartition_with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` to write fewer files, salting hot keys to split them across tasks."""
    salted_df = HotKeys(df, keys).with_one_salt(df)
    return salted_df.hint("rebalance", *keys, SALT_COLUMN).drop(SALT_COLUMN)
