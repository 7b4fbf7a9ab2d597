"""Shared streaming helpers: file sources and writing micro-batches to a store."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from epitally.operators.cleaning import prepare
from epitally.session import setting
from epitally.sources.files import require_input
from epitally.sources.store import Commit, Store
from epitally.sources.tables import TABLE_SCHEMAS

FILES_PER_BATCH = 10_000
STATE_PARTITIONS = 4
# Each version of a stream's table stays readable for at least this many subsequent commits.
GRACE_COMMITS = 100


def create_file_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataStreamReader:
    """Create a streaming reader for files arriving in ``folder``."""
    require_input(spark, folder)
    # By default, Spark ignores files that are over a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream cleaned ``case_reports`` or ``case_corrections`` rows from incoming Parquet files."""
    reader = create_file_stream_reader(spark, folder, files_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    return prepare(reader.parquet(folder))


def start(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent. The
    query periodically expires its own superseded commits.
    """

    def process_and_expire(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % GRACE_COMMITS == 0:
            store.expire(GRACE_COMMITS)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_and_expire)
        .start()
    )


def with_state_partitions(
    spark: SparkSession, partitions: int
) -> AbstractContextManager:
    """Permanently set the state partition count of queries first started in this context.

    A query inherits the session's shuffle partition count when it starts. That count suits a
    shuffle of all reports, but would spread a few thousand aggregates over thousands of state
    stores, each of which must commit in every micro-batch.
    """
    return setting(spark, "spark.sql.shuffle.partitions", partitions)


def upsert(
    commit: Commit, table: str, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into a small table by ``key``, rewrite it in full and return it.

    Each row carries the ``batch_no`` of its last update, and the highest wins. Key matching is
    null-safe.
    """
    merged_df = updates_df
    if commit.store.commits():
        value_cols = [name for name in updates_df.columns if name not in key]
        latest_values = (max_by(name, "batch_no").alias(name) for name in value_cols)
        merged_df = (
            updates_df.unionByName(commit.store.read(table))
            .groupBy(*key)
            .agg(*latest_values)
        )
    commit.write(table, merged_df)
    return commit.read(table)
