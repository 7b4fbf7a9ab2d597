"""Streaming ingestion of reports and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epitally.jobs.corrections import CorrectedTable
from epitally.jobs.loading import CASES_TABLE
from epitally.operators.versions import corrections_to_versions, reports_to_versions
from epitally.scaling.hot_keys import HotKeys, hash_bucket
from epitally.scaling.joins import broadcast_if_small
from epitally.scaling.pruning import deduplicate_by_id_range, filter_by_batch_ids
from epitally.scaling.scratch import checkpoint
from epitally.sources.store import Store
from epitally.streaming.batches import start


def start_report_ingest_stream(
    reports_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each report to the store's ``cases`` table once, however late its duplicates arrive.

    Batches are deduplicated against the table itself, which avoids unbounded streaming state and
    makes replays idempotent. Duplicates within a batch are dropped during the sort before writing;
    only hot keys that could overload a task are deduplicated before the shuffle.
    """

    def deduplicate_and_partition(df: DataFrame) -> DataFrame:
        return deduplicate_by_id_range(df, "report_id", ["year"])

    def append_batch(batch_df: DataFrame, _: int) -> None:
        batch_ids_df = batch_df.select("report_id")
        has_commits = bool(store.commits())
        if has_commits:
            # Every use of the batch re-reads and cleans all columns, regardless of the projection.
            batch_ids_df = checkpoint(batch_ids_df)
        new_df = HotKeys(
            batch_ids_df, [hash_bucket(batch_ids_df, "report_id")]
        ).without_hot_copies(batch_df)
        if has_commits:
            existing_ids_df = filter_by_batch_ids(
                store.read_all(CASES_TABLE).select("report_id"),
                batch_ids_df,
                "report_id",
            )
            new_df = new_df.join(
                broadcast_if_small(checkpoint(existing_ids_df)),
                "report_id",
                "left_anti",
            )
        with store.commit(fold=True) as commit:
            commit.append(CASES_TABLE, new_df, ["year"], deduplicate_and_partition)

    return start(reports_df, store, append_batch, interval)


def start_corrections_stream(
    reports_df: DataFrame,
    corrections_df: DataFrame,
    table: CorrectedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Update a corrected table and its totals as reports and corrections arrive in any order."""
    versions_df = reports_to_versions(reports_df).unionByName(
        corrections_to_versions(corrections_df)
    )
    return start(
        versions_df,
        table.store,
        lambda batch_df, _: table.add_versions(batch_df),
        interval,
    )
