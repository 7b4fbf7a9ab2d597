"""A case table that supports upserts and deletes, with incrementally maintained totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, struct

from epitally.operators.versions import (
    PRECEDENCE_COLUMNS,
    VERSION_COLUMNS,
    version_struct,
    compute_cell_deltas,
    corrections_to_versions,
    latest_versions,
    reports_to_versions,
)
from epitally.scaling.hot_keys import HotKeys, hash_bucket
from epitally.scaling.joins import anti_join, left_join
from epitally.scaling.pruning import partition_by_id_range, filter_by_batch_ids
from epitally.scaling.scratch import checkpoint
from epitally.schema import CASE_COLUMNS, DIMENSIONS
from epitally.sources.store import Commit, Store

_VERSIONS_TABLE = "versions"
_TOTALS_TABLE = "totals"
_MEASURES = ("n_reports", "n_counted", "cases")


class CorrectedTable:
    """Merge-on-read table of the latest report versions, with totals by year, region, age and sex.

    The first commit is the base snapshot. Each later commit contains only the versions that
    supersede stored ones, plus totals updated by their deltas, so a merge never rewrites or
    re-aggregates the whole table. Deletes are stored as tombstone versions. Merges are therefore
    idempotent and independent of ordering and batching. Each merge is one atomic commit, so an
    interrupted run leaves either the old table or the new one.

    Files are range-partitioned by report id. A merge reads only the ranges that overlap its batch,
    and shuffles only about as many stored rows as the batch contains.

    If ``keep_totals`` is false, only reports are stored until :meth:`compact` runs with it enabled.
    """

    def __init__(self, spark: SparkSession, root: str, keep_totals: bool = True):
        self.store = Store(spark, root)
        self.keep_totals = keep_totals

    def add_reports(self, reports_df: DataFrame) -> None:
        """Insert cleaned reports that are not already in the table."""
        incoming_df = reports_to_versions(reports_df).distinct()
        if self.store.commits():
            self._merge(
                _partition_by_report_id(self._outranking(checkpoint(incoming_df)))
            )
        else:
            self._write_base(_partition_by_report_id(incoming_df))

    def add_corrections(self, corrections_df: DataFrame) -> None:
        """Apply cleaned corrections as updates, inserts and deletes."""
        self.add_versions(corrections_to_versions(corrections_df))

    def add_versions(self, versions: DataFrame) -> None:
        """Upsert any mix of original and corrected versions.

        Deduplication to each report's latest version reuses the shuffle that sorts the batch for
        writing. Only hot keys, with enough versions to overload a task, are deduplicated earlier.
        """
        batch_df = checkpoint(versions.select(*VERSION_COLUMNS))
        hot_keys = HotKeys(batch_df, [hash_bucket(batch_df, "report_id")])
        incoming_df = hot_keys.without_hot_copies(batch_df, latest_versions)
        if self.store.commits():
            self._merge(
                _get_latest_versions(self._outranking(incoming_df), carried=["held"])
            )
        else:
            self._write_base(_get_latest_versions(incoming_df))

    def reports(self) -> DataFrame:
        """Return one row per non-deleted report, with an ``is_corrected`` flag."""
        active_df = self._current_versions().filter("NOT is_delete")
        return active_df.selectExpr(
            "report_id", *CASE_COLUMNS, "correction_id IS NOT NULL AS is_corrected"
        )

    def totals(self, by: Sequence[str] = DIMENSIONS) -> DataFrame:
        """Return ``n_reports`` and ``total`` per group, reading only the pre-aggregated totals."""
        return (
            self.store.read(_TOTALS_TABLE)
            .groupBy(*by)
            .agg(
                expr("sum(n_reports) AS n_reports"),
                expr("sum(IF(n_counted > 0, cases, NULL)) AS total"),
            )
        )

    def compact(self) -> None:
        """Compact all commits into a new base snapshot to speed up reads after many merges."""
        self._write_base(_partition_by_report_id(self._current_versions()))

    def _current_versions(self) -> DataFrame:
        base_commit, *merge_commits = self.store.live_commits()
        if not merge_commits:
            return base_commit.read(_VERSIONS_TABLE)
        updates_df = self.store.read_all(_VERSIONS_TABLE, merge_commits)
        unchanged_df = anti_join(
            base_commit.read(_VERSIONS_TABLE), updates_df.select("report_id")
        )
        return unchanged_df.unionByName(latest_versions(updates_df))

    def _write_base(self, versions: DataFrame) -> None:
        with self.store.commit(replace=True) as commit:
            _write_versions(commit, versions)
            if self.keep_totals:
                _write_totals(commit, compute_cell_deltas(commit.read(_VERSIONS_TABLE)))

    def _outranking(self, incoming_df: DataFrame) -> DataFrame:
        """Filter a checkpointed batch to new or newer versions; ``held`` is the stored version."""
        stored_df = filter_by_batch_ids(
            self.store.read_all(_VERSIONS_TABLE), incoming_df, "report_id"
        )
        # Each merge stores at most one version per report, so a pre-shuffle sort saves little.
        by_report = stored_df.repartition("report_id").groupBy("report_id")
        current_df = checkpoint(by_report.agg(F.max(version_struct()).alias("held")))
        is_newer = struct(*PRECEDENCE_COLUMNS) > struct(
            *(f"held.{name}" for name in PRECEDENCE_COLUMNS)
        )
        return left_join(incoming_df, current_df, "report_id").filter(
            isnull("held") | is_newer
        )

    def _merge(self, updates_df: DataFrame) -> None:
        """Commit one version per report, superseding the stored version in the ``held`` column."""
        updates_df = checkpoint(updates_df)
        if updates_df.isEmpty():
            return
        with self.store.commit(fold=True) as commit:
            _write_versions(commit, updates_df.drop("held"))
            if self.keep_totals:
                superseded_df = updates_df.filter("held IS NOT NULL").select("held.*")
                deltas_df = compute_cell_deltas(updates_df).unionByName(
                    compute_cell_deltas(superseded_df, sign=-1)
                )
                _write_totals(
                    commit, self.store.read(_TOTALS_TABLE).unionByName(deltas_df)
                )


def _partition_by_report_id(versions: DataFrame) -> DataFrame:
    return partition_by_id_range(versions, "report_id")


def _get_latest_versions(versions: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return each report's latest version. Partitioning by id range avoids a second shuffle."""
    return latest_versions(
        _partition_by_report_id(versions), carried
    ).sortWithinPartitions("report_id")


def _write_versions(commit: Commit, versions: DataFrame) -> None:
    """Write range-partitioned versions, repartitioning only if earlier commits are merged in."""
    if commit.folded:
        commit.append(_VERSIONS_TABLE, versions, arrange=_partition_by_report_id)
    else:
        commit.append(_VERSIONS_TABLE, versions)


def _write_totals(commit: Commit, partial_totals_df: DataFrame) -> None:
    totals_df = partial_totals_df.groupBy(*DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    commit.write(_TOTALS_TABLE, totals_df.filter("n_reports > 0"))
