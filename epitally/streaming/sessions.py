"""Sessionization: group each facility's rows into sessions separated by an inactivity gap.

Spark's session windows either drop late rows or emit every session in every batch. Here each batch
appends to a changelog instead: new sessions with ``sign`` 1, and retractions of the sessions merged
into them with ``sign`` -1. A change is written to every month partition that its session overlaps,
so a batch reads only the months that it has rows in.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from epitally.functions.months import to_wall_clock_seconds
from epitally.scaling.joins import broadcast_if_small
from epitally.scaling.limits import collect_with_size_check
from epitally.scaling.scratch import checkpoint
from epitally.sources.store import Commit, Store
from epitally.streaming.batches import start

_CHANGELOG_TABLE = "session_changes"
_SESSION_COLUMNS = ("facility_id", "first_at", "last_at", "n_rows", "total_cases")


def start_sessions_stream(
    reports_df: DataFrame,
    store: Store,
    gap_minutes: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each facility's sessions, which end after more than ``gap_minutes`` of inactivity.

    Late rows are included and may merge two sessions into one. See :func:`read_sessions`.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if store.has(label):
            return
        partial_sessions_df = _aggregate_time_buckets(batch_df, gap_minutes).withColumn(
            "sign", lit(1)
        )
        if store.commits():
            partial_sessions_df = checkpoint(partial_sessions_df)
            nearby_df = _find_nearby_sessions(
                store.read_all(_CHANGELOG_TABLE), partial_sessions_df, gap_minutes
            )
            partial_sessions_df = partial_sessions_df.unionByName(
                nearby_df.withColumn("sign", lit(-1))
            )
        with store.commit(label, fold=True) as commit:
            _append_changelog(
                commit, _compute_session_changes(partial_sessions_df, gap_minutes)
            )

    events_df = reports_df.filter("facility_id IS NOT NULL").select(
        "facility_id", "submitted_at", "cases"
    )
    return start(events_df, store, merge_batch, interval)


def read_sessions(store: Store) -> DataFrame:
    """Return current sessions with ``first_at``, ``last_at``, ``n_rows`` and ``total_cases``."""
    return _get_current_sessions(store.read_all(_CHANGELOG_TABLE))


def compact_sessions(store: Store) -> None:
    """Compact the changelog to the current sessions. Run only while the query is stopped."""
    with store.commit(store.newest().label, replace=True) as commit:
        _append_changelog(commit, read_sessions(store).withColumn("sign", lit(1)))


def _explode_session_months(margin_minutes: int = 0) -> Column:
    """Explode a session, padded by a margin at both ends, into one row per month it overlaps."""
    margin = f"INTERVAL {margin_minutes:d} MINUTES"
    bounds = (expr(f"first_at - {margin}"), expr(f"last_at + {margin}"))
    return explode(
        sequence(*(year(bound) * 12 + F.month(bound) - 1 for bound in bounds))
    )


def _append_changelog(commit: Commit, changes_df: DataFrame) -> None:
    monthly_changes_df = changes_df.withColumn("month", _explode_session_months())
    commit.append(
        _CHANGELOG_TABLE,
        monthly_changes_df,
        ["month"],
        lambda df: df.hint("rebalance", "month"),
    )


def _get_current_sessions(changelog_df: DataFrame) -> DataFrame:
    return (
        changelog_df.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("sign").alias("n"))
        .filter("n > 0")
        .drop("n")
    )


def _aggregate_time_buckets(events_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate rows into partial sessions by facility and ``gap_minutes``-wide time bucket.

    Rows in one bucket always belong to the same session. This also limits skew, since even the
    busiest facility produces at most one row per bucket.
    """
    time_bucket = floor(to_wall_clock_seconds("submitted_at") / (60 * gap_minutes))
    return (
        events_df.groupBy("facility_id", time_bucket)
        .agg(
            expr("min(submitted_at) AS first_at"),
            expr("max(submitted_at) AS last_at"),
            expr("count(*) AS n_rows"),
            expr("coalesce(sum(cases), 0) AS total_cases"),
        )
        .select(*_SESSION_COLUMNS)
    )


def _find_nearby_sessions(
    changelog_df: DataFrame, partial_sessions_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return stored sessions that overlap each facility's new time range, padded by the gap."""
    time_bounds_df = partial_sessions_df.groupBy("facility_id").agg(
        expr(f"min(first_at) - INTERVAL {gap_minutes:d} MINUTES AS earliest"),
        expr(f"max(last_at) + INTERVAL {gap_minutes:d} MINUTES AS latest"),
    )
    months = collect_with_size_check(
        partial_sessions_df.select(_explode_session_months(gap_minutes)).distinct(),
        "months in a batch",
    )
    pruned_df = changelog_df.filter(col("month").isin([month for (month,) in months]))
    candidates_df = pruned_df.join(broadcast_if_small(time_bounds_df), "facility_id")
    return _get_current_sessions(
        candidates_df.filter("last_at >= earliest AND first_at <= latest")
    )


def _compute_session_changes(
    partial_sessions_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Merge partial and stored sessions; return new or updated sessions and their retractions."""
    facility_window = Window.partitionBy("facility_id").orderBy("first_at", "sign")
    previous_max_end = F.max("last_at").over(
        facility_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = col("first_at") > previous_max_end + expr(
        f"INTERVAL {gap_minutes:d} MINUTES"
    )
    merged_session_sql = """struct(
        min(first_at) AS first_at,
        max(last_at) AS last_at,
        sum(n_rows) AS n_rows,
        sum(total_cases) AS total_cases,
        1 AS sign
    ) AS grown"""
    retraction_sql = (
        "IF(sign = -1, struct(first_at, last_at, n_rows, total_cases, sign), NULL)"
    )
    return (
        partial_sessions_df.withColumn("starts", is_session_start)
        .withColumn("session_no", count_if("starts").over(facility_window))
        .groupBy("facility_id", "session_no")
        .agg(
            expr(merged_session_sql),
            expr(f"collect_list({retraction_sql}) AS replaced"),
            expr("max(sign) AS new"),
        )
        .filter("new = 1")
        .selectExpr("facility_id", "inline(array_append(replaced, grown))")
    )
