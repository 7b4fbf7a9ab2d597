"""Record versioning for reports and their later corrections.

The current version is the one with the latest ``corrected_at``, with ties broken by the highest
``correction_id``. Both are null for the original report, so any correction supersedes it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, first, lead, lit, struct

from epitally.functions.measures import sum_or_zero
from epitally.scaling.bloom import with_bloom_match
from epitally.scaling.limits import fits_broadcast
from epitally.scaling.ordering import with_ordered_window_columns
from epitally.scaling.scratch import checkpoint
from epitally.schema import CASE_COLUMNS, DIMENSIONS

PRECEDENCE_COLUMNS = ("corrected_at", "correction_id")
VERSION_COLUMNS = ("report_id", *PRECEDENCE_COLUMNS, "is_delete", *CASE_COLUMNS)


def reports_to_versions(reports: DataFrame) -> DataFrame:
    """Project cleaned reports onto the version schema."""
    return reports.selectExpr(
        "report_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS corrected_at",
        "CAST(NULL AS BIGINT) AS correction_id",
        "false AS is_delete",
        *CASE_COLUMNS,
    )


def corrections_to_versions(corrections: DataFrame) -> DataFrame:
    """Project cleaned corrections onto the version schema."""
    return corrections.select(*VERSION_COLUMNS)


def version_struct() -> Column:
    """Return a row's version as a struct that sorts by precedence."""
    return struct(*VERSION_COLUMNS[1:])


def latest_versions(versions: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each report, including deletes.

    Uses an aggregate rather than a window, so a heavily corrected report is partially aggregated
    before the shuffle. ``carried`` lists pass-through columns, which must be constant per report.
    """
    carried_aggs = (first(name).alias(name) for name in carried)
    latest = versions.groupBy("report_id").agg(
        F.max(version_struct()).alias("version"), *carried_aggs
    )
    return latest.select("report_id", "version.*", *carried)


def compute_cell_deltas(versions: DataFrame, sign: int = 1) -> DataFrame:
    """Return each version's delta to its cell's totals, or its retraction with ``sign=-1``.

    ``n_counted`` tracks reports with a non-null count, so that a total can revert to null.
    """
    return versions.filter("NOT is_delete").selectExpr(
        *DIMENSIONS,
        f"{sign}L AS n_reports",
        f"IF(cases IS NULL, 0L, {sign}L) AS n_counted",
        f"{sign} * coalesce(cases, 0) AS cases",
    )


def report_history(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of corrected reports: numbered versions with validity intervals.

    The original is valid from its submission, or from its first correction if that is earlier.
    """
    correction_versions = checkpoint(corrections_to_versions(corrections).distinct())
    corrected_ids = correction_versions.select("report_id")
    originals = reports.select("report_id", "submitted_at", *CASE_COLUMNS)
    if fits_broadcast(corrected_ids):
        originals = originals.join(
            broadcast(corrected_ids), "report_id", "left_semi"
        ).distinct()
    else:
        # Few reports are corrected, so prune the rest with a Bloom filter before any sort.
        candidates = (
            with_bloom_match(originals, corrected_ids, "report_id")
            .filter("may_match")
            .drop("may_match")
        )
        # Deduplicate both sides first to avoid hot keys in the join.
        originals = candidates.dropDuplicates(["report_id"]).join(
            corrected_ids.distinct(), "report_id"
        )
    versions = checkpoint(
        correction_versions.unionByName(originals, allowMissingColumns=True)
    )
    return with_ordered_window_columns(
        versions, ["report_id"], PRECEDENCE_COLUMNS, following=["corrected_at"]
    ).selectExpr(
        "report_id",
        "CAST(position AS INT) AS version_no",
        "correction_id",
        "coalesce(is_delete, false) AS is_delete",
        "coalesce(corrected_at, least(submitted_at, next_corrected_at)) AS valid_from",
        "next_corrected_at AS valid_to",
        *CASE_COLUMNS,
    )


def compute_point_in_time_totals(
    reports: DataFrame, corrections: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Compute yearly totals as of each quarter start from ``first_cutoff`` to ``last_cutoff``.

    Each version is valid for an interval of cutoffs. Intervals are aggregated before they are
    exploded into cutoffs, so report-level rows never fan out by the number of cutoffs.
    """
    start = _quarter_index(first_cutoff)
    stop = _quarter_index(last_cutoff) + 1

    def first_cutoff_after(timestamp_col: str) -> Column:
        return expr(
            f"least(greatest(year({timestamp_col}) * 4 + quarter({timestamp_col}), {start}), {stop})"
        )

    # Only a report's latest correction before each cutoff affects the result.
    cutoff_window = Window.partitionBy("report_id").orderBy("since")
    correction_intervals = (
        corrections.groupBy(
            "report_id", first_cutoff_after("corrected_at").alias("since")
        )
        .agg(
            F.max(struct(*PRECEDENCE_COLUMNS, "is_delete", "year", "cases")).alias(
                "version"
            )
        )
        .withColumn("until", lead("since", default=stop).over(cutoff_window))
        .filter("NOT version.is_delete")
        .select("since", "until", "version.year", "version.cases")
    )
    # A single aggregate deduplicates each report and finds the correction that ends its interval.
    submissions = reports.select(
        "report_id",
        first_cutoff_after("submitted_at").alias("since"),
        lit(stop).alias("until"),
        "year",
        "cases",
    )
    interval_ends = corrections.select(
        "report_id", first_cutoff_after("corrected_at").alias("until")
    )
    original_intervals = (
        submissions.unionByName(interval_ends, allowMissingColumns=True)
        .groupBy("report_id")
        .agg(*(F.min(name).alias(name) for name in correction_intervals.columns))
        .drop("report_id")
    )
    as_of = expr("make_date(cutoff div 4, pmod(cutoff, 4) * 3 + 1, 1) AS as_of")
    return (
        original_intervals.unionByName(correction_intervals)
        .filter("since < until")
        .groupBy("since", "until", "year")
        .agg(count("*").alias("n_reports"), F.sum("cases").alias("cases"))
        .withColumn("cutoff", expr("explode(sequence(since, until - 1))"))
        .groupBy(as_of, "year")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            sum_or_zero("cases").alias("total_cases"),
        )
    )


def _quarter_index(day: date) -> int:
    if day.day != 1 or day.month not in (1, 4, 7, 10):
        raise ValueError(f"{day} is not the first day of a quarter")
    return day.year * 4 + day.month // 3
