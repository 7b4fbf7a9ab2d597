"""Load raw reports and CSV deliveries into the stored case table."""

import logging
from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, regexp_extract, struct

from epitally.operators.cleaning import prepare
from epitally.operators.intake import parse_case_rows, validate_headers, validate_lines
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.ordering import with_ordered_window_columns
from epitally.scaling.scratch import checkpoint
from epitally.scaling.tasks import run_concurrently
from epitally.schema import CASE_COLUMNS
from epitally.session import setting
from epitally.sources.deliveries import (
    Deliveries,
    balanced_file_partitions,
    list_folder,
    read_files,
    read_folder,
)
from epitally.sources.files import batched_file_listing
from epitally.sources.store import Commit, Store

log = logging.getLogger(__name__)

CASES_TABLE = "cases"
LEDGER_TABLE = "ledger"
_COMPACTED = "compacted"
_MAX_FILES_IN_WARNING = 10
_RUN_BYTES = 32 << 20


def build_clean_table(raw_df: DataFrame, root: str) -> Store:
    """Clean raw reports and overwrite the ``cases`` table, partitioned by year."""
    clean_df = prepare(raw_df)
    store = Store(raw_df.sparkSession, root)
    with store.commit(replace=True) as commit:
        commit.write(CASES_TABLE, clean_df, partition_by=["year"])
    return store


def load_folder(spark: SparkSession, folder: str, root: str) -> Store:
    """Overwrite the ``cases`` table with all deliveries in ``folder``.

    The ``ledger`` table lists every file, with the reason for any rejection.
    """
    deliveries = read_folder(spark, folder)
    store = Store(spark, root)
    with store.commit(replace=True) as commit:
        _write_deliveries(commit, deliveries)
    return store


def load_new_files(
    spark: SparkSession,
    folder: str,
    root: str,
    files_per_commit: int = 10_000,
    audit: Callable[[Commit], None] | None = None,
) -> Store:
    """Append deliveries in ``folder`` that are not yet in the ``ledger`` to the ``cases`` table.

    Each batch of files is committed to both tables atomically, so after an interruption the next
    run loads exactly the missing files. Files are identified by path and must not change once
    delivered. ``audit`` is called before each commit is published and can abort it by raising.
    """
    store = Store(spark, root)
    new_files_df = list_folder(spark, folder)
    if store.commits():
        new_files_df = new_files_df.join(
            store.read_all(LEDGER_TABLE), "file_id", "left_anti"
        )
    pending_file_ids = (
        row.file_id for row in checkpoint(new_files_df).toLocalIterator()
    )
    while batch := list(islice(pending_file_ids, files_per_commit)):
        with store.commit() as commit:
            _write_deliveries(commit, read_files(spark, batch))
            if audit:
                audit(commit)
    return store


def append_reports(store: Store, raw_df: DataFrame) -> None:
    """Clean raw reports and append them to the ``cases`` table without deduplicating."""
    with store.commit() as commit:
        commit.write(CASES_TABLE, prepare(raw_df), partition_by=["year"])


def list_case_files(store: Store) -> DataFrame:
    """Return the ``file``, ``year`` and ``length`` of each live data file in the ``cases`` table."""
    table_paths = [commit.path(CASES_TABLE) for commit in store.live_commits()]
    with batched_file_listing(store.spark):
        files_df = store.spark.read.load(
            table_paths, "binaryFile", recursiveFileLookup=True
        )
    year = regexp_extract("path", "/year=([^/]+)/[^/]+$", 1)
    file_path = col("_metadata.file_path").alias("file")
    return files_df.filter(year != "").select(
        file_path, year.try_cast("int").alias("year"), "length"
    )


def compact_cases(store: Store, file_bytes: int = 256 << 20) -> None:
    """Compact the many small commits of the ``cases`` table and its ledger into a single commit.

    Each year's files are combined, in write order, into files of about ``file_bytes``. This is a
    no-op if the table has not changed since the last compaction. See :meth:`Store.expire` for
    cleaning up the old files.

    Each output file consists of long runs sorted by report id, so id lookups can skip most pages.
    Runs are sorted on read and then streamed to the output, so no task buffers a whole file.
    """
    if store.newest().label == _COMPACTED:
        return
    byte_offset = F.sum("length").over(
        Window.partitionBy("year").orderBy("file")
    ) - col("length")
    target_file = struct("year", floor(byte_offset / file_bytes)).alias("_target")
    plan_df = checkpoint(
        list_case_files(store).select(col("file").alias("_file"), target_file)
    )
    targets_df = with_ordered_window_columns(
        checkpoint(plan_df.select("_target").distinct()), [], ["_target"]
    )
    plan_df = checkpoint(
        plan_df.join(targets_df, "_target").selectExpr(
            "_file", "int(position) AS _target"
        )
    )
    n_files = plan_df.agg(F.max("_target")).first()[0] or 1

    cases_df = store.read_all(CASES_TABLE)
    sort_columns = [name for name in ("year", "report_id") if name in cases_df.columns]
    with_file_df = cases_df.withColumn("_file", col("_metadata.file_path"))
    sorted_runs_df = (
        skew_aware_join(with_file_df, plan_df, ["_file"], "left")
        .drop("_file")
        .sortWithinPartitions(*sort_columns)
    )
    compacted_df = sorted_runs_df.repartitionById(n_files, "_target").drop("_target")
    with (
        store.commit(_COMPACTED, replace=True) as commit,
        setting(store.spark, "spark.sql.files.maxPartitionBytes", _RUN_BYTES),
        # Without concurrent writers, Spark sorts each task's rows by year even though they share one.
        setting(store.spark, "spark.sql.maxConcurrentOutputFileWriters", 2),
    ):
        commit.write(CASES_TABLE, compacted_df, partition_by=["year"])
        if store.newest().holds(LEDGER_TABLE):
            commit.write(LEDGER_TABLE, store.read_all(LEDGER_TABLE))


def _write_deliveries(commit: Commit, deliveries: Deliveries) -> None:
    spark = commit.store.spark
    with balanced_file_partitions(spark):
        run_concurrently(
            spark,
            lambda: write_ledger(commit, deliveries),
            lambda: commit.write(
                CASES_TABLE, parse_case_rows(deliveries), partition_by=["year"]
            ),
        )


def write_ledger(commit: Commit, deliveries: Deliveries) -> None:
    """Record each file's header validation result and log a warning for rejected files."""
    ledger_df = validate_headers(deliveries)
    commit.append(LEDGER_TABLE, ledger_df)
    if rejected_files := ledger_df.filter("status = 'rejected'").take(
        _MAX_FILES_IN_WARNING
    ):
        examples = "".join(
            f"\n  {row.file_id} ({row.problem})" for row in rejected_files
        )
        log.warning(
            "Skipped files, listed in full in %s:%s",
            commit.path(LEDGER_TABLE),
            examples,
        )


def ledger_with_totals(store: Store) -> DataFrame:
    """Return the ledger with each file's ``n_rows`` and ``total_cases`` from the stored table."""
    commits = store.live_commits()
    totals_df = (
        store.read_all(CASES_TABLE, commits)
        .groupBy("file_id")
        .agg(count("*").alias("n_rows"), F.sum("cases").alias("total_cases"))
    )
    ledger_df = store.read_all(LEDGER_TABLE, commits)
    return ledger_df.join(totals_df, "file_id", "left").fillna(
        0, ["n_rows", "total_cases"]
    )


def quarantine_lines(deliveries: Deliveries, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate every data line, then store and return the accepted rows and quarantined lines.

    Both outputs are partitions of a single write, so each line is parsed once and lands in
    exactly one of them.
    """
    lineage_columns = [name for name in deliveries.lines.columns if name != "line_text"]
    validated_df = validate_lines(deliveries).selectExpr(
        *lineage_columns,
        *(f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in CASE_COLUMNS),
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
        "IF(reason IS NULL, 'accepted', 'quarantined') AS outcome",
    )
    with Store(validated_df.sparkSession, root).commit(replace=True) as commit:
        commit.write("lines", validated_df, partition_by=["outcome"])
    stored_df = commit.read("lines")
    return (
        stored_df.filter("outcome = 'accepted'").select(
            *lineage_columns, *CASE_COLUMNS
        ),
        stored_df.filter("outcome = 'quarantined'").select(
            *lineage_columns, "reason", "line_text"
        ),
    )
