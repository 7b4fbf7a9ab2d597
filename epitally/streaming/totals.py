"""Streaming aggregations. State holds one row per grouping key, regardless of report volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from epitally.functions.labels import top_label_by_total
from epitally.functions.measures import percent, sum_or_zero
from epitally.jobs.loading import write_ledger
from epitally.operators.aggregates import sum_by_dimension
from epitally.operators.cleaning import aggregate_cells
from epitally.operators.intake import parse_case_rows
from epitally.operators.slicing import filter_regions, filter_selectable_rows
from epitally.scaling.joins import broadcast_if_small
from epitally.scaling.tasks import run_concurrently
from epitally.schema import AGE_ORDER, UNMATCHED
from epitally.sources.deliveries import (
    LISTING_SCHEMA,
    balanced_file_partitions,
    select_file_ids,
    read_files,
)
from epitally.sources.store import Store
from epitally.streaming.batches import (
    FILES_PER_BATCH,
    STATE_PARTITIONS,
    start,
    with_state_partitions,
    upsert,
    create_file_stream_reader,
)

TOTALS_TABLE = "totals"
SUMMARIES_TABLE = "summaries"
WINDOWS_TABLE = "windows"


def start_delivery_totals_stream(
    input_dir: str,
    store: Store,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``totals`` by year, age band and sex for CSV deliveries arriving in ``input_dir``.

    Each micro-batch lists at most ``files_per_batch`` new files and parses each one using its own
    header. Files with an invalid header are only recorded in the ``ledger``.
    """
    spark = store.spark
    group_keys = ["year", "age_band", "sex"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"batch{batch_id}"
        if store.has(commit_label) or not (
            file_ids := [row.file_id for row in batch_df.collect()]
        ):
            return
        deliveries = read_files(spark, file_ids)
        cases_df = filter_regions(parse_case_rows(deliveries, keep_extras=False))
        partial_totals_df = cases_df.selectExpr(
            *group_keys, "1L AS n_rows", "cases AS total"
        )
        if store.commits():
            partial_totals_df = partial_totals_df.unionByName(store.read(TOTALS_TABLE))
        sum_exprs = (F.sum(name).alias(name) for name in ("n_rows", "total"))
        with balanced_file_partitions(spark), store.commit(
            commit_label, fold=True
        ) as commit:
            run_concurrently(
                spark,
                lambda: write_ledger(commit, deliveries),
                lambda: commit.write(
                    TOTALS_TABLE, partial_totals_df.groupBy(*group_keys).agg(*sum_exprs)
                ),
            )

    reader = create_file_stream_reader(spark, input_dir, files_per_batch)
    listing_df = reader.load(
        input_dir, "binaryFile", LISTING_SCHEMA, recursiveFileLookup=True
    )
    return start(select_file_ids(listing_df), store, process_batch, interval)


def start_summaries_stream(
    reports: DataFrame,
    store: Store,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain ``summaries``: the case total and top age band for each year and region.

    The state store holds the sum for each age band. Only summaries whose bands changed in a
    micro-batch are recomputed and upserted. Labels are not normalized, so data with many spelling
    variants needs more ``state_partitions``.
    """
    group_keys = ["year", "region"]

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = updates_df.withColumn("batch_no", lit(batch_id))
        with store.commit(replace=True) as commit:
            summaries_df = (
                upsert(commit, "bands", updates_df, [*group_keys, "age_band"])
                .groupBy(*group_keys)
                .agg(
                    F.max("batch_no").alias("batch_no"),
                    sum_or_zero("total").alias("total_cases"),
                    top_label_by_total("age_band", "total", AGE_ORDER).alias("top"),
                )
                .filter(col("batch_no") == batch_id)
                .selectExpr(
                    "*", "top.label AS top_age_band", "top.total AS top_age_total"
                )
                .withColumn("top_age_pct", percent("top_age_total", "total_cases"))
            )
            upsert(commit, SUMMARIES_TABLE, summaries_df.drop("top"), group_keys)

    with with_state_partitions(reports.sparkSession, state_partitions):
        return start(
            sum_by_dimension(filter_selectable_rows(reports), "age_band", group_keys),
            store,
            process_batch,
            interval,
        )


def start_intake_windows_stream(
    reports: DataFrame,
    register: DataFrame,
    store: Store,
    days: int = 7,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain ``windows``: rows and cases submitted per province over sliding windows.

    A window starts at each midnight and spans ``days`` days. The state store holds daily sums that
    are rolled up into windows, so each report is aggregated once instead of once per window.
    """
    provinces_df = broadcast_if_small(register.select("region", "province"))
    enriched_df = (
        reports.join(provinces_df, "region", "left")
        .fillna({"province": UNMATCHED})
        .withColumn("day", to_date("submitted_at"))
    )
    window_starts = sequence(date_sub("day", days - 1), "day")

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = updates_df.withColumn("batch_no", lit(batch_id))
        with store.commit(replace=True) as commit:
            windows_df = (
                upsert(commit, "days", updates_df, ["day", "province"])
                .withColumn("window_start", explode(window_starts))
                .groupBy("window_start", "province")
                .agg(
                    F.sum("n_rows").alias("n_rows"),
                    sum_or_zero("cases").alias("total_cases"),
                )
            )
            commit.write(WINDOWS_TABLE, windows_df)

    with with_state_partitions(reports.sparkSession, state_partitions):
        return start(
            aggregate_cells(enriched_df, "day", "province"),
            store,
            process_batch,
            interval,
        )
