"""Test streaming jobs with late data, duplicates, and failures before and after a commit."""

import os
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence

from epitally import Store
from epitally.jobs.corrections import CorrectedTable
from epitally.jobs.loading import CASES_TABLE, LEDGER_TABLE, compact_cases
from epitally.operators.cleaning import prepare
from epitally.streaming import batches, ingest, sessions, totals
from epitally.streaming.batches import read_table_stream
from tests.support import (
    assert_rows_equal,
    fail_once_after_commit,
    fail_once_before_commit,
    measured_stages,
    make_raw_df,
    make_register_df,
    reports,
    rows,
    settings,
    write_parquet,
)

# Daylight saving time starts on this night in the Spark session time zone, skipping an hour.
BASE_TIMESTAMP = datetime(2022, 3, 13, 1, 0)


class StreamInputFolder:
    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / name
        self.name = name
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_table_stream(
            spark, str(self.folder), name, files_per_batch=1
        )

    def deliver(self, *records):
        staging_path = self.folder / "_draft"
        write_parquet(make_raw_df(self.spark, self.name, records), staging_path)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path, "case_reports")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a runner that fails a query before a commit, then after one, then lets it complete."""

    def run(start_query):
        for inject_failure in (fail_once_before_commit, fail_once_after_commit):
            inject_failure(monkeypatch)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_delivery_totals(store, tmp_path, run_with_stops):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    header = "tahun,nama_kabupaten_kota,kelompok_umur,jenis_kelamin,jumlah_kasus\n"
    (input_dir / "a.csv").write_text(header + "2022,A,04,L,2\n2022,,04,L,9\n,A,,,\n")
    (input_dir / "bad.csv").write_text("no header\n2022,A,04,L,50\n")
    totals.start_delivery_totals_stream(
        str(input_dir), store, files_per_batch=1
    ).awaitTermination()

    (input_dir / "old file.csv").write_text("id," + header + "1,2022,B,0-4,L,3\n" * 2)
    os.utime(input_dir / "old file.csv", (1e9, 1e9))
    run_with_stops(lambda: totals.start_delivery_totals_stream(str(input_dir), store))

    assert rows(store.read(totals.TOTALS_TABLE)) == [
        (None, None, None, 1, None),
        (2022, "0-4", "L", 3, 8),
    ]
    assert rows(store.read_all(LEDGER_TABLE).select("status")) == [
        ("loaded",),
        ("loaded",),
        ("rejected",),
    ]


def test_ingest_stores_each_report_exactly_once(inbox, store, run_with_stops):
    first_report = {"report_id": 1}
    late_report = {"report_id": -7, "year": None, "submitted_at": datetime(2001, 1, 1)}
    inbox.deliver(first_report, first_report)
    ingest.start_report_ingest_stream(inbox.stream, store).awaitTermination()
    inbox.deliver(late_report, {"report_id": 2**62, "age_band": "14-May"})
    inbox.deliver(first_report, late_report)
    inbox.deliver()
    run_with_stops(lambda: ingest.start_report_ingest_stream(inbox.stream, store))
    stored_df = store.read_all(CASES_TABLE).select("report_id", "year", "age_band")
    assert rows(stored_df) == [
        (-7, None, "25-49"),
        (1, 2022, "25-49"),
        (2**62, 2022, "5-14"),
    ]


def test_ingest_shuffles_full_rows_once_and_drops_bulk_duplicates_before_shuffle(
    spark, store, tmp_path, monkeypatch
):
    # Use random hex strings as synthetic notes so shuffle compression cannot shrink them.
    rng = random.Random(0)
    records = [{"report_id": i, "note": rng.randbytes(1000).hex()} for i in range(1000)]
    raw_df = make_raw_df(
        spark, "case_reports", records + records[:10] + records[:1] * 10_000
    )
    write_parquet(prepare(raw_df), tmp_path / "batch.parquet")
    batch_df = spark.read.parquet(f"{tmp_path}/batch.parquet")
    monkeypatch.setattr(
        ingest, "start", lambda df, _, process_batch, interval: process_batch(df, 0)
    )
    with measured_stages(spark) as stages:
        ingest.start_report_ingest_stream(batch_df, store)
    stored_df = store.read_all(CASES_TABLE).select("report_id", "note")
    assert rows(stored_df) == [tuple(record.values()) for record in records]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * 2000 * len(
        records
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(records)


def test_subsequent_batch_scans_ids_once_without_shuffling_them(
    spark, store, tmp_path, monkeypatch
):
    num_rows = 20_000
    id_col = explode(sequence(lit(1).cast("bigint"), lit(num_rows)))
    write_parquet(
        reports(spark, [{}]).withColumn("report_id", id_col), tmp_path / "batch.parquet"
    )
    batch_df = spark.read.parquet(f"{tmp_path}/batch.parquet")
    monkeypatch.setattr(
        ingest, "start", lambda df, _, process_batch, interval: process_batch(df, 0)
    )
    ingest.start_report_ingest_stream(reports(spark, [{}]), store)
    with measured_stages(spark) as stages:
        ingest.start_report_ingest_stream(batch_df, store)
    assert store.read_all(CASES_TABLE).count() == num_rows
    # Expect three scans: one each for the IDs, the range bounds and the full rows.
    assert sum(stage.inputRecords() for stage in stages) < 3.1 * num_rows
    assert sum(stage.shuffleReadRecords() for stage in stages) < 1.1 * num_rows


def test_only_exact_duplicates_are_dropped_within_batch(inbox, store, either_size):
    null_record = dict.fromkeys(
        ["report_id", "year", "region", "age_band", "cases", "note"]
    )
    duplicates = [{"report_id": 1}] * 50
    inbox.deliver(
        null_record,
        null_record,
        *duplicates,
        {"report_id": 1, "note": ""},
        null_record | {"report_id": 2},
    )
    ingest.start_report_ingest_stream(inbox.stream, store).awaitTermination()
    inbox.deliver(
        *duplicates,
        {"report_id": 2, "note": "late"},
        *[{"report_id": 3, "year": None}] * 50,
    )
    inbox.deliver()
    ingest.start_report_ingest_stream(inbox.stream, store).awaitTermination()
    assert rows(store.read_all(CASES_TABLE).select("report_id", "year", "note")) == [
        (None, None, None),
        (1, 2022, None),
        (1, 2022, ""),
        (2, None, None),
        (3, None, None),
    ]


def test_query_with_trigger_interval_stays_active_across_compaction(inbox, store):
    query = ingest.start_report_ingest_stream(
        inbox.stream, store, interval="100 milliseconds"
    )
    try:
        for report_ids in ([1, 2], [2, 3]):
            inbox.deliver(*({"report_id": i} for i in report_ids))
            query.processAllAvailable()
            compact_cases(store)
        assert query.isActive
    finally:
        query.stop()
    assert rows(store.read(CASES_TABLE).select("report_id")) == [(1,), (2,), (3,)]


def test_only_changed_summaries_are_upserted(inbox, store, run_with_stops):
    inbox.deliver(
        {"age_band": "0-4", "cases": 5},
        {"age_band": None, "cases": 2},
        {"region": "B", "cases": None},
    )
    totals.start_summaries_stream(inbox.stream, store).awaitTermination()
    assert (
        store.read(totals.SUMMARIES_TABLE).filter("region = 'A'").first().top_age_band
        == "0-4"
    )

    inbox.deliver({"age_band": "04", "cases": -4}, {"age_band": None}, {"region": None})
    run_with_stops(lambda: totals.start_summaries_stream(inbox.stream, store))
    assert rows(store.read(totals.SUMMARIES_TABLE)) == [
        (2022, "A", 1, 4, None, 3, 75.0),
        (2022, "B", 0, 0, None, None, None),
    ]


@pytest.mark.parametrize("options, width", [({}, 4), ({"state_partitions": 6}, 6)])
def test_state_partition_count_ignores_session_shuffle_partitions(
    spark, inbox, store, options, width
):
    inbox.deliver({})
    with settings(spark, {"spark.sql.shuffle.partitions": 5000}):
        query = totals.start_summaries_stream(inbox.stream, store, **options)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == width


def test_stream_expires_superseded_versions(inbox, store, monkeypatch):
    monkeypatch.setattr(batches, "GRACE_COMMITS", 1)
    for _ in range(4):
        inbox.deliver({})
    totals.start_summaries_stream(inbox.stream, store).awaitTermination()
    assert len(list(Path(store.root, totals.SUMMARIES_TABLE).iterdir())) == 2
    assert store.read(totals.SUMMARIES_TABLE).first().total_cases == 4


def test_row_counts_in_seven_sliding_windows_regardless_of_lateness(
    spark, inbox, store, run_with_stops
):
    midnight = datetime(2022, 3, 13)
    register_df = make_register_df(spark, "A")
    inbox.deliver({"submitted_at": midnight, "cases": 2})
    totals.start_intake_windows_stream(
        inbox.stream, register_df, store
    ).awaitTermination()
    inbox.deliver(
        {"submitted_at": midnight - timedelta(microseconds=1), "cases": 3},
        {"submitted_at": datetime(2019, 1, 7), "region": None, "cases": None},
    )
    run_with_stops(
        lambda: totals.start_intake_windows_stream(inbox.stream, register_df, store)
    )
    assert rows(store.read(totals.WINDOWS_TABLE)) == [
        *((date(2019, 1, day), "UNMATCHED", 1, 0) for day in range(1, 8)),
        (date(2022, 3, 6), "P", 1, 3),
        *((date(2022, 3, day), "P", 2, 5) for day in range(7, 13)),
        (date(2022, 3, 13), "P", 1, 2),
    ]


def test_late_row_merges_two_sessions(inbox, store, run_with_stops):
    def timestamp_at(minutes, micros=0):
        return BASE_TIMESTAMP + timedelta(minutes=minutes, microseconds=micros)

    inbox.deliver(
        *(
            {"submitted_at": ts}
            for ts in (timestamp_at(0), timestamp_at(60), timestamp_at(90, 1))
        ),
        {"facility_id": None},
    )
    sessions.start_sessions_stream(inbox.stream, store).awaitTermination()
    assert sessions.read_sessions(store).count() == 3

    inbox.deliver({"submitted_at": timestamp_at(30), "cases": None})
    run_with_stops(lambda: sessions.start_sessions_stream(inbox.stream, store))
    expected = [
        (1, timestamp_at(0), timestamp_at(60), 3, 2),
        (1, timestamp_at(90, 1), timestamp_at(90, 1), 1, 1),
    ]
    assert rows(sessions.read_sessions(store)) == expected


def test_session_batch_reads_only_affected_month_partitions(inbox, store):
    def run_batch(*timestamps):
        inbox.deliver(*({"submitted_at": ts} for ts in timestamps))
        sessions.start_sessions_stream(inbox.stream, store).awaitTermination()

    new_year = datetime(2022, 1, 1)
    step = timedelta(minutes=20)
    middle_ts = datetime(2020, 6, 15)
    earliest_ts = datetime(2019, 3, 3)
    run_batch(new_year - step, new_year, middle_ts)
    (pruned_file,) = Path(store.root).rglob(f"month={2020 * 12 + 5}/part-*")
    original_bytes = pruned_file.read_bytes()
    # Deliberately corrupt the file so that any batch that reads it fails.
    pruned_file.write_bytes(bytes(len(original_bytes)))
    run_batch(new_year + step, earliest_ts)
    run_batch(new_year - 2 * step)
    pruned_file.write_bytes(original_bytes)
    assert rows(sessions.read_sessions(store)) == [
        (1, earliest_ts, earliest_ts, 1, 1),
        (1, middle_ts, middle_ts, 1, 1),
        (1, new_year - 2 * step, new_year + step, 4, 4),
    ]


def test_sessionization_matches_reference_implementation(inbox, store):
    rng = random.Random(0)
    events = [
        (rng.randrange(3), BASE_TIMESTAMP + timedelta(minutes=10 * rng.randrange(130)))
        for _ in range(120)
    ]
    for offset in (0, 40, 80):
        inbox.deliver(
            *(
                {"facility_id": facility_id, "submitted_at": ts}
                for facility_id, ts in events[offset : offset + 40]
            )
        )
        sessions.start_sessions_stream(inbox.stream, store).awaitTermination()
        if offset == 40:
            sessions.compact_sessions(store)

    expected, session_gap = [], timedelta(minutes=30)
    for facility_id, ts in sorted(events):
        if (
            not expected
            or expected[-1][0] != facility_id
            or ts - expected[-1][2] > session_gap
        ):
            expected.append((facility_id, ts, ts, 0, 0))
        _, session_start, _, num_reports, _ = expected[-1]
        expected[-1] = (
            facility_id,
            session_start,
            ts,
            num_reports + 1,
            num_reports + 1,
        )
    assert_rows_equal(sessions.read_sessions(store), expected)


def test_corrections_apply_regardless_of_arrival_order(
    spark, inbox, store, tmp_path, run_with_stops
):
    corrections_inbox = StreamInputFolder(spark, tmp_path, "case_corrections")
    table = CorrectedTable(spark, store.root)
    inbox.deliver({"report_id": 1, "cases": 5}, {"report_id": 2, "region": "B"})
    corrections_inbox.deliver({"correction_id": 9, "report_id": 3, "cases": 7})
    ingest.start_corrections_stream(
        inbox.stream, corrections_inbox.stream, table
    ).awaitTermination()
    assert rows(table.totals(["region"])) == [("A", 2, 12), ("B", 1, 1)]

    inbox.deliver({"report_id": 3, "cases": 100}, {"report_id": 1, "cases": 5})
    corrections_inbox.deliver(
        {"correction_id": 8, "report_id": 3, "is_delete": True},
        {"correction_id": 10, "report_id": 2, "is_delete": True},
        {"correction_id": 11, "report_id": 1, "region": None, "cases": None},
    )
    run_with_stops(
        lambda: ingest.start_corrections_stream(
            inbox.stream, corrections_inbox.stream, table
        )
    )
    assert rows(table.totals(["region"])) == [(None, 1, None), ("A", 1, 7)]
