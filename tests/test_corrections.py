"""Test CorrectedTable against a plain Python replay of the corrections."""

import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, explode, expr, lit, sequence

from epitally.jobs.corrections import CorrectedTable
from epitally.operators.versions import reports_to_versions, report_history
from epitally.schema import CASE_COLUMNS
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_rows_equal,
    make_corrections_df,
    fail_once_before_commit,
    measured_stages,
    reports,
    rows,
    settings,
)


def generate_random_history(seed):
    rng = random.Random(seed)

    def random_case_values():
        pools = (
            [2021, 2022, None],
            ["A", "B", None],
            ["0-4", "≥50"],
            ["L"],
            [None, 0, -1, 2, 5],
        )
        return dict(zip(CASE_COLUMNS, map(rng.choice, pools)))

    originals = [{"report_id": i << 20, **random_case_values()} for i in range(25)]
    corrections = [
        {
            "correction_id": i,
            "report_id": rng.randrange(5, 30) << 20,
            "corrected_at": datetime(2022, 1, rng.randint(1, 3)),
            "is_delete": rng.random() < 0.3,
            **random_case_values(),
        }
        for i in rng.sample(range(100), 45)
    ]
    return originals + originals[:4], corrections + corrections[:4]


def replay_corrections(originals, corrections):
    """Apply the corrections in order and return the final reports and per-cell totals."""
    ordered = sorted(
        corrections,
        key=lambda record: (record["corrected_at"], record["correction_id"]),
    )
    latest_by_id = {record["report_id"]: record for record in originals + ordered}
    active_reports = [
        (report_id, *(record[name] for name in CASE_COLUMNS), "correction_id" in record)
        for report_id, record in latest_by_id.items()
        if not record.get("is_delete")
    ]
    counts_by_cell = defaultdict(list)
    for row in active_reports:
        counts_by_cell[row[1:5]].append(row[5])
    totals = [
        (
            *cell,
            len(counts),
            None if set(counts) == {None} else sum(filter(None, counts)),
        )
        for cell, counts in counts_by_cell.items()
    ]
    return active_reports, totals


def assert_table_matches_replay(table, originals, corrections):
    expected_reports, expected_totals = replay_corrections(originals, corrections)
    assert_rows_equal(table.reports(), expected_reports)
    assert_rows_equal(table.totals(), expected_totals)


def replicate_row(row_df, size, **columns):
    """Replicate a row ``size`` times, setting ``columns`` from SQL expressions over its ``id``."""
    replicated_df = row_df.sparkSession.range(size, numPartitions=4).crossJoin(
        broadcast(row_df)
    )
    return replicated_df.withColumns(
        {name: expr(sql) for name, sql in columns.items()}
    ).drop("id")


def assert_partitioned_by_id_range(commit):
    part_files = Path(commit.path("versions")).glob("part-*")
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["report_id"].to_pylist() for path in part_files
    )
    ids = [report_id for file_ids in ids_per_file for report_id in file_ids]
    assert len(ids_per_file) > 1 and ids == sorted(set(ids))


def test_reports_and_totals_match_replay_after_each_batch(spark, tmp_path, either_size):
    originals, corrections = generate_random_history(0)
    table = CorrectedTable(spark, str(tmp_path))
    table.add_reports(reports(spark, originals))
    for stop in (17, 34, 51):
        table.add_corrections(make_corrections_df(spark, corrections[stop - 17 : stop]))
        assert_table_matches_replay(table, originals, corrections[:stop])


def test_result_is_unaffected_by_batch_order_duplicates_and_compaction(spark, tmp_path):
    originals, corrections = generate_random_history(1)
    table = CorrectedTable(spark, str(tmp_path))
    table.add_corrections(make_corrections_df(spark, corrections[20:]))
    table.add_reports(reports(spark, originals))
    table.compact()
    assert len(table.store.live_commits()) == 1
    for _ in range(2):
        table.add_corrections(make_corrections_df(spark, corrections[:30]))
    table.add_reports(reports(spark, originals))
    assert len(table.store.live_commits()) == 2
    assert_table_matches_replay(table, originals, corrections)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    originals, corrections = generate_random_history(2)
    table = CorrectedTable(spark, str(tmp_path))
    table.add_reports(reports(spark, originals))
    fail_once_before_commit(monkeypatch)
    with pytest.raises(OSError):
        table.add_corrections(make_corrections_df(spark, corrections))
    assert_table_matches_replay(table, originals, [])
    table.add_corrections(make_corrections_df(spark, corrections))
    assert_table_matches_replay(table, originals, corrections)


def test_auto_compaction_of_many_merges_preserves_result(spark, tmp_path):
    originals, corrections = generate_random_history(3)
    corrections.sort(
        key=lambda record: (record["corrected_at"], record["correction_id"])
    )
    table = CorrectedTable(spark, str(tmp_path))
    table.add_reports(reports(spark, originals))
    for start in range(0, len(corrections), 6):
        table.add_corrections(
            make_corrections_df(spark, corrections[start : start + 6])
        )
    table.store.expire()
    assert len(table.store.commits()) <= 3
    assert_table_matches_replay(table, originals, corrections)


def test_merge_and_read_shuffle_scales_with_batch_size_not_table_size(spark, tmp_path):
    def count_shuffled_records(size):
        table = CorrectedTable(spark, f"{tmp_path}/{size}")
        ids = explode(sequence(lit(0).cast("bigint"), lit(size - 1)))
        table.add_reports(reports(spark, [{}]).withColumn("report_id", ids))
        batch_df = make_corrections_df(
            spark, [{"report_id": i} for i in range(0, size, size // 100)]
        )
        with settings(spark, LARGE_DATA_CONFIG), measured_stages(spark) as stages:
            table.add_corrections(batch_df)
            assert table.reports().count() == size
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert count_shuffled_records(100_000) < 1.2 * count_shuffled_records(10_000) < 5000


def test_version_batch_is_shuffled_once_and_range_partitioned_by_id(
    spark, tmp_path, either_size
):
    table = CorrectedTable(spark, str(tmp_path), keep_totals=False)
    size = 20_000
    # Use long, random synthetic regions so that full rows, not ids, dominate the shuffle size.
    region_sql = (
        "concat_ws('', transform(sequence(1, 8), i -> sha2(concat(id, '-', i), 256)))"
    )
    for offset in (0, size - 500):
        batch_df = replicate_row(
            reports(spark, [{}]), size, report_id=f"id + {offset}", region=region_sql
        )
        with (
            settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
            measured_stages(spark) as stages,
        ):
            table.add_versions(reports_to_versions(batch_df))
        assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * 512 * size
        assert sum(stage.shuffleReadBytes() for stage in stages) < 1.5 * 512 * size
        assert_partitioned_by_id_range(table.store.newest())
    assert table.reports().count() == 2 * size - 500


def test_skewed_corrections_are_deduplicated_before_shuffle(
    spark, tmp_path, either_size
):
    table = CorrectedTable(spark, str(tmp_path))
    size = 20_000
    for offset in (0, size):
        id_exprs = {"correction_id": f"id + {offset}", "report_id": "least(id, 100)"}
        batch_df = replicate_row(
            make_corrections_df(spark, [{"report_id": 0}]), size, cases="id", **id_exprs
        )
        with measured_stages(spark) as stages:
            table.add_corrections(batch_df)
        assert max(stage.shuffleWriteRecords() for stage in stages) < 500
        assert rows(table.totals(["region"])) == [
            ("A", 101, sum(range(100)) + size - 1)
        ]


def test_handles_null_ids_tied_versions_and_empty_batches(spark, tmp_path, either_size):
    def add_batch(*pairs):
        records = [
            {"report_id": report_id, "cases": n, "region": None}
            for report_id, n in pairs
        ]
        table.add_versions(reports_to_versions(reports(spark, records)))

    table = CorrectedTable(spark, str(tmp_path))
    add_batch((None, 1), (None, 2), (1, None), (1, 3), (2, None))
    add_batch()
    add_batch((1, 50), (2, 50), (3, 4), (3, 5), (3, 5))
    table.add_reports(reports(spark, [{"report_id": 4, "cases": n} for n in (6, 6, 7)]))
    stored_df = table.store.read_all("versions").select("report_id", "cases")
    assert rows(stored_df) == [(None, 2), (1, 3), (2, None), (3, 5), (4, 6), (4, 7)]
    assert rows(table.totals(["region"])) == [(None, 4, 10), ("A", 2, 13)]
    assert len(table.store.commits()) == 3


def test_history_shuffle_scales_with_corrected_reports_only(spark):
    ids_df = spark.range(100_000).selectExpr("id div 2 AS report_id")
    originals_df = ids_df.crossJoin(broadcast(reports(spark, [{}]).drop("report_id")))
    corrections_df = make_corrections_df(
        spark, [{"report_id": i} for i in range(-500, 50_000, 500)]
    )
    with settings(spark, LARGE_DATA_CONFIG), measured_stages(spark) as stages:
        history = rows(report_history(originals_df, corrections_df))
    assert len(history) == 201 and history == rows(
        report_history(originals_df, corrections_df)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5000
