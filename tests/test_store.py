"""Test that commits are atomic and expiry removes only superseded commits from the current run."""

from pathlib import Path

import pytest

from epitally import Store
from epitally.errors import ConcurrentCommitError, SourceColumnError
from epitally.jobs import loading
from epitally.jobs.loading import CASES_TABLE, build_clean_table
from epitally.sources.files import FileSystem
from tests.support import fail_once_before_commit, measured_stages, make_raw_df, rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/a store")


def add(store, *ids, **commit_options):
    with store.commit(**commit_options) as commit:
        commit.write(
            "t",
            store.spark.range(100, numPartitions=1).filter(f"id IN {(*ids, -1, -2)}"),
        )
    return commit


def test_reading_empty_store_raises(store):
    assert store.commits() == []
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        store.read("t")


def test_commits_append_until_replaced(store):
    first_commit = add(store, 1)
    second_commit = add(store, 2)
    assert (rows(store.read_all("t")), rows(store.read("t"))) == ([(1,), (2,)], [(2,)])
    add(store, 3, replace=True)
    add(store)
    assert (rows(store.read_all("t")), rows(store.read("t"))) == ([(3,)], [])
    assert store.unused_paths() == [
        first_commit.marker,
        second_commit.marker,
        first_commit.path("t"),
        second_commit.path("t"),
    ]
    assert rows(first_commit.read("t")) == [(1,)]


def test_aborted_commit_is_not_visible(store):
    add(store, 1)
    with pytest.raises(KeyboardInterrupt), store.commit("lost", replace=True) as commit:
        commit.write("t", store.spark.range(5))
        assert store.unused_paths() == []
        raise KeyboardInterrupt
    add(store, 2)
    assert rows(store.read_all("t")) == [(1,), (2,)]
    assert not store.has("lost")
    assert store.unused_paths() == [commit.path("t")]


def test_commit_labels_support_special_characters(store):
    add(store, 1, label="2024-01-31 10:00/é")
    assert store.has("2024-01-31 10:00/é") and not store.has("2024")
    assert rows(store.read("t")) == [(1,)]


def test_concurrent_commit_raises_for_last_writer(store):
    with pytest.raises(ConcurrentCommitError), store.commit():
        add(store, 1)
    assert len(store.commits()) == 1


def test_clean_table_is_partitioned_by_year_and_overwritten_on_rerun(spark, store):
    raw_df = make_raw_df(
        spark, "case_reports", [{"age_band": "14-May"}, {"year": None}, {"year": 2019}]
    )
    first_run_rows = rows(build_clean_table(raw_df, store.root).read_all(CASES_TABLE))
    assert (
        rows(build_clean_table(raw_df, store.root).read_all(CASES_TABLE))
        == first_run_rows
    )
    assert [(row[3], row[6]) for row in first_run_rows] == [
        ("5-14", 2022),
        ("25-49", None),
        ("25-49", 2019),
    ]
    assert len(list(Path(store.newest().path(CASES_TABLE)).glob("year=*"))) == 3


def test_missing_required_column_raises_without_committing(spark, store):
    with pytest.raises(SourceColumnError, match="jumlah_kasus"):
        build_clean_table(
            make_raw_df(spark, "case_reports", [{}]).drop("jumlah_kasus"), store.root
        )
    assert store.commits() == []


def test_commits_from_other_writers_are_detected_even_after_expiry(spark, store):
    other_writer = Store(spark, store.root)
    stale_writer = Store(spark, store.root)
    add(stale_writer, 1)
    add(other_writer, 2)
    assert rows(store.read_all("t")) == [(1,), (2,)]
    for row_id in range(3, 10):
        with other_writer.commit(fold=True) as commit:
            commit.append("t", spark.range(row_id, row_id + 1, numPartitions=1))
    other_writer.expire()
    assert (
        rows(store.read_all("t"))
        == rows(stale_writer.read_all("t"))
        == list(zip(range(1, 10)))
    )


def test_writer_lists_markers_once_and_bounds_live_commit_count(store, monkeypatch):
    add(store, 1)
    monkeypatch.setattr(FileSystem, "names", None)
    for _ in range(150):
        with store.commit(fold=True):
            assert len(store.live_commits()) <= 16
    assert [commit.number for commit in store.live_commits()][:5] == [
        1,
        65,
        129,
        137,
        145,
    ]


def test_expire_keeps_latest_version_and_files_from_other_runs(spark, store):
    root = Path(store.root)
    prior_commit_name = "000000001-replace-0123456789ab"
    external_paths = [
        root / "_commits" / prior_commit_name,
        root / f"t/commit={prior_commit_name}/_SUCCESS",
        root / "t/_note",
    ]
    for path in external_paths:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    for row_id in (1, 2, 3):
        add(store, row_id, replace=True)
    store.expire(grace_commits=1)
    assert rows(spark.read.parquet(f"{root}/t").select("id")) == [(2,), (3,)]
    store.expire()
    assert (
        rows(spark.read.parquet(f"{root}/t").select("id"))
        == rows(store.read("t"))
        == [(3,)]
    )
    assert all(path.exists() for path in external_paths)
    assert all(prior_commit_name in path for path in store.unused_paths())


def test_compaction_preserves_rows_across_failure_rerun_and_appends(
    spark, store, monkeypatch
):
    raw_df = make_raw_df(
        spark, "case_reports", [{}, {"year": None}, {"year": 2019}]
    ).coalesce(1)
    for _ in range(4):
        loading.append_reports(store, raw_df)
    original_rows = rows(store.read_all(CASES_TABLE))
    fail_once_before_commit(monkeypatch)
    with pytest.raises(OSError):
        loading.compact_cases(store)
    assert rows(store.read_all(CASES_TABLE)) == original_rows

    min_file_bytes = min(size for *_, size in rows(loading.list_case_files(store)))
    loading.compact_cases(store, file_bytes=2 * min_file_bytes)
    store.expire()
    compacted_files = sorted(Path(store.root).rglob("part-*"))
    assert (
        len(compacted_files) == 6 and rows(store.read_all(CASES_TABLE)) == original_rows
    )
    loading.compact_cases(store)
    assert sorted(Path(store.root).rglob("part-*")) == compacted_files

    loading.append_reports(store, raw_df)
    loading.compact_cases(store)
    assert (
        loading.list_case_files(store).count(),
        store.read_all(CASES_TABLE).count(),
    ) == (3, 15)


def test_compaction_peak_memory_does_not_grow_with_file_size(spark, tmp_path):
    ids_df = spark.range(40_000, numPartitions=1).toDF("report_id")
    raw_df = ids_df.crossJoin(
        make_raw_df(spark, "case_reports", [{}]).drop("report_id")
    )

    def measure_peak_write_memory(num_appends):
        store = Store(spark, f"{tmp_path}/{num_appends}")
        for _ in range(num_appends):
            loading.append_reports(store, raw_df)
        with measured_stages(spark) as stages:
            loading.compact_cases(store)
        (write_stage,) = (stage for stage in stages if stage.outputRecords())
        assert (
            write_stage.outputRecords(),
            loading.list_case_files(store).count(),
        ) == (num_appends * 40_000, 1)
        return write_stage.peakExecutionMemory()

    assert measure_peak_write_memory(4) <= measure_peak_write_memory(1)
