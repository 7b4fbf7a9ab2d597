"""Test the CLI commands in-process using the shared test SparkSession."""

import pytest

from epitally import Store
from epitally.cli import main
from tests.support import get_data_dir, make_raw_df, make_register_df, write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    header = "tahun,nama_kabupaten_kota,kelompok_umur,jenis_kelamin,jumlah_kasus"
    (tmp_path / "inbox/a.csv").write_text(
        f"{header}\n2021,A,04,L,4\n2022,A,04,L,5\n2022,B,04,L,x\n"
    )
    return tmp_path / "inbox"


@pytest.fixture
def parquet(spark, tmp_path):
    tables = {
        "case_reports": make_raw_df(spark, "case_reports", [{"cases": 5}]),
        "case_corrections": make_raw_df(
            spark, "case_corrections", [{"report_id": 1, "cases": 777}]
        ),
        "register": make_register_df(spark, "A"),
    }
    for table_name, df in tables.items():
        (tmp_path / table_name).mkdir()
        write_parquet(df, tmp_path / table_name / "0.parquet")
    return tmp_path


def test_list(run):
    assert "Cases per 100,000 residents" in run("list")


def test_report(run, inbox, tmp_path):
    output = run(
        "report", inbox, tmp_path / "out", "--region", "A", "--date", "2024-01-31"
    )
    assert "Year 2022: A" in output and "5 cases — 25.0% up from 4" in output
    assert output.endswith("cases_2022_filtered_20240131\n")


def test_load_then_export(run, inbox, tmp_path):
    assert "loaded" in run("load", inbox, tmp_path / "table")
    export_args = ("export", tmp_path / "table", tmp_path / "out")
    assert "/x_2021_filtered_" in run(
        *export_args, "--year", 2021, "--prefix", "x", "--format", "JSON"
    )
    assert "no data for 1999" in run(*export_args, "--year", 1999, status=1)


def test_validate(run, inbox, tmp_path):
    assert "bad_cases" in run("validate", inbox, tmp_path / "out")


def test_merge(run, parquet):
    run("merge", parquet / "case_reports", parquet / "out")
    assert "777" in run(
        "merge", parquet / "case_corrections", parquet / "out", "--compact"
    )


@pytest.mark.parametrize(
    "kept, second",
    [
        ("reports", None),
        ("summaries", None),
        ("sessions", None),
        ("intake", "register"),
        ("corrected", "case_corrections"),
    ],
)
def test_watch(spark, run, parquet, kept, second):
    command = ["watch", parquet / "case_reports", parquet / "out", "--keep", kept]
    if second:
        assert "needs --with" in run(*command, status=1)
        command += ["--with", parquet / second]
    run(*command)
    assert len(Store(spark, f"{parquet}/out").commits()) == 1


def test_query(spark, run, tmp_path):
    assert "2023" in run("query", "distinct_years", get_data_dir("sf0.001"), tmp_path)
    assert Store(spark, str(tmp_path)).read("distinct_years").columns == [
        "year",
        "position",
    ]
    assert "Input not found" in run(
        "query", "distinct_years", tmp_path / "nowhere", status=1
    )


def test_same_day_exports_use_distinct_paths_per_format_and_filter(
    run, inbox, tmp_path
):
    run("load", inbox, tmp_path / "table")
    option_sets = [[], ["--format", "json"], ["--region", "A"]]
    output_dirs = {
        run("export", tmp_path / "table", tmp_path / "out", *options)
        for options in option_sets
    }
    assert (
        len(output_dirs) == 3
        and len({output_dir.rsplit("/", 1)[1] for output_dir in output_dirs}) == 1
    )


def test_compact_then_chart(run, inbox, tmp_path):
    run("load", inbox, tmp_path)
    assert "/cases/commit=000000001-add-" in run("compact", tmp_path)
    assert "|0-4  |5    |100.0|" in run("chart", "age", tmp_path)
    assert "2021" not in run(
        "chart", "trend", tmp_path, "--year", 2022, "--region", "B"
    )


def test_query_accepts_period_year_and_region_options(spark, run, tmp_path):
    recent_reports_df = make_raw_df(
        spark, "case_reports", [{"year": 2024, "cases": 777}]
    )
    write_parquet(recent_reports_df, tmp_path / "case_reports.parquet")
    write_parquet(make_register_df(spark, "A"), tmp_path / "region_register.parquet")
    assert "777" in run("query", "monthly_series", tmp_path, "--period", "2024-2024")
    for region_args in (["--all-regions"], ["--region", "A"]):
        assert "777" in run(
            "query", "slice_summary", tmp_path, "--year", 2024, *region_args
        )
    assert "_20250102" in run("query", "export_slice", tmp_path, "--date", "2025-01-02")
    assert "takes no --year" in run(
        "query", "monthly_series", tmp_path, "--year", 1, status=1
    )
