"""Compare each built-in query with its reference SQL, executed in DuckDB."""

import pytest

from epitally.errors import EmptySliceError
from epitally.plans import get_query_catalogue, sql
from tests.awkward_tables import write_edge_case_tables, write_tables_without_reports
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    run_checks_concurrently,
    get_data_dir,
    settings,
)

QUERIES = get_query_catalogue()

# Queries that switch plans when a table is too large to broadcast or a group is too large to sort.
SIZE_DEPENDENT_QUERIES = [
    "burden_concentration",
    "count_outliers",
    "distinct_regions",
    "export_all_slices",
    "merge_corrections",
    "quarantine_csv_lines",
    "report_history",
]


def run_query_checks(spark, data_dir, query_names):
    def check_query(name):
        result_df = QUERIES[name](spark, data_dir)
        if name in sql.names():
            return assert_matches_sql(result_df, sql.load_query_sql(name), data_dir)
        return len(result_df.collect())

    return run_checks_concurrently(check_query, query_names)


@pytest.fixture(scope="module")
def on_sample_data(spark):
    return run_query_checks(spark, get_data_dir("sf0.001"), sql.names())


@pytest.fixture(scope="module")
def on_awkward_data(spark, tmp_path_factory):
    return run_query_checks(
        spark,
        write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward")),
        QUERIES,
    )


@pytest.fixture(scope="module", params=["adaptive", "fixed"])
def as_if_huge(request, spark, tmp_path_factory):
    data_dir = write_edge_case_tables(spark, tmp_path_factory.mktemp("awkward"), seed=1)
    with settings(
        spark,
        LARGE_DATA_CONFIG | {"spark.sql.adaptive.enabled": request.param == "adaptive"},
    ):
        return run_query_checks(spark, data_dir, SIZE_DEPENDENT_QUERIES)


@pytest.fixture(scope="module")
def without_reports(spark, tmp_path_factory):
    data_dir = write_tables_without_reports(spark, tmp_path_factory.mktemp("empty"))
    return run_query_checks(spark, data_dir, QUERIES)


@pytest.mark.parametrize("name", sql.names())
def test_query_on_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_data(on_awkward_data, name):
    assert on_awkward_data[name].result() > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_with_large_data_plan(as_if_huge, name):
    as_if_huge[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_without_reports(without_reports, name):
    if name.startswith("export_slice"):
        assert isinstance(without_reports[name].exception(), EmptySliceError)
    else:
        without_reports[name].result()
