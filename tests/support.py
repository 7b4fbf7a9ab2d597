"""Test helpers for building small DataFrames and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.operators.cleaning import prepare
from epitally.scaling.limits import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from epitally.schema import SOURCE_COLUMN_MAPPING
from epitally.session import setting
from epitally.sources.files import FileSystem
from epitally.sources.tables import TABLE_SCHEMAS, create_local_df

MALE, FEMALE = "LAKI-LAKI", "PEREMPUAN"

LARGE_DATA_CONFIG = {
    MAX_BROADCAST_BYTES_KEY: -1,
    MAX_GROUP_ROWS_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_DEFAULT_VALUES = {
    "facility_id": 1,
    "region": "A",
    "age_band": "25-49",
    "sex": MALE,
    "cases": 1,
    "year": 2022,
    "report_month": 1,
    "submitted_at": datetime(2022, 2, 5),
    "note": None,
    "is_delete": False,
    "corrected_at": datetime(2022, 3, 1),
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample data {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(setting(spark, key, value))
        yield


def run_checks_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run a check for each name in a thread pool, since a single small query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def make_raw_df(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Build raw reports or corrections from records that override the defaults by cleaned column name."""
    columns = [
        SOURCE_COLUMN_MAPPING.get(c, c)
        for c in StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    ]
    full_records = [
        _DEFAULT_VALUES | {columns[0]: i} | record
        for i, record in enumerate(records, 1)
    ]
    return create_local_df(
        spark,
        [tuple(row[c] for c in columns) for row in full_records],
        TABLE_SCHEMAS[table_name],
    )


def reports(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return prepare(make_raw_df(spark, "case_reports", records))


def make_corrections_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return prepare(make_raw_df(spark, "case_corrections", records))


def make_table_df(
    spark: SparkSession, table_name: str, records: list[tuple]
) -> DataFrame:
    return create_local_df(spark, records, TABLE_SCHEMAS[table_name])


def make_register_df(spark: SparkSession, *regions: str) -> DataFrame:
    return make_table_df(
        spark, "region_register", [(region, "P", "city") for region in regions]
    )


def write_parquet(df: DataFrame, path: os.PathLike) -> None:
    pq.write_table(df.toArrow(), path)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples without sorting them."""
    return [tuple(row) for row in df.collect()]


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(record: tuple) -> tuple:
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v)
            for v in record
        ]
        return exact_key, [v for v in record if isinstance(v, float)]

    return sorted(records, key=sort_key)


def rows(df: DataFrame) -> list[tuple]:
    return sort_rows(collect_tuples(df))


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = rows(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_rows_equal(arrow_to_tuples(actual), arrow_to_tuples(expected))
    return len(actual)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setJobGroup(job_group, "")
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        i
        for job_id in tracker.getJobIdsForGroup(job_group)
        for i in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in sorted(stage_ids):
        # In long sessions the status store evicts skipped stages first. They did no work, so ignore them.
        with suppress(Py4JJavaError):
            stage_metrics.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))


def fail_once_before_commit(monkeypatch) -> None:
    """Fail the next commit after its tables are written but before the commit marker makes them visible."""
    _fail_once(monkeypatch, after_marker=False)


def fail_once_after_commit(monkeypatch) -> None:
    """Fail right after the next commit marker is written, before the writer sees that it succeeded."""
    _fail_once(monkeypatch, after_marker=True)


def _fail_once(monkeypatch, after_marker: bool) -> None:
    original_write_text = FileSystem.write_text

    def failing_write_text(fs: FileSystem, path: str, text: str) -> None:
        is_marker = "/_commits/" in path
        if after_marker or not is_marker:
            original_write_text(fs, path, text)
        if is_marker:
            monkeypatch.setattr(FileSystem, "write_text", original_write_text)
            raise OSError("stopped by the test")

    monkeypatch.setattr(FileSystem, "write_text", failing_write_text)
