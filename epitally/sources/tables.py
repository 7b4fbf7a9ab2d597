"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_REPORT_VALUES_SCHEMA = (
    "nama_kabupaten_kota string, kelompok_umur string, jenis_kelamin string, "
    "jumlah_kasus bigint, tahun int"
)

TABLE_SCHEMAS = {
    "case_reports": (
        f"report_id bigint, facility_id bigint, {_REPORT_VALUES_SCHEMA}, report_month int, "
        "submitted_at timestamp_ntz, note string"
    ),
    "case_corrections": (
        "correction_id bigint, report_id bigint, is_delete boolean, corrected_at timestamp_ntz, "
        f"{_REPORT_VALUES_SCHEMA}"
    ),
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp_ntz, chosen_year int, "
        "chosen_regions array<string>, export_format string"
    ),
    "facilities": (
        "facility_id bigint, facility_name string, facility_kind string, region string, "
        "parent_id bigint, opened_on date, closed_on date"
    ),
    "region_register": "region string, province string, region_kind string",
    "region_population": (
        "region string, estimate_year int, age_band string, sex string, residents bigint"
    ),
    "region_borders": "region string, neighbour string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with the schema of its files, for jobs that validate or pass through columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
