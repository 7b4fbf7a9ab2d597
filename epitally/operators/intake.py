"""Parse delivered CSV lines into case rows: column mapping, type casting and validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    posexplode,
    when,
)

from epitally.functions.columns import quoted, sql_string_literals
from epitally.functions.csv_text import (
    has_broken_quoting,
    is_decimal_number,
    parse_integer,
    split_fields,
)
from epitally.operators.cleaning import prepare
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.limits import collect_with_size_check
from epitally.schema import CASE_COLUMNS, SOURCE_COLUMN_MAPPING
from epitally.sources.deliveries import Deliveries

# Column names used by the library's own tables. Source columns must not collide with them.
_RESERVED_COLUMNS = (*CASE_COLUMNS, "file_id", "commit", "")

# Column types from narrowest to widest.
_CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def validate_headers(deliveries: Deliveries) -> DataFrame:
    """Return each file's ``status`` (``loaded`` or ``rejected``) and its ``problem``, if any."""
    return deliveries.headers.selectExpr(
        "file_id", "IF(problem IS NULL, 'loaded', 'rejected') AS status", "problem"
    )


def _normalize_headers(deliveries: Deliveries) -> DataFrame:
    """Lowercase header names and suffix reserved or duplicate ones by position: ``note_c7``."""
    unique_names_sql = f"""transform(names, (name, i) -> IF(
        name IN ({sql_string_literals(_RESERVED_COLUMNS)}) OR array_position(names, name) <= i,
        name || '_c' || (i + 1),
        name))"""
    return deliveries.headers.selectExpr(
        "file_id", "problem", "transform(names, name -> lower(name)) AS names"
    ).withColumn("names", expr(unique_names_sql))


def _extract_columns(
    deliveries: Deliveries,
    headers: DataFrame,
    columns: Sequence[str],
    *extra_exprs: str,
) -> DataFrame:
    """Extract ``columns`` as strings from each line of the files in ``headers``.

    ``extra_exprs`` are SQL expressions selected ahead of ``columns``. They can reference the line,
    its header and its ``fields`` array.
    """
    index_sql = f"transform(array({sql_string_literals(columns)}), name -> int(array_position(names, name)) - 1)"
    headers = headers.selectExpr("*", f"{index_sql} AS index", "size(names) AS width")
    field_exprs = (
        f"nullif(get(fields, index[{i}]), '') AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    return (
        skew_aware_join(
            deliveries.lines, headers, ["file_id"], is_small=deliveries.few_headers
        )
        # Wrap the split in a generator so it runs once instead of being inlined into each filter.
        .withColumn("fields", explode(array(split_fields("line_text")))).selectExpr(
            *extra_exprs, *field_exprs
        )
    )


def parse_case_rows(deliveries: Deliveries, keep_extras: bool = True) -> DataFrame:
    """Return one cleaned row per line of every file with a valid header.

    Empty and missing fields become null, as do non-integer years and counts.
    With ``keep_extras``, all other columns are kept as strings under their lowercase names.
    """
    valid_headers = _normalize_headers(deliveries).filter("problem IS NULL")
    extra_columns = _get_extra_column_names(valid_headers) if keep_extras else []
    return prepare(
        _extract_columns(
            deliveries,
            valid_headers,
            [*SOURCE_COLUMN_MAPPING, *extra_columns],
            "file_id",
        )
    )


def _get_extra_column_names(headers: DataFrame) -> list[str]:
    """Return the unmapped column names across all files, ordered by earliest header position."""
    positions = (
        headers.selectExpr("posexplode(names) AS (place, name)")
        .filter(f"name NOT IN ({sql_string_literals(SOURCE_COLUMN_MAPPING)})")
        .groupBy("name")
        .agg(F.min("place").alias("place"))
        .select("place", "name")
    )
    return [
        name for _, name in sorted(collect_with_size_check(positions, "column names"))
    ]


def validate_lines(deliveries: Deliveries) -> DataFrame:
    """Return every data line with its typed values and first rejection ``reason``, if any.

    The reasons are ``bad_header``, ``bad_quoting``, ``field_count``, ``bad_year``, ``bad_cases``
    (neither empty nor a non-negative integer) and ``no_region``.
    """
    line_columns = deliveries.lines.columns
    fits_header_sql = "size(fields) = width AS fits_header"
    raw_df = _extract_columns(
        deliveries,
        _normalize_headers(deliveries),
        list(SOURCE_COLUMN_MAPPING),
        *line_columns,
        "problem",
        fits_header_sql,
    )
    flagged_df = raw_df.withColumns(
        {
            "has_count": isnotnull("jumlah_kasus"),
            "is_broken": has_broken_quoting("line_text"),
        }
    )
    reason_sql = """CASE
        WHEN problem IS NOT NULL THEN 'bad_header'
        WHEN is_broken THEN 'bad_quoting'
        WHEN NOT fits_header THEN 'field_count'
        WHEN year IS NULL THEN 'bad_year'
        WHEN has_count AND (cases IS NULL OR cases < 0) THEN 'bad_cases'
        WHEN region IS NULL OR trim(region) = '' THEN 'no_region'
    END AS reason"""
    return prepare(flagged_df).selectExpr(*line_columns, reason_sql, *CASE_COLUMNS)


def infer_column_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest ``data_type`` for each column of each file and count its values.

    Empty fields are ignored, and a column without values defaults to ``string``.
    """
    integer_value = col("whole")
    type_index = (
        when(integer_value.between(-(2**31), 2**31 - 1), _CANDIDATE_TYPES.index("int"))
        .when(integer_value.isNotNull(), _CANDIDATE_TYPES.index("bigint"))
        .when(is_decimal_number("value"), _CANDIDATE_TYPES.index("double"))
        .otherwise(_CANDIDATE_TYPES.index("string"))
    )
    exploded_fields = posexplode(split_fields("line_text")).alias("index", "value")
    column_stats = (
        deliveries.lines.select("file_id", exploded_fields)
        .filter("value != ''")
        .withColumn("whole", parse_integer("value", "bigint"))
        .groupBy("file_id", "index")
        .agg(F.max(type_index).alias("widest"), count("*").alias("n_values"))
    )
    header_columns = deliveries.headers.selectExpr(
        "file_id", "posexplode(names) AS (index, column_name)"
    )
    return header_columns.join(column_stats, ["file_id", "index"], "left").selectExpr(
        "file_id",
        "index + 1 AS position",
        "column_name",
        f"coalesce(get(array({sql_string_literals(_CANDIDATE_TYPES)}), widest), 'string') AS data_type",
        "coalesce(n_values, 0) AS n_values",
    )
