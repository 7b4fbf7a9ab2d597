"""Readers for delivered CSV files, each of which has its own header.

Headers are read from the start of each file. The files are then scanned once as text, so that large
files can be split across tasks, and each line is later joined to the header of its file. Multiline
records are not supported, and lines must end in LF or CRLF.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from epitally.functions.columns import sql_string_literals
from epitally.functions.csv_text import split_fields
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.limits import fits_broadcast
from epitally.scaling.scratch import checkpoint
from epitally.scaling.tasks import task_function
from epitally.schema import BYTE_ORDER_MARK, SOURCE_COLUMN_MAPPING
from epitally.session import setting
from epitally.sources.files import batched_file_listing, require_input
from epitally.sources.tables import create_local_df

# Schema of Spark's "binaryFile" source, which lists files without opening them as long as the
# content column is not selected.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_HEADER_READ_BYTES = 4096
_HADOOP_CODEC_EXTENSIONS = (".deflate", ".lz4", ".snappy")


@dataclass(frozen=True)
class Deliveries:
    """CSV files split into headers and data lines.

    ``headers`` has one row per file: its ``file_id``, its column ``names``, and a ``problem`` that
    is null if each source column appears exactly once, ignoring order and case. ``few_headers``
    indicates whether ``headers`` is small enough to broadcast. ``lines`` has the ``file_id`` and
    ``line_text`` of every non-empty line after the header.
    """

    headers: DataFrame
    few_headers: bool
    lines: DataFrame


def balanced_file_partitions(spark: SparkSession) -> AbstractContextManager:
    """Balance large and small files evenly across the tasks of jobs run in this context.

    By default, Spark estimates that opening a file costs as much as reading 4 MB. Parsing is far
    slower than reading, so that estimate causes skew: tasks with small files sit idle while large
    files are packed into a few tasks.
    """
    return setting(spark, "spark.sql.files.openCostInBytes", 256 << 10)


def from_numbered_lines(lines_df: DataFrame) -> Deliveries:
    """Build deliveries from ``file_id``, ``line_no`` and ``line_text``, keeping line numbers."""
    headers_df = _parse_and_validate_headers(
        lines_df.selectExpr("file_id", "IF(line_no = 1, line_text, NULL) AS header")
        .distinct()
        .groupBy("file_id")
        .agg(F.max("header").alias("header"))
    )
    data_lines_df = lines_df.filter("line_no > 1 AND line_text != ''")
    return Deliveries(headers_df, fits_broadcast(headers_df), data_lines_df)


def read_folder(spark: SparkSession, folder: str) -> Deliveries:
    """Read deliveries recursively from ``folder``, using each file's URI as its ``file_id``."""
    # List the files first, so that a file arriving in the meantime is excluded entirely.
    files_df = list_folder(spark, folder)
    return _build_deliveries(files_df, _read_folder_lines(spark, folder))


def read_files(spark: SparkSession, uris: Sequence[str]) -> Deliveries:
    """Read deliveries from file URIs in the format returned by :func:`select_file_ids`."""
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri)) for uri in uris]
    with batched_file_listing(spark):
        lines_df = _select_text_lines(spark.read.text(escaped_paths, lineSep="\n"))
    return _build_deliveries(
        create_local_df(spark, [(uri,) for uri in uris], "file_id string"), lines_df
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each ``file_id`` under ``folder``, skipping hidden and empty files."""
    require_input(spark, folder)
    return select_file_ids(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    )


def select_file_ids(listing_df: DataFrame) -> DataFrame:
    """Select the ``file_id`` of each row of a batch or streaming file source."""
    return listing_df.selectExpr("_metadata.file_path AS file_id")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id``, ``line_no`` and ``line_text`` of every line in a delivery folder.

    A task sees only its own block of a file, so the lines are checkpointed and each block's line
    numbers are offset by the cumulative line count of the preceding blocks.
    """
    lines_df = _read_folder_lines(spark, folder)
    lines_df = checkpoint(lines_df.withColumn("serial", monotonically_increasing_id()))
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    block_offsets_df = (
        lines_df.groupBy("file_id", "block")
        .agg(F.max("serial").alias("last_serial"), count("*").alias("n_lines"))
        .select(
            "file_id", "block", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    joined_df = skew_aware_join(
        lines_df, checkpoint(block_offsets_df), ["file_id", "block"]
    )
    return joined_df.selectExpr("file_id", "serial + shift AS line_no", "line_text")


def _read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    require_input(spark, folder)
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    if text_df.isEmpty():
        raise FileNotFoundError(f"Input not found: there are no files in {folder}")
    return _select_text_lines(text_df)


def _select_text_lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _parse_and_validate_headers(first_lines_df: DataFrame) -> DataFrame:
    """Parse each ``header`` into ``names``, record any ``problem``, and checkpoint the result."""

    def build_error_sql(error_label: str, count_condition: str) -> str:
        invalid_columns_sql = f"""filter(
            array({sql_string_literals(SOURCE_COLUMN_MAPPING)}),
            source -> size(filter(names, name -> lower(name) = source)) {count_condition})"""
        return (
            f"'{error_label}: ' || nullif(array_join({invalid_columns_sql}, ', '), '')"
        )

    header = expr(f"nullif(regexp_replace(header, '^{BYTE_ORDER_MARK}', ''), '')")
    errors_sql = f"concat_ws('; ', {build_error_sql('missing', '= 0')}, {build_error_sql('repeated', '> 1')})"
    parsed_df = first_lines_df.withColumn(
        "names", coalesce(split_fields(header), array())
    )
    return checkpoint(
        parsed_df.withColumn("problem", expr(f"nullif({errors_sql}, '')"))
    )


def _build_deliveries(files_df: DataFrame, lines_df: DataFrame) -> Deliveries:
    flagged_df = lines_df.mapInArrow(
        _flag_first_lines, "file_id string, line_text string, first boolean"
    )
    headers_df = _parse_and_validate_headers(
        files_df.mapInArrow(_read_header_lines, "file_id string, header string")
    )
    if headers_df.filter("header IS NULL").count():
        # Fall back to a full scan: only Spark can open these files, and it can't stop at line 1.
        first_lines_df = flagged_df.filter("first").selectExpr(
            "file_id", "line_text AS header"
        )
        headers_df = _parse_and_validate_headers(
            files_df.join(first_lines_df, "file_id", "left")
        )
    data_lines_df = flagged_df.filter("NOT first AND line_text != ''").drop("first")
    return Deliveries(headers_df, fits_broadcast(headers_df), data_lines_df)


@task_function
def _read_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's first line as ``header``.

    If Arrow cannot read one of the files in a batch, all headers in that batch are null.
    """
    resolve_filesystem = cache(FileSystem.from_uri)

    def read_first_line(uri: str) -> str:
        folder, _, filename = re.sub("^s3[an]:", "s3:", uri).rpartition("/")
        if filename.endswith(_HADOOP_CODEC_EXTENSIONS):
            raise OSError(f"Only Hadoop can decompress {filename}")
        (fs, path), buffer = resolve_filesystem(folder), bytearray()
        with fs.open_input_stream(f"{path}/{unquote(filename)}") as stream:
            while b"\n" not in buffer[-_HEADER_READ_BYTES:] and (
                chunk := stream.read(_HEADER_READ_BYTES)
            ):
                buffer += chunk
        return buffer.partition(b"\n")[0].removesuffix(b"\r").decode(errors="replace")

    for batch in batches:
        try:
            headers = [read_first_line(uri) for uri in batch["file_id"].to_pylist()]
        except (OSError, pa.ArrowException):
            headers = [None] * len(batch)
        yield batch.append_column("header", pa.array(headers, pa.string()))


@task_function
def _flag_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first line of each file's first block, regardless of how the files are split."""
    seen_file_ids = set()
    for batch in batches:
        is_first = np.zeros(len(batch), bool)
        first_block_indices = np.flatnonzero(batch["block"].to_numpy() == 0)
        runs = pc.run_end_encode(batch["file_id"].take(first_block_indices))
        for file_id, run_start in zip(
            runs.values.to_pylist(), [0, *runs.run_ends.to_pylist()]
        ):
            is_first[first_block_indices[run_start]] = file_id not in seen_file_ids
            seen_file_ids.add(file_id)
        yield batch.select(["file_id", "line_text"]).append_column(
            "first", pa.array(is_first)
        )
