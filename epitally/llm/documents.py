"""Shared helpers for document DataFrames: text sanitisation, join keys and joining results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from epitally.scaling.joins import anti_join, skew_aware_join
from epitally.scaling.scratch import checkpoint

# Spark's minimum input split size when reading files.
_MIN_SPLIT_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 2 MB, unless a limit is already configured.

    The JVM and each Python worker hold several copies of a batch and its results, so Spark's
    default of 64 MB costs hundreds of megabytes per core. This setting does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 << 20)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a join key from the id and text hash, which handles null and non-unique ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to produce a split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores)
        if _MIN_SPLIT_BYTES / 8 < size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def join_results(
    df: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``df`` on ``key``, nesting the columns of ``df`` in the struct ``row``.

    Nesting prevents name collisions between the caller's columns and internal ones. ``results`` is
    broadcast if its measured size is small enough, which avoids shuffling the wide input rows.
    """
    return skew_aware_join(
        _wrap_rows_with_key(df, key), checkpoint(results), ["key"], how
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose :func:`document_key` appears in the ``key`` column of ``keys``."""
    excluded_keys = checkpoint(keys.select("key").distinct())
    return anti_join(_wrap_rows_with_key(docs, document_key()), excluded_keys).select(
        "row.*"
    )


def _wrap_rows_with_key(df: DataFrame, key: Column) -> DataFrame:
    return df.select(key.alias("key"), struct("*").alias("row"))
