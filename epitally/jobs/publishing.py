"""Publish results for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from epitally.sources.flat_files import csv_export, read_csv_export
from epitally.sources.store import Store


def publish_table(
    df: DataFrame, root: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the store's contents with ``df`` as Parquet and return the stored table."""
    with Store(df.sparkSession, root).commit(replace=True) as commit:
        commit.write(table, df, partition_by)
    return commit.read(table)


def publish_csv(df: DataFrame, root: str, table: str) -> DataFrame:
    """Publish like :func:`publish_table`, but as UTF-8 CSV with a header row."""
    with Store(df.sparkSession, root).commit(replace=True) as commit:
        path = csv_export(df, commit.path(table))
    return read_csv_export(df.sparkSession, path, df.schema)
