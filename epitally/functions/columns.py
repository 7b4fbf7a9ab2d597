"""Helpers for column references and SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column for either a Column or a column name, like Spark's built-in functions."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a source column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_string_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(sql_text, values))


def text_array(values: Iterable[str]) -> Column:
    """Return a literal ``ARRAY<STRING>`` column."""
    return expr(f"CAST(array({sql_string_literals(values)}) AS ARRAY<STRING>)")
