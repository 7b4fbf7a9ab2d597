"""Expressions for parsing fields and numbers from a single CSV line (RFC 4180).

Spark's CSV reader assumes one column order for all files in a directory. Column order varies
between deliveries, so lines are split into arrays here and mapped to columns by position later.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from epitally.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'\G(?:"({_QUOTED_CONTENT})"|([^,]*+)),'
_STRICT_FIELD = f'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_STRICT_LINE = rf"^{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields. Malformed quoting may garble fields but never raises."""
    line = as_column(line)
    # A line never contains a newline, so one can safely replace each comma outside quotes.
    delimited = regexp_replace(concat(line, lit(",")), _FIELD_AND_COMMA, "\n$1$2")
    unescaped = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))


def has_broken_quoting(line: ColumnOrName) -> Column:
    """Check for an unclosed quote, a quote in an unquoted field, or text after a closing quote."""
    line = as_column(line)
    return line.contains('"') & ~line.rlike(_STRICT_LINE)


def parse_integer(text: ColumnOrName, data_type: str) -> Column:
    """Parse ASCII digits with optional sign and surrounding spaces; null if invalid or too big."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def is_decimal_number(text: ColumnOrName) -> Column:
    """Check for a number with optional sign, decimal point, exponent and surrounding spaces."""
    return as_column(text).rlike(_DECIMAL)
