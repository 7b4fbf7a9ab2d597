"""Reporting periods, month indexes and month bitsets."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    call_function,
    coalesce,
    expr,
    get,
    lit,
    pmod,
    when,
)

from epitally.functions.columns import ColumnOrName, as_column

_WORD_BITS = 64


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar years, with months indexed from 0."""

    first_year: int
    last_year: int

    def __post_init__(self) -> None:
        if self.last_year < self.first_year:
            raise ValueError(
                f"The period {self.first_year}-{self.last_year} ends before it starts"
            )

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def n_months(self) -> int:
        return 12 * len(self.years)

    def holds_report(self) -> Column:
        """Check whether a row's ``year`` and ``report_month`` are a valid month in the period."""
        return expr(
            f"year BETWEEN {self.first_year} AND {self.last_year} AND report_month BETWEEN 1 AND 12"
        )

    def month_no(self) -> Column:
        """Return the index of a row's report month. Only valid for rows within the period."""
        return expr(f"(year - {self.first_year}) * 12 + report_month - 1")

    def all_months(self) -> Column:
        """Return an array of all month indexes in the period."""
        return expr(f"sequence(0, {self.n_months - 1})")

    def month_start(self, month_index: ColumnOrName) -> Column:
        """Return the first day of the month at ``month_index``."""
        return add_months(lit(date(self.first_year, 1, 1).isoformat()), month_index)

    def month_set(self, month_index: ColumnOrName) -> Column:
        """Aggregate month indexes into a bitset for use with :func:`has_month`.

        Unlike ``collect_set``, this has a fixed-width aggregation buffer, so Spark uses a plain
        hash aggregate regardless of the number of groups.
        """
        word_index, mask = _month_word_and_mask(month_index)
        n_words = -(-self.n_months // _WORD_BITS)
        return array(*(bit_or(when(word_index == i, mask)) for i in range(n_words)))


def has_month(month_set: ColumnOrName, month_index: ColumnOrName) -> Column:
    """Check whether a :meth:`Period.month_set` bitset contains a month. False for a null bitset."""
    word_index, mask = _month_word_and_mask(month_index)
    return coalesce(get(month_set, word_index).bitwiseAND(mask) != 0, lit(False))


def to_wall_clock_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a date or NTZ timestamp to whole seconds since year 1, in any session time zone."""
    elapsed = as_column(timestamp).cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '0001-01-01'"
    )
    return elapsed.cast("bigint")


def _month_word_and_mask(month_index: ColumnOrName) -> tuple[Column, Column]:
    word_index = (as_column(month_index) / _WORD_BITS).cast("int")
    return word_index, call_function(
        "shiftleft", expr("1L"), pmod(month_index, _WORD_BITS)
    )
