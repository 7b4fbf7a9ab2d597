"""Expressions for normalizing, ordering and ranking category labels."""

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    expr,
    isnotnull,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from epitally.functions.columns import (
    ColumnOrName,
    as_column,
    quoted,
    sql_text,
    sql_string_literals,
)
from epitally.schema import AGE_ORDER, AGE_RULES, LabelRules


def _build_when_clauses(
    column: str, rules: LabelRules, results: Iterable[object]
) -> str:
    return " ".join(
        f"WHEN trim({quoted(column)}) RLIKE {sql_text(regex)} THEN {result}"
        for (regex, _), result in zip(rules, results)
    )


def normalize_age_label(column: str, rules: LabelRules = AGE_RULES) -> Column:
    """Trim the label and map it using the first matching rule. Unmatched labels are only trimmed.

    The default patterns are unanchored, so they also map ``40-44`` to ``0-4``. Data with age bands
    other than the official six needs custom rules.
    """
    label = quoted(column)
    # The default rules leave canonical labels unchanged, so most rows can skip the regexes.
    is_canonical = (
        f"{label} IN ({sql_string_literals(AGE_ORDER)})"
        if rules == AGE_RULES
        else "false"
    )
    when_clauses = _build_when_clauses(
        column, rules, (sql_text(band) for _, band in rules)
    )
    return expr(
        f"CASE WHEN {is_canonical} THEN {label} {when_clauses} ELSE trim({label}) END"
    )


def age_rule_number(column: str, rules: LabelRules = AGE_RULES) -> Column:
    """Return the 1-based index of the rule :func:`normalize_age_label` applies, or null if none."""
    when_clauses = _build_when_clauses(column, rules, count(1))
    return expr(
        f"CASE WHEN {quoted(column)} IS NULL THEN CAST(NULL AS INT) {when_clauses} END"
    )


def normalize_region_name(name: ColumnOrName) -> Column:
    """Uppercase a name, collapse whitespace and expand the regency prefix, for name matching."""
    normalized = trim(regexp_replace(upper(name), "[ \t\N{NO-BREAK SPACE}]+", " "))
    return regexp_replace(normalized, r"^KAB\.", "KABUPATEN")


def label_index(column: str, labels: Sequence[str]) -> Column:
    """Return the 0-based index of a label in ``labels``, or null if it is not listed."""
    when_clauses = " ".join(
        f"WHEN {sql_text(label)} THEN {i}" for i, label in enumerate(labels)
    )
    return expr(f"CASE {quoted(column)} {when_clauses} END")


def label_rank(column: str, order: Sequence[str] = ()) -> Column:
    """Return a sort key: ``order`` first, then other labels, then null. Break ties by label."""
    fallback_rank = expr(
        f"IF({quoted(column)} IS NULL, {len(order) + 1}, {len(order)})"
    )
    return (
        coalesce(label_index(column, order), fallback_rank) if order else fallback_rank
    )


def top_label_by_total(
    column: str, total: ColumnOrName, order: Sequence[str] = ()
) -> Column:
    """Aggregate to a struct with the ``label`` and ``total`` of the row with the largest total.

    Null totals are ignored, but null labels are eligible. Ties are broken by :func:`label_rank`.
    """
    total = as_column(total)
    candidate = struct(
        bitwise_not(total).alias("largest_first"),
        label_rank(column, order).alias("rank"),
        expr(f"{quoted(column)} AS label"),
        total.alias("total"),
    )
    return F.min(when(isnotnull(total), candidate))
