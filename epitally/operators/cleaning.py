"""Transform raw reports into the clean case table."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from epitally.errors import SourceColumnError
from epitally.functions.csv_text import parse_integer
from epitally.functions.labels import age_rule_number, normalize_age_label
from epitally.schema import AGE_RULES, CASE_TYPES, SOURCE_COLUMN_MAPPING, LabelRules


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = SOURCE_COLUMN_MAPPING
) -> DataFrame:
    """Rename source columns to their target names, ignoring case. Other columns pass through.

    A column may already have its target name. Raises ``SourceColumnError`` if a source column is
    missing or duplicated.
    """
    targets = {target.lower(): target for target in mapping.values()}
    targets |= {source.lower(): target for source, target in mapping.items()}
    names = [targets.get(name.lower(), name) for name in df.columns]
    counts = Counter(names)
    if missing := [source for source, target in mapping.items() if not counts[target]]:
        raise SourceColumnError(f"Missing source columns: {', '.join(missing)}")
    if duplicates := [
        source for source, target in mapping.items() if counts[target] > 1
    ]:
        raise SourceColumnError(f"Source columns given twice: {', '.join(duplicates)}")
    return df.toDF(*names)


def cast_case_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the five source columns and cast them to their types. Invalid values become null."""
    df = rename_columns(raw_df)
    casts = {
        name: _safe_cast(name, source_type, CASE_TYPES[name])
        for name, source_type in df.dtypes
        if source_type != CASE_TYPES.get(name, source_type)
    }
    return df.withColumns(casts) if casts else df


def _safe_cast(name: str, source_type: str, target_type: str) -> Column:
    if source_type == "string":
        return parse_integer(name, target_type)
    value = col(name).try_cast(target_type)
    may_truncate = (
        source_type.startswith(("float", "double", "decimal"))
        and target_type != "string"
    )
    return when(value == col(name), value) if may_truncate else value


def normalize_age_band(
    df: DataFrame, column: str = "age_band", rules: LabelRules = AGE_RULES
) -> DataFrame:
    """Normalize age labels corrupted by encoding errors or spreadsheet auto-formatting."""
    return df.withColumn(column, normalize_age_label(column, rules))


def prepare(raw_df: DataFrame, rules: LabelRules = AGE_RULES) -> DataFrame:
    """Build the clean case table by renaming and casting columns and normalizing age labels.

    Returns one row per input row. Region and sex values are unchanged. Also supports streaming
    DataFrames.
    """
    return normalize_age_band(cast_case_columns(raw_df), rules=rules)


def aggregate_cells(cases_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rows into cells, with total ``cases`` and ``n_rows`` per combination of ``keys``.

    Counts are additive, so cells can replace rows as input to any operator that only sums them.
    """
    return cases_df.groupBy(*keys).agg(
        F.sum("cases").alias("cases"), count("*").alias("n_rows")
    )


def prepare_cells(
    raw_df: DataFrame, *keys: str, rules: LabelRules = AGE_RULES
) -> DataFrame:
    """Aggregate raw reports into cells, normalizing age labels per cell instead of per row.

    Cells whose raw labels normalize to the same age band are not merged.
    """
    cells_df = aggregate_cells(cast_case_columns(raw_df), *keys)
    return normalize_age_band(cells_df, rules=rules) if "age_band" in keys else cells_df


def audit_age_labels(raw_df: DataFrame, rules: LabelRules = AGE_RULES) -> DataFrame:
    """List each raw age label with its normalized band, matching rule, row count and case total."""
    return aggregate_cells(cast_case_columns(raw_df), "age_band").select(
        col("age_band").alias("raw_label"),
        normalize_age_label("age_band", rules).alias("age_band"),
        age_rule_number("age_band", rules).alias("rule_no"),
        "n_rows",
        col("cases").alias("total"),
    )
