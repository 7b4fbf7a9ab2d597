"""Year and region filter options, and row counts for each combination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, desc_nulls_last, expr, row_number

from epitally.operators.cleaning import aggregate_cells
from epitally.scaling.ordering import with_ordered_window_columns
from epitally.scaling.scratch import checkpoint


def distinct_years(df: DataFrame) -> DataFrame:
    """Return each distinct ``year`` with its ``position``, sorted descending with nulls last."""
    year_desc_window = Window.orderBy(desc_nulls_last("year"))
    years_df = df.select("year").distinct()
    return years_df.withColumn("position", row_number().over(year_desc_window)).orderBy(
        "position"
    )


def distinct_regions(df: DataFrame) -> DataFrame:
    """Return each distinct ``region`` spelling, sorted by code point with nulls first."""
    return df.select("region").distinct().orderBy("region")


def numbered_regions(df: DataFrame) -> DataFrame:
    """Return :func:`distinct_regions` with each region's ``position`` in the sort order.

    There may be too many distinct spellings to number in a single task, so they are checkpointed
    and counted eagerly.
    """
    numbered_df = with_ordered_window_columns(
        checkpoint(df.select("region").distinct()), [], ["region"]
    )
    return numbered_df.selectExpr(
        "region", "CAST(position AS INT) AS position"
    ).orderBy("position")


def count_rows_per_slice(df: DataFrame) -> DataFrame:
    """Count rows and cases for every selectable year and region, including empty combinations."""
    cells_df = checkpoint(aggregate_cells(df, "year", "region"))
    all_years = cells_df.agg(collect_set("year")).scalar()
    grid_df = (
        cells_df.select("region")
        .dropna()
        .distinct()
        .withColumn("years", all_years)
        .selectExpr("explode(years) AS year", "region", "0L AS cases", "0L AS n_rows")
    )
    return (
        grid_df.unionByName(cells_df.dropna(subset=["year", "region"]))
        .groupBy("year", "region")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_rows) = 0 AS is_empty"),
            expr("sum(cases) AS total_cases"),
        )
    )
