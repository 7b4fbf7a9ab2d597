"""Year and region filters.

``regions=None`` selects all regions and an empty list selects none. Region filters always exclude
rows with a null region.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.scaling.joins import skew_aware_join

Regions = Sequence[str] | None


def filter_year(df: DataFrame, year: int | Column) -> DataFrame:
    """Return the rows for ``year``."""
    return df.filter(col("year") == year)


def filter_regions(df: DataFrame, regions: Regions = None) -> DataFrame:
    """Return the rows whose region exactly matches one of ``regions``."""
    if regions is None:
        return df.filter("region IS NOT NULL")
    if isinstance(regions, str):
        raise TypeError("regions must be a list of names, not one name")
    return df.filter(col("region").isin(list(regions)))


def filter_slice(
    df: DataFrame, year: int | Column, regions: Regions = None
) -> DataFrame:
    """Return the rows for ``year`` in the selected regions."""
    return filter_regions(filter_year(df, year), regions)


def get_latest_year(df: DataFrame) -> Column:
    """Return the maximum year in ``df`` as a scalar subquery."""
    return df.agg(F.max("year")).scalar()


def latest_slice(df: DataFrame) -> DataFrame:
    """Return the default slice: the latest year and all regions."""
    return filter_slice(df, get_latest_year(df))


def filter_selectable_rows(df: DataFrame, regions: Regions = None) -> DataFrame:
    """Return the rows in ``regions`` that have a non-null year."""
    return filter_regions(df, regions).filter("year IS NOT NULL")


def filter_official_regions(df: DataFrame, register: DataFrame) -> DataFrame:
    """Return the rows whose region exactly matches a name in the register."""
    return skew_aware_join(
        df, register.select("region"), ["region"], "left_semi"
    ).select(df["*"])
