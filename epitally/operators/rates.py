"""Case rates relative to population.

Reports are aggregated before the join with the population table, so joins and windows here process
only as many rows as that table has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from epitally.functions.measures import per_100k
from epitally.operators.aggregates import total_cases
from epitally.schema import DIMENSIONS


def sum_residents_by_region(population: DataFrame) -> DataFrame:
    """Sum ``residents`` per ``region`` and ``year``; null where there is no estimate."""
    grouped = population.groupBy("region", col("estimate_year").alias("year"))
    return grouped.agg(F.sum("residents").alias("residents"))


def with_total_cases(
    base_df: DataFrame, cases_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join ``total_cases`` per ``keys`` onto ``base_df``, defaulting to 0."""
    return base_df.join(total_cases(cases_df, keys), keys, "left").fillna(
        {"total_cases": 0}
    )


def compute_case_rates(df: DataFrame, population: DataFrame) -> DataFrame:
    """Cases per 100,000 residents for each region and year that has a population estimate."""
    totals = with_total_cases(
        sum_residents_by_region(population), df, ["region", "year"]
    )
    return totals.withColumn("rate_per_100k", per_100k("total_cases", "residents"))


def build_population_strata(df: DataFrame, population: DataFrame) -> DataFrame:
    """Return ``residents`` and ``total_cases`` per populated year, region, age band and sex."""
    strata = population.filter("residents > 0").withColumnRenamed(
        "estimate_year", "year"
    )
    return with_total_cases(strata, df, list(DIMENSIONS))


def standardised_rates(df: DataFrame, population: DataFrame) -> DataFrame:
    """Compute age- and sex-standardised rates per region and year.

    ``adjusted_rate`` uses direct standardisation: the region's stratum rates, weighted by the
    population of all regions and years. ``expected`` and ``ratio`` use indirect standardisation:
    the cases expected at the year's pooled rates, and ``observed`` divided by ``expected``.
    """
    stratum_window = Window.partitionBy("age_band", "sex")
    stratum_year_window = Window.partitionBy("age_band", "sex", "year")
    pooled_rate = F.sum("total_cases").over(stratum_year_window) / F.sum(
        "residents"
    ).over(stratum_year_window)
    return (
        build_population_strata(df, population)
        .withColumn("weight", F.sum("residents").over(stratum_window))
        .withColumns(
            {"rate": per_100k("total_cases", "residents"), "pooled_rate": pooled_rate}
        )
        .groupBy("region", "year")
        .agg(
            expr("sum(total_cases) AS observed"),
            expr("sum(rate * weight) / sum(weight) AS adjusted_rate"),
            expr("sum(residents * pooled_rate) AS expected"),
        )
        .withColumn("ratio", try_divide("observed", "expected"))
    )
