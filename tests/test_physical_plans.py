"""Test physical plans for single scans, column pruning, predicate pushdown and lazy evaluation."""

import re

import pytest
from pyspark.sql.functions import expr

import epitally as et
from epitally.plans import analysis, get_query_catalogue, inputs, reporting
from epitally.sources.tables import read_table
from tests.support import (
    LARGE_DATA_CONFIG,
    get_data_dir,
    measured_stages,
    get_physical_plan,
    settings,
)

SINGLE_SCAN_QUERIES = [
    "age_sex_crosstab",
    "cases_by_age",
    "column_profile",
    "dominant_age",
    "dominant_sex",
    "facility_scorecards",
    "forecast_monthly_cases",
    "insight_cards",
    "monthly_series",
    "peak_year",
    "province_rollup",
    "region_ranking",
    "reporting_completeness",
    "slice_summary",
    "standardised_rates",
    "summary_by_year",
]


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_reports_are_scanned_once_and_partially_aggregated_before_shuffle(spark, name):
    with settings(spark, LARGE_DATA_CONFIG):
        plan = get_physical_plan(
            get_query_catalogue()[name](spark, get_data_dir("sf0.001"))
        )
    assert plan.count("case_reports.parquet") == 1
    assert "partial_" in plan.split("case_reports.parquet")[0].rsplit("Exchange", 1)[1]
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|note:string", plan
    )


def test_filters_are_pushed_down_to_scan(spark):
    plan = get_physical_plan(
        reporting.slice_summary(spark, get_data_dir("sf0.001"), 2021, ["A", "B"])
    )
    assert "EqualTo(tahun,2021)" in plan and "In(nama_kabupaten_kota, [A,B])" in plan


def test_unused_columns_are_pruned_and_not_cleaned(spark):
    plan = get_physical_plan(reporting.total_cases(spark, get_data_dir("sf0.001")))
    assert "struct<nama_kabupaten_kota:string,jumlah_kasus:bigint,tahun:int>" in plan
    assert "RLIKE" not in plan


def test_composing_report_operators_triggers_no_spark_jobs(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("composing", "")
    try:
        cases_df = inputs.reports(spark, get_data_dir("sf0.001"))
        et.order_age_bands(et.cases_by_age(et.latest_slice(cases_df)))
        et.peak_year(et.yearly_trend(cases_df))
        et.distinct_years(cases_df)
        et.distinct_regions(cases_df)
        et.chart(cases_df, "age")
        et.region_coverage(cases_df, 5)
        et.opening_summary(cases_df)
        et.insight_cards(cases_df, 2022)
        et.report_panels(cases_df, 2022)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("composing") == []


def test_surge_contributions_use_single_scan_and_no_window(spark):
    data_dir = get_data_dir("sf0.001")
    with measured_stages(spark) as stages:
        result_df = analysis.surge_contributions(spark, data_dir)
        result_df.collect()
    assert (
        sum(stage.inputRecords() for stage in stages)
        == inputs.reports(spark, data_dir).count()
    )
    assert "Window" not in get_physical_plan(result_df)


def test_scorecards_shuffle_fewer_rows_than_they_read_on_skewed_unsorted_input(
    spark, tmp_path
):
    raw_df = read_table(spark, get_data_dir("sf0.01"), "case_reports")
    skewed_df = raw_df.withColumn(
        "facility_id", expr("IF(report_id % 3 = 0, 1, facility_id)")
    )
    skewed_df.repartition(16, "report_id").write.parquet(
        f"{tmp_path}/case_reports.parquet"
    )
    with measured_stages(spark) as stages:
        reporting.facility_scorecards(spark, str(tmp_path)).collect()
    assert max(stage.shuffleWriteRecords() for stage in stages) < 0.85 * raw_df.count()
