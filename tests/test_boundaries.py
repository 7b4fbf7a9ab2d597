"""Test boundary values that lie exactly on a threshold against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from epitally.functions.months import Period
from epitally.models.trends import facility_trends, nowcast
from epitally.operators import attendance, quality, rankings, series, versions
from tests.support import (
    assert_rows_equal,
    make_corrections_df,
    make_register_df,
    reports,
    rows,
    make_table_df,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def month(offset, **overrides):
    """Build a report record for the month at the given zero-based offset from January 2019."""
    return {"year": 2019 + offset // 12, "report_month": offset % 12 + 1, **overrides}


def make_monthly_totals_df(spark, period, **totals):
    records = [
        month(i, region=region, cases=n)
        for region in totals
        for i, n in enumerate(totals[region])
    ]
    return series.compute_monthly_totals(
        reports(spark, records), make_register_df(spark, *totals), period
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(2023, 2019)


def test_total_equal_to_outbreak_threshold_is_not_flagged(spark):
    # The mean is 10 and the standard deviation is 2.
    baseline = [13, 7, 13, 7, 12, 8] + [10] * 6
    totals = {
        "ON": [*baseline, 16],
        "ABOVE": [*baseline, 17],
        "FEW": [0] * 12 + [4],
        "EARLY": [0, 0, 99],
    }
    outbreaks_df = series.detect_outbreaks(
        make_monthly_totals_df(spark, Period(2019, 2020), **totals)
    )
    assert_rows_equal(outbreaks_df, [("ABOVE", date(2020, 1, 1), 17, 10.0, 16.0)])


@pytest.mark.parametrize("unit", [1, 10**12 + 1])
def test_level_shift_ties_resolve_to_earliest_month(spark, unit):
    totals = {
        "BUMP": [unit] * 7 + [3 * unit] * 10 + [unit] * 7,
        "FLAT": [unit] * 24,
        "NONE": [],
    }
    shifts_df = series.detect_level_shifts(
        make_monthly_totals_df(spark, Period(2019, 2020), **totals)
    )
    assert_rows_equal(
        shifts_df, [("BUMP", date(2019, 8, 1), float(unit), 37 * unit / 17)]
    )


def test_core_facilities_end_at_exactly_80_percent_cumulative_share(spark, either_size):
    totals = {4: 5, 3: 3, 2: 1, 1: 1, 5: 0, None: 50}
    reports_df = reports(
        spark,
        [{"facility_id": facility_id, "cases": n} for facility_id, n in totals.items()],
    )
    assert rows(rankings.burden_concentration(reports_df).drop("year")) == [
        (1, 1, 3, 90.0, False),
        (2, 1, 4, 100.0, False),
        (3, 3, 2, 80.0, True),
        (4, 5, 1, 50.0, True),
    ]


def test_outliers_must_exceed_ten_mads_with_at_least_ten_reports(spark):
    # The median is 4.5 and the median absolute deviation (MAD) is 2.5, so the threshold is 25 from the median.
    counts = {
        1: [-21, -20, 2, 3, 4, 4, 5, 6, 7, 7, 29, 30],
        2: [1] * 8 + [11, 12],
        3: [1] * 8 + [99],
    }
    reports_df = reports(
        spark, [{"facility_id": f, "cases": n} for f in counts for n in counts[f]]
    )
    outliers_df = quality.count_outliers(
        reports_df.union(reports_df.filter("cases > 10"))
    )
    assert rows(outliers_df.drop("report_id")) == [
        (1, -21, 4.5, 2.5),
        (1, 30, 4.5, 2.5),
        (2, 12, 1, 0),
    ]


def test_finds_reporting_gaps_in_long_period(spark):
    reports_df = reports(spark, [month(offset) for offset in (2, 5, 62, 63, 67, 131)])
    assert rows(attendance.find_reporting_gaps(reports_df, Period(2019, 2029))) == [
        (1, date(2019, 7, 1), date(2024, 2, 1), 56),
        (1, date(2024, 5, 1), date(2024, 7, 1), 3),
        (1, date(2024, 9, 1), date(2029, 11, 1), 63),
    ]


def test_report_is_on_time_through_tenth_of_next_month(spark):
    month_start = date(2019, 12, 1)
    month_end = date(2019, 12, 31)
    deadline = datetime(2020, 1, 11)
    active_ranges = [(month_start, month_end)] * 3 + [
        (month_start.replace(day=2), month_end),
        (month_start, month_end.replace(day=30)),
    ]
    facility_records = [
        (i, None, None, None, None, *date_range)
        for i, date_range in enumerate(active_ranges)
    ]
    submission_times = {0: deadline - ONE_MICROSECOND, 1: deadline, 3: deadline}
    reports_df = reports(
        spark,
        [month(11, facility_id=f, submitted_at=t) for f, t in submission_times.items()],
    )
    facilities_df = make_table_df(spark, "facilities", facility_records)
    completeness_df = attendance.reporting_completeness(
        reports_df, facilities_df, Period(2019, 2020)
    )
    assert rows(completeness_df) == [(None, month_start, 3, 2, 1, 2 / 3 * 100)]


def test_region_names_match_within_edit_distance_two(spark):
    expected = {
        " kab.\N{NO-BREAK SPACE}\tvéra": ("matched", "KABUPATEN VÉRA", 0),
        "KABUPATEN V\N{STETHOSCOPE}R": ("matched", "KABUPATEN VÉRA", 2),
        "KABUPATEN V": ("unmatched", None, None),
        "KOTA ARO": ("ambiguous", None, 1),
        "KOTA ARA": ("matched", "KOTA ARA", 0),
    }
    register_df = make_register_df(spark, "KABUPATEN VÉRA", "KOTA ARA", "KOTA ARI")
    matches_df = quality.match_region_names(
        reports(spark, [{"region": r} for r in expected]), register_df
    )
    assert {row[0]: row[1:4] for row in rows(matches_df)} == expected


def test_point_in_time_cutoff_is_exclusive(spark):
    april = datetime(2022, 4, 1)
    july = datetime(2022, 7, 1)
    reports_df = reports(
        spark,
        [
            {"submitted_at": april - ONE_MICROSECOND},
            {"submitted_at": april, "cases": 10},
        ],
    )
    corrections_df = make_corrections_df(
        spark, [{"report_id": 1, "corrected_at": july, "is_delete": True}]
    )
    totals_df = versions.compute_point_in_time_totals(
        reports_df, corrections_df, date(2022, 1, 1), date(2022, 10, 1)
    )
    assert [(cutoff.month, total) for cutoff, _, _, total in rows(totals_df)] == [
        (4, 1),
        (7, 11),
        (10, 10),
    ]
    with pytest.raises(ValueError, match="first day of a quarter"):
        versions.compute_point_in_time_totals(
            reports_df, corrections_df, date(2022, 2, 1), date(2022, 10, 1)
        )


def test_trend_lines_for_flat_and_symmetric_series(spark):
    totals = {
        1: [7] * 6,
        2: [1, 3, 7, 7, 3, 1],
        3: [0, 3, 6, 9, 12, 15],
        4: [1, 2, 3, 4, 5, None],
    }
    records = [
        month(i, facility_id=f, cases=n)
        for f in totals
        for i, n in enumerate(totals[f])
    ]
    trend_rows = rows(facility_trends(reports(spark, records), Period(2019, 2019)))
    assert_rows_equal(
        trend_rows,
        [(1, 6, 0.0, 7.0, None), (2, 6, 0.0, 11 / 3, 0.0), (3, 6, 3.0, 0.0, 1.0)],
    )
    assert trend_rows[1][2] == trend_rows[1][4] == trend_rows[2][3] == 0


def test_nowcast_ignores_reporting_delays_over_one_year(spark):
    cases_by_submission_time = {
        datetime(2019, 3, 31): 1,
        datetime(2020, 1, 31): 3,
        datetime(2020, 2, 1): 50,
    }
    historical_records = [
        month(0, submitted_at=ts, cases=n) for ts, n in cases_by_submission_time.items()
    ]
    year_end = datetime(2021, 1, 1)
    recent_records = [
        month(offset, submitted_at=year_end - ONE_MICROSECOND, cases=2)
        for offset in (21, 22, 23)
    ]
    late_records = [month(21, submitted_at=year_end)]
    nowcast_df = nowcast(
        reports(spark, historical_records + recent_records + late_records),
        Period(2019, 2020),
    )
    assert rows(nowcast_df) == [("A", 10, 2, 0.25, 8.0), ("A", 11, 2, 0.0, None)]
