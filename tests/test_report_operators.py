"""Test report operators against hand-computed results for ties, year gaps, zeros and nulls."""

import pytest

import epitally as et
from epitally.functions.text import format_one_decimal
from epitally.sources.tables import create_local_df
from tests.support import assert_rows_equal, collect_tuples, rows, settings

# Synthetic test data, including the malformed labels.
EDGE_CASES = [
    (1, "A", "0-4", "M", 4, 2019),
    (2, "B", "25-49", "F", 6, 2019),
    (3, "A", "25-49", "M", 0, 2020),
    (4, "B", "20-24", "M", 20, 2020),
    (5, "A", "14-May", "M", 7, 2022),
    (6, "A", "5-14", "F", 3, 2022),
    (7, "B", " 15-19 ", "F", 10, 2022),
    (8, "B", ">=50", "M", 5, 2022),
    (9, "C", "â‰¥50", "M", 4, 2022),
    (10, "C", " UNKNOWN ", "F", 2, 2022),
    (11, "D", None, "F", 1, 2022),
    (12, "D", "0-4", "M", None, 2022),
    (13, None, "25-49", "M", 100, 2022),
    (14, "B", "25-49", "M", 32, 2023),
    (15, "E", "20-24", "F", 0, 2023),
    (16, "G", "20-24", "F", None, 2023),
    (17, "D", "0-4", "M", None, 2020),
    (18, "E", "0-4", "M", 50, None),
]
SCHEMA = "id int, region string, age_band string, sex string, cases bigint, year int"


@pytest.fixture(scope="module")
def cases(spark):
    return et.prepare(create_local_df(spark, EDGE_CASES, SCHEMA))


def test_distinct_years_and_regions_are_sorted(cases):
    years = [2023, 2022, 2020, 2019, None]
    assert collect_tuples(et.distinct_years(cases)) == list(zip(years, range(1, 6)))
    assert collect_tuples(et.distinct_regions(cases)) == list(zip([None, *"ABCDEG"]))
    assert collect_tuples(et.numbered_regions(cases)) == list(
        zip([None, *"ABCDEG"], range(1, 8))
    )


def test_latest_slice_selects_latest_year(cases):
    assert rows(et.latest_slice(cases).select("id")) == [(14,), (15,), (16,)]


def test_latest_slice_is_empty_when_latest_year_has_only_null_regions(spark, cases):
    extended_df = cases.union(
        create_local_df(spark, [(19, None, "0-4", "M", 1, 2024)], SCHEMA)
    )
    assert (
        rows(et.latest_slice(extended_df))
        == rows(et.opening_summary(extended_df))
        == []
    )


def test_default_region_filter_excludes_null_regions(cases):
    slice_df = et.filter_slice(cases, 2022)
    metrics = [
        rows(metric_fn(slice_df))
        for metric_fn in (et.row_count, et.total_cases, et.region_count)
    ]
    assert metrics == [[(8, False)], [(32,)], [(4,)]]


def test_filter_regions_rejects_bare_string(cases):
    with pytest.raises(TypeError):
        et.filter_regions(cases, "AB")


@pytest.mark.parametrize("year, regions", [(2019, ["C"]), (2022, []), (2022, [None])])
def test_empty_slice_returns_zero_metrics_and_empty_reports(cases, year, regions):
    slice_df = et.filter_slice(cases, year, regions)
    metrics = [
        rows(metric_fn(slice_df))
        for metric_fn in (et.row_count, et.total_cases, et.region_count)
    ]
    assert metrics == [[(0, True)], [(0,)], [(0,)]]
    assert (
        rows(et.dominant_age(slice_df)) == rows(et.region_coverage(slice_df, 6)) == []
    )
    for report_fn in (et.slice_summary, et.insight_cards, et.report_panels):
        assert rows(report_fn(cases, year, regions)) == []


def test_age_bands_sort_by_age_then_other_labels_then_null(cases):
    age_totals_df = et.cases_by_age(et.filter_slice(cases, 2022))
    labels = [band for band, _ in collect_tuples(age_totals_df)]
    assert labels == [None, "0-4", "15-19", "5-14", "UNKNOWN", "≥50"]
    assert collect_tuples(et.order_age_bands(age_totals_df).orderBy("position")) == [
        ("0-4", None, 1),
        ("5-14", 10, 2),
        ("15-19", 10, 3),
        ("≥50", 9, 4),
        ("UNKNOWN", 2, 5),
        (None, 1, 6),
    ]


@pytest.mark.parametrize(
    "year, regions, age, sex",
    [
        pytest.param(2022, None, [("5-14", 10, 31.25)], [("F", 16, 50.0)], id="ties"),
        pytest.param(
            2022, ["D"], [(None, 1, 100.0)], [("F", 1, 100.0)], id="null label wins"
        ),
        pytest.param(
            2023, ["E"], [("20-24", 0, 0.0)], [("F", 0, 0.0)], id="total of zero"
        ),
        pytest.param(2023, ["G"], [], [], id="only null counts"),
    ],
)
def test_dominant_groups(cases, year, regions, age, sex):
    slice_df = et.filter_slice(cases, year, regions)
    assert (rows(et.dominant_age(slice_df)), rows(et.dominant_sex(slice_df))) == (
        age,
        sex,
    )


def test_breakdowns_sum_to_total_and_shares_sum_to_100(cases):
    slice_df = et.filter_slice(cases, 2022)
    assert sum(total for _, total in rows(et.cases_by_sex(slice_df))) == 32
    shares = {
        band: pct for band, _, pct in rows(et.share_of_total(slice_df, "age_band"))
    }
    assert shares.pop("0-4") is None
    assert sum(shares.values()) == pytest.approx(100)


def test_yearly_trend_preserves_null_year_and_gaps(cases):
    expected = [(None, 50), (2019, 10), (2020, 20), (2022, 32), (2023, 32)]
    assert collect_tuples(et.yearly_trend(cases)) == expected


@pytest.mark.parametrize(
    "regions, peak",
    [
        pytest.param(None, [(2022, 32, 2020, 20, 60.0)], id="tie, across a gap"),
        pytest.param(["A"], [(2022, 10, 2020, 0, None)], id="after zero"),
        pytest.param(["C"], [(2022, 6, None, None, None)], id="first year"),
        pytest.param(["D"], [(2022, 1, 2020, None, None)], id="after null"),
        pytest.param(["G"], [], id="only null counts"),
    ],
)
def test_peak_year(cases, regions, peak):
    assert rows(et.peak_year(et.yearly_trend(cases, regions))) == peak


def test_region_captions(cases):
    assert rows(et.region_coverage(cases, 6)) == [(6, "All regions")]
    assert rows(et.region_coverage(cases, 6, ["year"])) == [
        (None, 1, "E"),
        (2019, 2, "A, B"),
        (2020, 3, "A, B, D"),
        (2022, 4, "A, B, C and 1 others"),
        (2023, 3, "B, E, G"),
    ]


def test_insight_cards(cases):
    assert rows(
        et.insight_cards(cases.withColumn("cases", cases.cases * 100), 2022)
    ) == [
        ("dominant_age", "5-14", 1000, 31.25, "1,000 cases (31.2% of total)"),
        ("dominant_sex", "F", 1600, 50.0, "1,600 cases (50.0% of total)"),
        ("peak_year", "2022", 3200, 60.0, "3,200 cases — 60.0% up from 2,000"),
    ]
    peak_card = rows(et.insight_cards(cases, 2022, ["C"]))[-1]
    assert peak_card == ("peak_year", "2022", 6, None, "6 cases — no previous data")
    null_count_cards = rows(et.insight_cards(cases, 2023, ["G"]))
    assert [card[1:] for card in null_count_cards] == [
        (None, None, None, "no data")
    ] * 3


def test_format_one_decimal_rounds_exact_value_half_to_even(spark):
    values = [i / 100 for i in range(-300, 300)] + [6.25, 31.25, 12345.65, 1e15]
    formatted_df = create_local_df(spark, [(v,) for v in values], "v double").select(
        format_one_decimal("v")
    )
    assert collect_tuples(formatted_df) == [(f"{v:.1f}",) for v in values]


def test_report_panels(cases):
    assert rows(et.report_panels(cases, 2022, ["A", "D", "E"])) == [
        ("age", 1, "0-4", None, None, False),
        ("age", 2, "5-14", 10, 10 / 11 * 100, True),
        ("age", 3, None, 1, 1 / 11 * 100, False),
        ("regions", 1, None, 2, None, False),
        ("sex", 1, "F", 4, 4 / 11 * 100, False),
        ("sex", 2, "M", 7, 7 / 11 * 100, True),
        ("total", 1, None, 11, None, False),
        ("trend", 1, None, 50, None, False),
        ("trend", 2, "2019", 4, None, False),
        ("trend", 3, "2020", 0, None, False),
        ("trend", 4, "2022", 11, None, True),
        ("trend", 5, "2023", 0, None, False),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_trend_years_sort_numerically(spark, cases, ansi):
    extended_df = cases.union(
        create_local_df(spark, [(19, "C", "0-4", "M", 1, 999)], SCHEMA)
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        trend_df = et.report_panels(extended_df, 2022, ["C"]).filter("panel = 'trend'")
        assert rows(trend_df.select("position", "label")) == [(1, "999"), (2, "2022")]


def test_opening_summary(cases):
    expected = (2023, 32, 3, "25-49", 100.0, "M", 100.0, 2022, 32, 60.0)
    assert rows(et.opening_summary(cases)) == [expected]


def test_summary_by_year_matches_slice_summaries(cases):
    summaries = rows(et.summary_by_year(cases.repartition(5)))
    assert [row[-1] for row in summaries] == [False, False, True, False]
    assert_rows_equal(
        [row[:9] for row in summaries],
        [rows(et.slice_summary(cases, row[0]))[0] for row in summaries],
    )


@pytest.mark.parametrize(
    "column, label", [("region", "B"), ("sex", "F"), ("age_band", "25-49")]
)
def test_grouped_summary_matches_summary_of_filtered_input(cases, column, label):
    group_summary_df = (
        et.summary_by_year(cases, by=[column])
        .filter(f"{column} = '{label}'")
        .drop(column)
    )
    assert rows(group_summary_df) == rows(
        et.summary_by_year(cases.filter(f"{column} = '{label}'"))
    )
