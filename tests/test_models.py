"""Test models using brute-force references, injected effects and holdout accuracy."""

import math
import random
from collections import Counter
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from epitally import Store
from epitally.models import correction_risk, profiles
from epitally.models.allocation import allocate_unknown_cases
from epitally.models.rate_model import fit_rate_model
from epitally.models.scan import space_time_scan
from epitally.models.trends import forecast_monthly_totals
from epitally.plans import inputs, models
from epitally.schema import AGE_ORDER, SEXES
from tests.support import (
    FEMALE,
    MALE,
    assert_rows_equal,
    run_checks_concurrently,
    make_corrections_df,
    get_data_dir,
    reports,
    rows,
    make_table_df,
)

AGE_SEX_CELLS = list(product(AGE_ORDER, SEXES))
RESIDENTS = [1000, 3000, 1000, 2000, 1000, 2000, 5000, 1000, 1000, 3000]


def test_unknown_case_allocation_matches_row_by_row_reference(spark):
    rng = random.Random(0)
    groups = {
        "MIXED": [
            (
                rng.choice([*AGE_ORDER[1:], "?", None]),
                rng.choice([*SEXES, "L", None]),
                rng.randint(-1, 9),
            )
            for _ in range(25)
        ],
        "ALL UNKNOWN": [(None, None, 6)],
        "ONE CELL": [("0-4", MALE, 3), ("5-14", FEMALE, None)],
    }
    expected = []
    for region, group in groups.items():
        positive_records = [record for record in group if (record[2] or 0) > 0]
        estimate = Counter(AGE_SEX_CELLS)
        for _ in range(20):
            allocated = Counter()
            for band, sex, n in positive_records:
                bands = [band] if band in AGE_ORDER else AGE_ORDER
                candidate_cells = list(product(bands, [sex] if sex in SEXES else SEXES))
                for cell in candidate_cells:
                    allocated[cell] += (
                        n * estimate[cell] / sum(estimate[c] for c in candidate_cells)
                    )
            estimate = allocated
        for cell in AGE_SEX_CELLS:
            known_cases = sum(
                n for *labels, n in positive_records if tuple(labels) == cell
            )
            expected.append((region, *cell, known_cases, float(estimate[cell])))
    records = [
        {"region": region, "age_band": band, "sex": sex, "cases": n}
        for region, group in (groups | {"NO CASES": [("0-4", MALE, 0)]}).items()
        for band, sex, n in group
    ]
    assert_rows_equal(
        allocate_unknown_cases(reports(spark, records), ["region"]), expected
    )


@pytest.mark.parametrize("largest", [29, 10**6, 10**12])
def test_rate_model_reproduces_marginal_totals(spark, largest):
    rng = random.Random(0)
    provinces = {"A": "P", "B": "P", "C": "Q"}
    keys = list(product([*provinces, "UNOFFICIAL"], (2021, 2022), AGE_ORDER, SEXES))
    residents = {key: rng.choice([0, None, 800, 5000, 90_000]) for key in keys}
    cases = {key: rng.randrange(-2, 30) for key in keys}
    cases[next(key for key in keys[20:] if residents[key])] = largest
    records = [
        dict(zip(("region", "year", "age_band", "sex"), k), cases=cases[k])
        for k in keys
    ]
    fitted_df = fit_rate_model(
        reports(spark, records),
        make_table_df(
            spark, "region_population", [(*key, n) for key, n in residents.items()]
        ),
        make_table_df(
            spark, "region_register", [(*pair, "city") for pair in provinces.items()]
        ),
    )
    multipliers = {(factor, label): value for factor, label, value in rows(fitted_df)}

    # The maximum likelihood equations require observed and fitted totals to be equal.
    observed, predicted = Counter(), Counter()
    for key in keys:
        region, year, band, sex = key
        if residents[key] and region in provinces:
            labels = ("base", str(year), band, sex, provinces[region])
            terms = list(zip(("base", "year", "age_band", "sex", "province"), labels))
            for term in terms:
                observed[term] += max(cases[key], 0)
                predicted[term] += residents[key] * math.prod(
                    multipliers[t] for t in terms
                )
    assert dict(predicted) == pytest.approx(dict(observed), rel=1e-9)
    assert multipliers.keys() == observed.keys()
    reference_levels = {
        label for (_, label), value in multipliers.items() if value == 1
    }
    assert reference_levels == {"2021", "0-4", MALE, "P"}


@pytest.mark.parametrize("few", [10, 100])
def test_nearly_confounded_factors_are_fitted_exactly(spark, few):
    many = 10**6
    strata = [
        ("A", 2021, many, 1),
        ("A", 2022, few, 2),
        ("B", 2021, few, 3),
        ("B", 2022, many, 6),
    ]
    records = [
        {"region": r, "year": y, "cases": n * rate_tenths // 10}
        for r, y, n, rate_tenths in strata
    ]
    fitted_df = fit_rate_model(
        reports(spark, records),
        make_table_df(
            spark,
            "region_population",
            [(r, y, "25-49", MALE, n) for r, y, n, _ in strata],
        ),
        make_table_df(
            spark, "region_register", [("A", "P", "city"), ("B", "Q", "city")]
        ),
    )
    multipliers = {label: value for _, label, value in rows(fitted_df)}
    actual = [multipliers[label] for label in ("base", "2022", "Q")]
    assert actual == pytest.approx([0.1, 2, 3], rel=1e-9)


def test_rate_model_base_equals_crude_rate_for_single_stratum(spark):
    population_df = make_table_df(
        spark, "region_population", [("A", 2022, "25-49", MALE, 200)]
    )
    register_df = make_table_df(spark, "region_register", [("A", "P", "city")])
    fitted_df = fit_rate_model(
        reports(spark, [{"cases": 5}]), population_df, register_df
    )
    assert fitted_df.where("factor = 'base'").first().multiplier == pytest.approx(0.025)


@pytest.mark.parametrize("later_cases", [0, 7])
def test_rate_model_returns_all_rows_without_a_unique_or_finite_fit(spark, later_cases):
    strata = [("A", 2021, "25-49", MALE, 200), ("B", 2022, "25-49", MALE, 100)]
    register_df = make_table_df(
        spark, "region_register", [("A", "P", "city"), ("B", "Q", "city")]
    )
    cases_df = reports(
        spark, [{"year": 2021, "cases": 5}, {"region": "B", "cases": later_cases}]
    )
    fitted_df = fit_rate_model(
        cases_df, make_table_df(spark, "region_population", strata), register_df
    )
    assert {row[1] for row in rows(fitted_df)} == {
        "base",
        "2021",
        "2022",
        "25-49",
        MALE,
        "P",
        "Q",
    }


@pytest.mark.parametrize("mistyped", [0, 10**6])
def test_forecasts_beat_seasonal_naive_baseline_without_lookahead(spark, mistyped):
    monthly_df = inputs.load_monthly_totals(
        spark, get_data_dir("sf0.01"), inputs.STUDY_PERIOD
    )
    monthly_df = monthly_df.withColumn(
        "total", expr(f"total + IF(month_no = 14, {mistyped}, 0)")
    )
    totals = {(region, month): total for region, _, month, total in rows(monthly_df)}
    forecasts = rows(forecast_monthly_totals(monthly_df, 2023))
    assert len(forecasts) == len(totals) / 5 and all(row[3] >= 0 for row in forecasts)
    forecast_error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    naive_error = sum(
        abs(actual - totals[r, month.replace(2022)])
        for r, month, actual, _ in forecasts
    )
    assert forecast_error < 0.85 * naive_error

    perturbed_df = monthly_df.withColumn(
        "total", expr("IF(month_start < '2023-06-01', total, -month_no)")
    )
    for before, after in zip(
        forecasts, rows(forecast_monthly_totals(perturbed_df, 2023))
    ):
        assert after[3] == before[3] if before[1] <= date(2023, 6, 1) else after[3] >= 0


def test_facility_clusters_are_compact_stored_and_deterministic(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    result = rows(models.cluster_facility_profiles(spark, data_dir, str(tmp_path)))
    profiles_df = profiles.facility_profiles(
        inputs.reports(spark, data_dir).repartition(5)
    )
    rerun = rows(profiles.cluster_profiles(profiles_df.repartition(3)))
    assert [
        (facility_id, total, cluster) for facility_id, total, _, cluster in rerun
    ] == result

    points = np.array([row[2] for row in rerun])
    labels = np.array([row[3] for row in rerun])
    centroids = np.array([points[labels == k].mean(axis=0) for k in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert points.sum(axis=1) == pytest.approx(1)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances.min(axis=1).sum() < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    stored_df = Store(spark, str(tmp_path)).read("mean_profiles").drop("n_facilities")
    assert_rows_equal(
        stored_df,
        [
            (k, *AGE_SEX_CELLS[i], float(mean))
            for (k, i), mean in np.ndenumerate(centroids)
        ],
    )


@pytest.mark.parametrize("n_kinds", [1, 2, 4])
def test_rare_profiles_form_separate_clusters(spark, n_kinds):
    bands = [AGE_ORDER[0]] * 200 + list(AGE_ORDER[1:n_kinds])
    records = [
        {"facility_id": i, "age_band": band, "cases": 20}
        for i, band in enumerate(bands)
    ]
    excluded_records = [
        {"facility_id": 0, "sex": "L"},
        {"facility_id": 1, "cases": -9},
        {"facility_id": -1, "cases": 19},
    ]
    clustered_df = profiles.cluster_profiles(
        profiles.facility_profiles(reports(spark, records + excluded_records))
    )
    cluster_sizes = Counter(rows(clustered_df.select("cluster_no", "total_cases")))
    assert sorted(cluster_sizes.values()) == [1] * (n_kinds - 1) + [200]


def test_correction_risk_meets_minimum_holdout_auc(spark):
    scored_pdf = pd.DataFrame(
        rows(models.predict_corrections(spark, get_data_dir("sf0.01")))
    )
    ids, risk, corrected = (scored_pdf[column] for column in range(3))
    n = corrected.sum()
    auc = (risk.rank()[corrected].sum() - n * (n + 1) / 2) / (n * (~corrected).sum())
    assert ids.is_unique and risk.between(0, 1).all() and auc >= 0.72


def test_training_ignores_duplicates_and_corrections_after_cutoff(spark):
    cases_df = reports(
        spark, [{"facility_id": i % 5, "cases": i % 9 or None} for i in range(200)]
    )
    before_cutoff = [{"report_id": i} for i in range(1, 200, 10)]
    after_cutoff = [
        {"report_id": i, "corrected_at": datetime(2023, 1, 1)} for i in range(2, 200, 5)
    ]

    def train_and_score(train_df, corrections):
        model = correction_risk.train(
            train_df, make_corrections_df(spark, corrections), date(2023, 1, 1)
        )
        test_df = reports(
            spark, [{"facility_id": facility_id} for facility_id in (0, 1, 99, None)]
        )
        return [
            risk for _, risk in rows(model.score(test_df).select("report_id", "risk"))
        ]

    high_risk, low_risk, unseen_id_risk, null_id_risk = risks = train_and_score(
        cases_df, before_cutoff
    )
    assert high_risk > unseen_id_risk == null_id_risk > low_risk
    assert (
        train_and_score(
            cases_df.union(cases_df.limit(50)).repartition(3),
            before_cutoff * 2 + after_cutoff,
        )
        == risks
    )


def run_scan(spark, cases, **options):
    """Scan a chain of ten regions; ``cases`` holds report counts by region and month from 2022."""
    regions = [f"R{i}" for i in range(10)]
    records = [
        {
            "region": regions[region_idx],
            "year": 2022 + month // 12,
            "report_month": month % 12 + 1,
        }
        for (region_idx, month), n in np.ndenumerate(cases)
        for _ in range(n)
    ]
    invalid_records = [
        {"region": "R0", "cases": -9},
        {"region": "R0", "report_month": 13},
    ]
    years = range(2022, 2022 + cases.shape[1] // 12)
    strata = [
        (region, year, "0-4", MALE, n)
        for region, n in zip(regions, RESIDENTS)
        for year in years
    ]
    population_df = make_table_df(spark, "region_population", strata)
    borders_df = make_table_df(spark, "region_borders", list(zip(regions, regions[1:])))
    clusters_df = space_time_scan(
        reports(spark, records + invalid_records), population_df, borders_df, **options
    )
    return clusters_df.orderBy("cluster_rank").collect()


def simulate_null_cases(seed, months=12):
    return np.random.default_rng(seed).poisson(
        np.outer(RESIDENTS, np.linspace(1, 3, months)) / 200
    )


def test_scan_finds_injected_cluster_with_maximum_likelihood_ratio(spark):
    cases = simulate_null_cases(0)
    cases[3:6, 4:7] *= 3
    primary, *secondary = clusters = run_scan(spark, cases, replicates=99)
    assert (primary.regions, primary.observed) == ("R3|R4|R5", cases[3:6, 4:7].sum())
    assert (primary.first_month, primary.last_month) == (
        date(2022, 5, 1),
        date(2022, 7, 1),
    )
    assert primary.p_value == 0.01 and primary.is_significant
    assert not any(row.is_significant for row in secondary)
    regions = [region for row in clusters for region in row.regions.split("|")]
    assert len(regions) == len(set(regions))

    expected_cases = np.outer(RESIDENTS, cases.sum(axis=0)) / sum(RESIDENTS)
    scores = []
    for centre, radius, start, length in product(
        range(10), range(10), range(12), range(1, 13)
    ):
        window = np.s_[
            max(centre - radius, 0) : centre + radius + 1, start : start + length
        ]
        total = cases[:, start : start + length].sum()
        if (o := cases[window].sum()) > (e := expected_cases[window].sum()) + 1e-6:
            scores.append(
                o * math.log(o / e) + (total - o) * math.log((total - o) / (total - e))
            )
    assert primary.log_likelihood_ratio == pytest.approx(max(scores))


def test_scan_ignores_random_noise_and_global_trend(spark):
    p_values = [
        run_scan(spark, simulate_null_cases(seed), replicates=99)[0].p_value
        for seed in (1, 2, 3, 3)
    ]
    assert min(p_values) > 0.05 and p_values[2] == p_values[3]


def test_scan_finds_full_extent_of_large_cluster(spark):
    cases = simulate_null_cases(4, months=48)
    cases[1:8, 3:43] *= 3
    primary = run_scan(spark, cases, replicates=19)[0]
    assert (primary.centre, primary.radius, primary.observed) == (
        "R4",
        3,
        cases[1:8, 3:43].sum(),
    )
    assert (primary.first_month, primary.last_month) == (
        date(2022, 4, 1),
        date(2025, 7, 1),
    )


def test_scan_has_low_false_positive_rate_on_real_counts_randomised_by_population(
    spark,
):
    data_dir = get_data_dir("sf0.01")
    real_cases = inputs.reports(spark, data_dir).select("year", "report_month", "cases")
    real_cases, borders_df = real_cases.where(
        "year = 2022"
    ).toArrow(), inputs.load_borders(spark, data_dir)
    population_df = inputs.load_population(spark, data_dir).where(
        "estimate_year = 2022 AND residents > 0"
    )
    region_names, residents = zip(
        *rows(population_df.groupBy("region").sum("residents"))
    )

    def has_significant_cluster(seed):
        regions = random.Random(seed).choices(
            region_names, residents, k=len(real_cases)
        )
        randomised_df = spark.createDataFrame(
            real_cases.append_column("region", [regions])
        )
        clusters_df = space_time_scan(
            randomised_df, population_df, borders_df, replicates=59, seed=seed
        )
        return any(row.is_significant for row in clusters_df.collect())

    assert (
        sum(
            future.result()
            for future in run_checks_concurrently(
                has_significant_cluster, range(20)
            ).values()
        )
        <= 3
    )
