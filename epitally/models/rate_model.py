"""A Poisson model of the case rate."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from epitally.operators.rates import build_population_strata
from epitally.scaling.limits import collect_with_size_check
from epitally.sources.tables import create_local_df

FACTORS = ("year", "age_band", "sex", "province")

# The fit converges once every level's fitted total is within this relative error and
# floating-point rounding prevents further progress.
_TOLERANCE = 1e-10


def fit_rate_model(
    df: DataFrame, population: DataFrame, register: DataFrame
) -> DataFrame:
    """Estimate rate ratios for year, age band, sex and province, each adjusted for the others.

    Each factor's first label is its reference level, with multiplier 1. The ``base`` row is the
    cases per resident with all four factors at their reference levels. A factor whose reference
    level has no cases gets null multipliers. Only positive counts are used.

    Spark aggregates cases and residents per combination of the four factors. Those few hundred sums
    are sufficient statistics for the maximum likelihood fit, however many reports there are.
    """
    totals_df = (
        build_population_strata(df.filter("cases > 0"), population)
        .join(register.select("region", "province"), "region")
        .groupBy(*(expr(f"CAST({factor} AS STRING) AS {factor}") for factor in FACTORS))
        .agg(expr("sum(total_cases) AS cases"), expr("sum(residents) AS residents"))
    )
    cells = sorted(collect_with_size_check(totals_df, "combinations of model factors"))
    rows = _fit_multipliers(cells) if cells else []
    return create_local_df(
        df.sparkSession, rows, "factor string, label string, multiplier double"
    )


def _fit_multipliers(cells: list[Row]) -> list[tuple[str, str, float | None]]:
    factor_levels = [sorted({cell[factor] for cell in cells}) for factor in FACTORS]
    codes = [
        np.array([levels.index(cell[factor]) for cell in cells])
        for factor, levels in zip(FACTORS, factor_levels)
    ]
    cases, residents = np.array(
        [(cell.cases, cell.residents) for cell in cells], dtype=float
    ).T
    effects = _fit_poisson_effects(cases, residents, codes)
    return [("base", "base", float(np.prod([effect[0] for effect in effects])))] + [
        (factor, level, float(value / effect[0]) if effect[0] else None)
        for factor, levels, effect in zip(FACTORS, factor_levels, effects)
        for level, value in zip(levels, effect)
    ]


def _fit_poisson_effects(
    cases: np.ndarray, residents: np.ndarray, codes: list[np.ndarray]
) -> list[np.ndarray]:
    """Fit multiplicative effects so that each factor level's fitted total matches the observed one.

    Alternates iterative proportional fitting (IPF) with Newton steps. The Newton steps handle nearly
    confounded factors, where IPF alone converges slowly. IPF keeps levels with small totals accurate
    in the presence of a huge, mistyped count.
    """
    observed = [np.bincount(code, cases) for code in codes]
    effects = [np.ones_like(totals) for totals in observed]
    fitted = residents.copy()
    design = np.hstack(
        [np.eye(len(totals))[code] for code, totals in zip(codes, observed)]
    )
    split_indices = np.cumsum([len(totals) for totals in observed])[:-1]
    prev_error = np.inf
    while True:
        for code, totals, effect in zip(codes, observed, effects):
            ratio = totals / np.where(totals > 0, np.bincount(code, fitted), 1)
            effect *= ratio
            fitted *= ratio[code]
        error = np.max(
            np.abs((cases - fitted) @ design) / np.maximum(cases @ design, 1)
        )
        if not error > _TOLERANCE and not error < prev_error / 2:
            return effects
        prev_error = error
        step = _newton_step(cases, fitted, design)
        fitted *= np.exp(design @ step)
        for effect, factor_step in zip(effects, np.split(step, split_indices)):
            effect *= np.exp(factor_step)


def _newton_step(
    cases: np.ndarray, fitted: np.ndarray, design: np.ndarray
) -> np.ndarray:
    """Return a Newton step on the log effects, halved until it does not decrease the likelihood."""
    weights = np.sqrt(fitted)
    scales = np.sqrt(np.maximum(fitted @ design, 1))
    residuals = (cases - fitted) / np.where(weights > 0, weights, 1)
    step = (
        np.linalg.lstsq(weights[:, None] * design / scales, residuals, rcond=1e-12)[0]
        / scales
    )
    step /= max(1, np.abs(step).max())
    while cases @ (design @ step) < fitted @ np.expm1(design @ step):
        step /= 2
    return step
