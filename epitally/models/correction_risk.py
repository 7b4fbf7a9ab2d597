"""Logistic regression of a report's correction risk on its data quality flags and facility."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, expr, lit

from epitally.functions.columns import sql_string_literals
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.scratch import checkpoint
from epitally.schema import AGE_ORDER, SEXES
from epitally.sources.store import Store
from epitally.sources.tables import create_local_df

# Evaluated first, so that most rows short-circuit the slower string checks.
_NONSTANDARD_AGE = f"age_band NOT IN ({sql_string_literals(AGE_ORDER)})"
_NONSTANDARD_SEX = f"sex NOT IN ({sql_string_literals(SEXES)})"

# SQL predicates for data quality issues in a cleaned report. "TIDAK DIKETAHUI" means unknown.
QUALITY_FLAGS = {
    "no_count": "cases IS NULL OR cases < 0",
    "huge_count": "cases > 30",
    "no_region": "region IS NULL OR trim(region) = ''",
    "no_age": f"age_band IS NULL OR {_NONSTANDARD_AGE} AND age_band NOT RLIKE '[0-9]'",
    "no_sex": f"sex IS NULL OR {_NONSTANDARD_SEX} AND upper(trim(sex)) IN ('', 'TIDAK DIKETAHUI')",
    "no_date": "year IS NULL OR report_month IS NULL OR report_month NOT BETWEEN 1 AND 12",
}
_FEATURE_COLUMNS = (*QUALITY_FLAGS, "facility_effect")
_EFFECTS_SCHEMA = "facility_id bigint, facility_effect double"

# Pseudo-count that shrinks the rate of a facility with few reports towards the overall rate.
_PRIOR_REPORTS = 40


@dataclass(frozen=True)
class RiskModel:
    """Model ``weights`` by term, and each known facility's log ratio to the overall correction rate."""

    weights: dict[str, float]
    facility_effects: DataFrame

    def save(self, root: str) -> None:
        """Save the model under ``root``, overwriting any existing one."""
        spark = self.facility_effects.sparkSession
        schema = ", ".join(f"{term} double" for term in self.weights)
        with Store(spark, root).commit(replace=True) as commit:
            commit.write(
                "weights",
                create_local_df(spark, [tuple(self.weights.values())], schema),
            )
            commit.write("facility_effects", self.facility_effects)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RiskModel":
        commit = Store(spark, root).newest()
        return cls(
            commit.read("weights").first().asDict(), commit.read("facility_effects")
        )

    def score(self, reports: DataFrame) -> DataFrame:
        """Add a ``risk`` from 0 to 1 to cleaned reports."""
        with_effects = skew_aware_join(
            reports, self.facility_effects, ["facility_id"], "left"
        )
        features = [
            *map(_to_indicator, QUALITY_FLAGS.values()),
            expr("coalesce(facility_effect, 0)"),
        ]
        log_odds = lit(self.weights["intercept"])
        for name, value in zip(_FEATURE_COLUMNS, features, strict=True):
            log_odds += value * self.weights[name]
        return with_effects.withColumn("risk", 1 / (1 + exp(-log_odds))).drop(
            "facility_effect"
        )


def _to_indicator(condition: str) -> Column:
    return expr(f"IF({condition}, 1, 0)")


def mark_corrected(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deduplicate reports and add ``was_corrected``, using one aggregation instead of a join."""
    value_cols = [name for name in reports.columns if name != "report_id"]
    corrected_ids = corrections.selectExpr("report_id", "false AS is_report")
    return (
        reports.withColumn("is_report", lit(True))
        .unionByName(corrected_ids, allowMissingColumns=True)
        .groupBy("report_id")
        .agg(
            *(F.max(name).alias(name) for name in [*value_cols, "is_report"]),
            expr("NOT min(is_report) AS was_corrected"),
        )
        .filter("is_report")
        .drop("is_report")
    )


def train(reports: DataFrame, corrections: DataFrame, until: date) -> RiskModel:
    """Fit the model on reports submitted and corrections made before the date ``until``."""
    cutoff = f"TIMESTAMP_NTZ '{until.isoformat()}'"
    examples = reports.filter(f"submitted_at < {cutoff}").select(
        "report_id",
        "facility_id",
        *(
            _to_indicator(condition).alias(name)
            for name, condition in QUALITY_FLAGS.items()
        ),
    )
    facility_window = Window.partitionBy("facility_id")
    flag_counts = checkpoint(
        mark_corrected(examples, corrections.filter(f"corrected_at < {cutoff}"))
        .groupBy(
            "facility_id", *QUALITY_FLAGS, expr("CAST(was_corrected AS INT) AS label")
        )
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "sent": F.sum("n").over(facility_window),
                "corrected": F.sum(expr("n * label")).over(facility_window),
            }
        )
    )
    overall_rate = flag_counts.selectExpr("sum(n * label) / sum(n)").first()[0]
    if not overall_rate or overall_rate == 1:
        # Fitting needs both classes. Fall back to zero weights, which give every report a risk of 0.5.
        empty_effects = create_local_df(reports.sparkSession, [], _EFFECTS_SCHEMA)
        return RiskModel(
            dict.fromkeys(("intercept", *_FEATURE_COLUMNS), 0.0), empty_effects
        )

    def compute_effect(corrected_sql: str, sent_sql: str) -> Column:
        return expr(
            f"ln((({corrected_sql}) / {overall_rate}D + {_PRIOR_REPORTS}) / ({sent_sql} + {_PRIOR_REPORTS}))"
        )

    # Leave-one-out encoding excludes a report's own label from its facility effect. Rounding the
    # effect collapses the data to at most a few thousand weighted rows, sorted for a deterministic fit.
    leave_one_out_effect = F.round(
        compute_effect("corrected - label", "sent - 1"), 1
    ).alias("facility_effect")
    train_df = (
        flag_counts.groupBy(*QUALITY_FLAGS, leave_one_out_effect, "label")
        .agg(F.sum("n").alias("n"))
        .repartition(1)
        .sortWithinPartitions(*_FEATURE_COLUMNS, "label")
        .withColumn("features", array_to_vector(array(*_FEATURE_COLUMNS)))
    )
    model = LogisticRegression(weightCol="n", regParam=1e-4, tol=1e-4).fit(
        checkpoint(train_df)
    )
    effects = flag_counts.select(
        "facility_id", compute_effect("corrected", "sent").alias("facility_effect")
    )
    return RiskModel(
        {"intercept": model.intercept}
        | dict(zip(_FEATURE_COLUMNS, model.coefficients.toArray().tolist())),
        effects.dropna().distinct(),
    )
