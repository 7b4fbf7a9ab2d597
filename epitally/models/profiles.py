"""Grouping facilities by the age and sex mix of their cases."""

from functools import partial
from itertools import product

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, get, lit

from epitally.functions.columns import text_array
from epitally.functions.labels import label_index
from epitally.scaling.scratch import checkpoint
from epitally.scaling.tasks import run_concurrently
from epitally.schema import AGE_ORDER, SEXES

_AGE_SEX_CELLS = list(product(AGE_ORDER, SEXES))
_PROFILES_PER_TASK = 250_000


def facility_profiles(df: DataFrame, min_cases: int = 20) -> DataFrame:
    """Each facility's ``total_cases`` and ``profile``: their fractions by official band and sex.

    Only positive counts with official labels are used, and facilities with ``min_cases`` of them.
    """
    cell = label_index("age_band", AGE_ORDER) * len(SEXES) + label_index("sex", SEXES)
    total = "sum(IF(cell IS NULL, NULL, cases))"
    fractions = ", ".join(
        f"sum(IF(cell = {i}, cases, 0)) / {total}" for i in range(len(_AGE_SEX_CELLS))
    )
    return (
        df.filter("facility_id IS NOT NULL AND cases > 0")
        .withColumn("cell", cell)
        .groupBy("facility_id")
        .agg(expr(f"{total} AS total_cases"), expr(f"array({fractions}) AS profile"))
        .filter(col("total_cases") >= min_cases)
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, starts: int = 3, seed: int = 0
) -> DataFrame:
    """Add a ``cluster_no`` to :func:`facility_profiles`: the best of ``starts`` runs of k-means."""
    profiles = checkpoint(profiles)
    n_profiles = profiles.count()
    if not n_profiles:
        return profiles.withColumn("cluster_no", lit(0))
    # k-means draws its start by partition and row order. Fixing both makes reruns agree, whatever
    # the size of the cluster.
    points = checkpoint(
        profiles.repartition(-(-n_profiles // _PROFILES_PER_TASK), "facility_id")
        .sortWithinPartitions("facility_id")
        .withColumn("features", array_to_vector("profile"))
    )
    settings = {
        "k": k,
        "initSteps": k - 1,
        "maxIter": 100,
        "predictionCol": "cluster_no",
    }
    runs = (
        partial(KMeans(seed=seed + i, **settings).fit, points) for i in range(starts)
    )
    best = min(run_concurrently(points.sparkSession, *runs), key=_rounded_training_cost)
    return best.transform(points).drop("features")


def _rounded_training_cost(model: KMeansModel) -> float:
    """The squared distances, cut to digits that the order of summing cannot change."""
    return float(f"{model.summary.trainingCost:.8e}")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Each cluster's ``n_facilities`` and mean ``fraction`` of cases per age band and sex."""
    bands, sexes = map(text_array, zip(*_AGE_SEX_CELLS))
    return (
        clustered.selectExpr("cluster_no", "posexplode(profile) AS (cell, fraction)")
        .groupBy(
            "cluster_no",
            get(bands, "cell").alias("age_band"),
            get(sexes, "cell").alias("sex"),
        )
        .agg(count("*").alias("n_facilities"), avg("fraction").alias("fraction"))
    )
