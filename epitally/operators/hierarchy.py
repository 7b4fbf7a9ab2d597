"""Roll up cases through the facility supervision hierarchy."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from epitally.operators.rates import with_total_cases
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.limits import fits_broadcast
from epitally.scaling.scratch import checkpoint, get_checkpoint_dir
from epitally.sources.files import FileSystem

_RESULT_COLUMNS = ("facility_id", "n_facilities", "own_cases", "network_cases")


def compute_network_totals(df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Return each facility's own cases and the size and total cases of its network.

    A network is a facility and all its descendants. A facility with a null or unknown ``parent_id``
    is a root. Facilities in a cycle share one network.

    Uses pointer jumping. The state table has at most one row per facility, and each iteration
    doubles the depth covered by the totals, so a chain of a million takes about twenty iterations.
    Facilities with no totals left to propagate or receive are removed, so later iterations are small.
    """
    spark = df.sparkSession
    nodes_df = with_total_cases(
        facilities_df.select("facility_id", "parent_id"), df, ["facility_id"]
    )
    state_df = nodes_df.selectExpr(
        "facility_id",
        "total_cases AS own_cases",
        "parent_id AS ancestor",
        "facility_id AS lowest_id",
        "1L AS n_facilities",
        "total_cases AS network_cases",
        "true AS is_open",
        "true AS has_changed",
    )
    checkpoint_dir = get_checkpoint_dir(spark)
    finished_dfs = []
    can_broadcast = False
    with FileSystem(spark, checkpoint_dir).work_folder(checkpoint_dir) as work_dir:
        for iteration in count():
            # Unlike a checkpoint, a Parquet round trip resets the optimizer's size estimates,
            # which would otherwise compound with every iteration.
            state_df.write.parquet(f"{work_dir}/{iteration}")
            snapshot_df = spark.read.schema(state_df.schema).parquet(
                f"{work_dir}/{iteration}"
            )
            finished_dfs.append(
                snapshot_df.filter("NOT is_open AND ancestor IS NULL").select(
                    *_RESULT_COLUMNS
                )
            )
            state_df = snapshot_df.filter("is_open OR ancestor IS NOT NULL")
            can_broadcast = can_broadcast or fits_broadcast(state_df)
            if iteration > 0 and snapshot_df.filter("has_changed").isEmpty():
                resolved_df = _resolve_cycles(state_df, can_broadcast)
                return checkpoint(
                    reduce(lambda a, b: a.unionByName(b), finished_dfs, resolved_df)
                )
            state_df = _pointer_jump(state_df, can_broadcast)


def _pointer_jump(state_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the covered depth from d to 2d.

    At depth d, ``ancestor`` is d levels up, ``lowest_id`` is the minimum id on the path to it, and
    the totals cover all nodes fewer than d levels down. ``is_open`` is true while a facility still
    receives totals from descendants; at convergence, this holds only for facilities in a cycle.
    """
    descendant_totals_df = state_df.groupBy(col("ancestor").alias("facility_id")).agg(
        expr("true AS has_inflow"),
        # In a cycle these totals grow without bound and may overflow, but they are not used there.
        expr("try_sum(n_facilities) AS more_facilities"),
        expr("try_sum(network_cases) AS more_cases"),
    )
    ancestors_df = state_df.filter("is_open").selectExpr(
        "facility_id AS ancestor",
        "ancestor AS next_ancestor",
        "lowest_id AS next_lowest_id",
    )
    return (
        skew_aware_join(state_df, ancestors_df, ["ancestor"], "left", can_broadcast)
        .join(descendant_totals_df, "facility_id", "left")
        .selectExpr(
            "facility_id",
            "own_cases",
            "next_ancestor AS ancestor",
            "least(lowest_id, next_lowest_id) AS lowest_id",
            "try_add(n_facilities, coalesce(more_facilities, 0)) AS n_facilities",
            "try_add(network_cases, coalesce(more_cases, 0)) AS network_cases",
            "has_inflow IS NOT NULL AS is_open",
            "IF(has_inflow, coalesce(next_lowest_id < lowest_id, false), is_open) AS has_changed",
        )
    )


def _resolve_cycles(state_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Assign each facility in a cycle the totals of the whole cycle and all its descendants."""
    cycle_members_df = state_df.filter("is_open").selectExpr(
        "facility_id AS ancestor", "lowest_id"
    )
    cycle_totals_df = (
        state_df.groupBy("ancestor")
        .agg(F.count("*").alias("size"), F.sum("own_cases").alias("cases"))
        .join(cycle_members_df, "ancestor")
        .groupBy("lowest_id")
        .agg(F.sum("size").alias("circle_size"), F.sum("cases").alias("circle_cases"))
    )
    return skew_aware_join(
        state_df, cycle_totals_df, ["lowest_id"], "left", can_broadcast
    ).selectExpr(
        "facility_id",
        "IF(is_open, circle_size, n_facilities) AS n_facilities",
        "own_cases",
        "IF(is_open, circle_cases, network_cases) AS network_cases",
    )
