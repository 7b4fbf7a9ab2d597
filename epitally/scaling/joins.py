"""Join strategies that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from epitally.scaling.bloom import with_bloom_match
from epitally.scaling.hot_keys import SALT_COLUMN, HotKeys
from epitally.scaling.limits import fits_broadcast


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if it is within the size limit."""
    return broadcast(df) if fits_broadcast(df) else df


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match the single-column, stored or checkpointed ``keys_df``.

    ``keys_df`` may contain duplicates. If it is too large to broadcast, only the rows that pass its
    Bloom filter are shuffled, so the shuffle cost scales with ``keys_df`` rather than ``df``.
    """
    (key,) = keys_df.columns
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), key, "left_semi")
    candidates_df = (
        with_bloom_match(df, keys_df, key).filter("may_match").drop("may_match")
    )
    return candidates_df.join(keys_df.distinct(), key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``; the complement of :func:`semi_join`.

    If ``keys_df`` is too large to broadcast, ``df`` is scanned twice to avoid a full shuffle.
    """
    (key,) = keys_df.columns
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), key, "left_anti")
    flagged_df = with_bloom_match(df, keys_df, key)
    false_positives_df = flagged_df.filter("may_match").join(
        keys_df.distinct(), key, "left_anti"
    )
    return (
        flagged_df.filter("NOT may_match")
        .unionByName(false_positives_df)
        .drop("may_match")
    )


def left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to a stored or checkpointed ``lookup_df`` on ``key``.

    If ``lookup_df`` is too large to broadcast, only rows that pass its Bloom filter are shuffled.
    """
    if (broadcast_df := broadcast_if_small(lookup_df)) is not lookup_df:
        return df.join(broadcast_df, key, "left")
    flagged_df = with_bloom_match(df, lookup_df, key)
    joined_df = flagged_df.filter("may_match").join(lookup_df, key, "left")
    unmatched_df = flagged_df.filter("NOT may_match")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
        "may_match"
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Uses a broadcast join if ``lookup_df`` is small and a salted join otherwise. Unless ``is_small``
    supplies the result of an earlier size check, ``lookup_df`` is scanned to measure it, so it
    should be stored or checkpointed. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df) if is_small is None else is_small:
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` in proportion to its row count.

    Only the ``lookup_df`` rows for hot keys are replicated.
    """
    hot_keys = HotKeys(df, on)
    return (
        hot_keys.with_one_salt(df)
        .join(hot_keys.with_every_salt(lookup_df), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
