"""Bloom filter on join keys, used to pre-filter a large table before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the filter at this many rows of two longs, regardless of the number of keys. The false
# positive rate is about 5% at ten million keys.
_NUM_FILTER_WORDS = 1 << 20


def with_bloom_match(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``may_match``: true where ``key`` has a match in ``keys_df``, with rare false positives.

    Each key sets three bits in a single 64-bit word, so the filter can be built with an ordinary
    aggregation and probed with a broadcast join.
    """
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", expr("1L"), pos) for pos in bit_positions
    )
    word_index = pmod(key_hash, lit(_NUM_FILTER_WORDS))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = keys_df.groupBy(word_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_cell"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.withColumn("may_match", may_match).drop("_cell", "_bits")
