"""Interpolated Kneser-Ney models of character 4-grams, one per language.

Spark counts the n-grams of all texts and derives the continuation counts, context totals and
discounts. Only a bounded number of the most frequent n-grams per order is collected into a model.
The pruned probability mass goes to the backoff weights, so every context still sums to one.

Each n-gram is packed into a long as four 16-bit symbols, with the last symbol in the lowest bits.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    shiftrightunsigned,
)

from epitally.llm.arrays import mix64, values
from epitally.llm.characters import (
    PADDING,
    NUM_SYMBOLS,
    SymbolBlock,
    alphabet,
    iter_symbol_blocks,
)
from epitally.scaling.limits import collect_with_size_check
from epitally.scaling.scratch import checkpoint
from epitally.sources.tables import create_local_df

ORDER = 4

_BITS_PER_SYMBOL = 16
_DISCOUNT_RANGE = 0.1, 0.95


class HashArray(NamedTuple):
    """A numeric lookup table, sorted by key hash and queried with binary search."""

    hashes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, numbers: np.ndarray) -> "HashArray":
        hashes = mix64(keys)
        sort_idx = np.argsort(hashes)
        return cls(hashes[sort_idx], numbers[sort_idx].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.numbers[idx], default)


class NgramLevel(NamedTuple):
    """Discounted n-gram probabilities and per-context backoff weights for one model order."""

    grams: HashArray
    backoffs: HashArray


def extract_ngrams(block: SymbolBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the n-gram ending at each non-padding symbol in the block."""
    ngrams = np.zeros(len(block.rows), np.uint64)
    for lag in reversed(range(ORDER)):
        ngrams <<= _BITS_PER_SYMBOL
        ngrams |= block.back(lag)
    not_padding = block.back(0) != PADDING
    return block.rows[not_padding], ngrams[not_padding]


def compute_surprisals(
    models: list[list[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last symbol given its context, per model."""
    probs = np.full((len(models), len(ngrams)), 1 / NUM_SYMBOLS)
    for order in range(1, ORDER + 1):
        suffixes = ngrams & np.uint64((1 << _BITS_PER_SYMBOL * order) - 1)
        keys, key_idx = np.unique(mix64(suffixes), return_inverse=True)
        contexts, context_idx = np.unique(
            mix64(suffixes >> _BITS_PER_SYMBOL), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model[order - 1].backoffs.get(contexts, 1.0)[context_idx]
            model_probs += model[order - 1].grams.get(keys, 0.0)[key_idx]
    return -np.log2(probs)


def fit_models(texts: DataFrame, max_grams: int) -> dict[str, list[NgramLevel]]:
    """Fit one model per ``lang`` on ``text``, keeping at most ``max_grams`` n-grams in total."""
    counts = checkpoint(
        _add_lower_order_counts(checkpoint(_count_top_order_ngrams(texts)))
    )
    bins = counts.groupBy("lang", "order", expr("CAST(4 * log2(count) AS int)")).agg(
        F.min("count").alias("least"), F.count("*").alias("grams")
    )
    histograms = defaultdict(Counter)
    for row in collect_with_size_check(bins, "count bins of languages"):
        histograms[row.lang, row.order][row.least] = row.grams

    max_per_level = max_grams // max(1, len(histograms))
    cutoffs = [
        (*key, _find_count_cutoff(histogram, max_per_level))
        for key, histogram in histograms.items()
    ]
    cutoffs = create_local_df(
        texts.sparkSession, cutoffs, "lang string, order int, cutoff bigint"
    )
    counts = counts.withColumn("context", shiftrightunsigned("gram", _BITS_PER_SYMBOL))
    totals = counts.groupBy("lang", "order", "context").agg(
        F.sum("count").alias("total")
    )
    frequent_ngrams = counts.join(broadcast(cutoffs), ["lang", "order"]).filter(
        "count >= cutoff"
    )
    levels = (
        frequent_ngrams.join(totals, ["lang", "order", "context"])
        .groupBy("lang", "order")
        .agg(flatten(collect_list(array("gram", "count", "total"))).alias("entries"))
        .toArrow()
    )
    entries = defaultdict(lambda: np.empty(0, np.int64))
    for *key, flat_entries in zip(
        values(levels["lang"]), values(levels["order"]), levels["entries"]
    ):
        entries[tuple(key)] = flat_entries.values.to_numpy()

    models = defaultdict(list)
    for key in sorted(histograms):
        models[key[0]].append(
            _build_level(
                *entries[key].reshape(-1, 3).T, _estimate_discount(histograms[key])
            )
        )
    return dict(models)


def _count_top_order_ngrams(texts: DataFrame) -> DataFrame:
    symbol_table = alphabet()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for block in iter_symbol_blocks(
                    values(lang_texts), symbol_table, ORDER - 1
                ):
                    ngrams, counts = np.unique(
                        extract_ngrams(block)[1], return_counts=True
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngrams.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    partial_counts = texts.select("lang", "text").mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _add_lower_order_counts(top_order_counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding symbols)."""
    levels = {ORDER: top_order_counts}
    for order in reversed(range(1, ORDER)):
        suffix = (
            col("gram").bitwiseAND((1 << _BITS_PER_SYMBOL * order) - 1).alias("gram")
        )
        levels[order] = levels[order + 1].groupBy("lang", suffix).count()
    levels_with_order = (
        level.withColumn("order", lit(order)) for order, level in levels.items()
    )
    return reduce(DataFrame.unionByName, levels_with_order)


def _find_count_cutoff(histogram: Counter, budget: int) -> int | None:
    """Return the lowest count cutoff that keeps at most ``budget`` n-grams, or None if none does."""
    cutoff = None
    for count in sorted(histogram, reverse=True):
        budget -= histogram[count]
        if budget >= 0:
            cutoff = count
    return cutoff


def _estimate_discount(histogram: Counter) -> float:
    """Estimate Ney's discount from the n-grams seen once and twice, smoothed for tiny corpora."""
    n1, n2 = histogram[1] + 1, histogram[2] + 0.5
    return float(np.clip(n1 / (n1 + 2 * n2), *_DISCOUNT_RANGE))


def _build_level(
    ngrams: np.ndarray, counts: np.ndarray, totals: np.ndarray, discount: float
) -> NgramLevel:
    sort_idx = np.argsort(ngrams)
    ngrams = ngrams[sort_idx].view(np.uint64)
    probs = ((counts - discount) / totals)[sort_idx]
    contexts, context_idx = np.unique(ngrams >> _BITS_PER_SYMBOL, return_inverse=True)
    backoff_weights = np.maximum(
        1 - np.bincount(context_idx, probs), np.finfo(np.float64).eps
    )
    return NgramLevel(
        HashArray.of(ngrams, probs), HashArray.of(contexts, backoff_weights)
    )
