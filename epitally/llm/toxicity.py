"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

As in NBSVM (Wang and Manning, 2012), each feature is multiplied by its log-count ratio between
toxic and clean texts, so discriminative n-grams are regularised less. Counting and fitting are
both distributed, and use every labelled text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, get, lit, size, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from epitally.llm.arrays import (
    is_run_start,
    compress_ints,
    compress_deltas,
    iter_runs,
    unpack,
    unpack_ascending,
    values,
)
from epitally.llm.characters import PADDING, alphabet, iter_symbol_blocks
from epitally.llm.documents import repartition_if_small, sanitize_text
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.scratch import checkpoint

# Letters, marks, digits, currency signs and emoji, so "1d10t" and "a$$" count as words.
_UNICODE_CATEGORIES = ("L", "M", "N", "Sc", "So")
_HASH_BITS = 22
_NUM_BUCKETS = 1 << _HASH_BITS
_STRIPE_BITS = 15
# An odd multiplier near 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Added to every text length so that a single n-gram cannot dominate a very short text.
_LENGTH_SMOOTHING = 100
_SMOOTHING = 0.5
_TEXT_BATCH_SIZE = 256
_ENTRIES_PER_TASK = 4_000_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: n-gram orders, selected hash buckets, their weights, and the intercept."""

    orders: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    orders: tuple[int, ...] = (3, 5, 7, 9),
    penalty: float = 1e-5,
    min_evidence: float = 15.0,
    min_ratio: float = 4.0,
    max_features: int = 30_000,
) -> ToxicityModel:
    """Fit the classifier on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels and null ids are ignored. Texts are deduplicated per label so that copies cannot
    dominate the fit, and class weights are balanced. An n-gram is selected as a feature if it is
    ``min_ratio`` times as frequent in one class as in the other and its G statistic is at least
    ``min_evidence``; only the top ``max_features`` are kept. If none is selected, e.g. when a class
    or the table is empty, the model predicts the smoothed fraction of toxic texts.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    examples = skew_aware_join(
        texts, checkpoint(valid_labels.distinct()), ["doc_id"]
    ).select("text", "toxic")
    examples = checkpoint(examples.distinct())
    class_sizes = np.array(
        examples.agg(*(count_if(col("toxic") == y) for y in (0, 1))).first()
    )

    doc_freqs = _count_document_frequencies(examples, orders)
    buckets, log_ratios = _select_features(
        doc_freqs, class_sizes, min_evidence, min_ratio, max_features
    )
    if not len(buckets):
        return ToxicityModel(
            orders,
            buckets,
            log_ratios,
            math.log((class_sizes[1] + 1) / (class_sizes[0] + 2)),
        )
    class_weight = get(lit((class_sizes.mean() / class_sizes).tolist()), "label")
    train_df = _build_feature_vectors(examples, orders, buckets, log_ratios).withColumn(
        "weight", class_weight
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False
    )
    lr_model = estimator.setTol(1e-4).fit(train_df)
    return ToxicityModel(
        orders,
        buckets,
        lr_model.coefficients.toArray() * log_ratios,
        lr_model.intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, where 0.5 or more means ``text`` is toxic.

    Other columns are preserved. A null text is scored as an empty string, so its score is
    determined mostly by the intercept.
    """
    symbol_table = alphabet(_UNICODE_CATEGORIES)

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(_NUM_BUCKETS, np.float32)
        weights[model.buckets] = model.weights
        for texts in batches:
            weight_sums = np.zeros(len(texts))
            lengths = np.zeros(len(texts))
            for rows, buckets_by_order in _hash_ngrams(
                texts, symbol_table, model.orders
            ):
                weight_sums += np.bincount(
                    rows, sum(map(weights.take, buckets_by_order)), len(texts)
                )
                lengths += np.bincount(rows, minlength=len(texts))
            margins = model.intercept + weight_sums * _length_norm_factor(lengths)
            yield pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    return repartition_if_small(docs).withColumn(
        "score", score_batches(sanitize_text())
    )


def _length_norm_factor(lengths: np.ndarray) -> np.ndarray:
    """Return the scale factor for n-gram counts; noise from chance hits grows as sqrt(length)."""
    return 1 / np.sqrt(lengths + _LENGTH_SMOOTHING)


def _hash_ngrams(
    texts: pa.Array, symbol_table: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield, per block, each symbol's row index and the hash buckets of n-grams ending there."""
    for block in iter_symbol_blocks(values(texts), symbol_table, max(orders) - 1):
        non_padding = block.back(0) != PADDING
        hashes = np.ones(len(non_padding), np.uint32)
        buckets_by_order = []
        for lag in range(max(orders)):
            hashes = (hashes ^ (hashes >> 15) ^ block.back(lag)) * _HASH_MULTIPLIER
            if lag + 1 in orders:
                buckets_by_order.append(hashes[non_padding] >> (32 - _HASH_BITS))
        yield block.rows[non_padding], buckets_by_order


def _count_document_frequencies(
    examples: DataFrame, orders: tuple[int, ...]
) -> np.ndarray:
    """Return document frequencies by class and bucket. Very long texts count once per block."""
    symbol_table = alphabet(_UNICODE_CATEGORIES)
    schema = "stripe long, cells binary, counts binary"

    def encode_stripes(
        cells: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for stripe, span in iter_runs(cells >> _STRIPE_BITS):
            row = (
                [stripe],
                [compress_deltas(cells[span])],
                [compress_ints(counts[span])],
            )
            yield pa.record_batch(list(row), ["stripe", "cells", "counts"])

    def decode_stripes(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            cells = values(batch["cells"])
            counts = values(batch["counts"])
            yield from zip(map(unpack_ascending, cells), map(unpack, counts))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _NUM_BUCKETS, np.int32)
        for batch in batches:
            key_prefixes = (
                2 * np.arange(len(batch)) + batch["toxic"].to_numpy()
            ) << _HASH_BITS
            for rows, buckets_by_order in _hash_ngrams(
                batch["text"], symbol_table, orders
            ):
                keys = np.sort(
                    key_prefixes[rows] | np.array(buckets_by_order), axis=None
                )
                np.add.at(
                    totals, keys[is_run_start(keys)] & (len(totals) - 1), np.int32(1)
                )
        yield from encode_stripes(np.flatnonzero(totals), totals[totals > 0])

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offset = key[0].as_py() << _STRIPE_BITS
        totals = np.zeros(1 << _STRIPE_BITS, np.int64)
        for cells, counts in decode_stripes(batches):
            totals[cells - offset] += counts
        yield from encode_stripes(offset + np.flatnonzero(totals), totals[totals > 0])

    merged = (
        examples.mapInArrow(count_partition, schema)
        .groupBy("stripe")
        .applyInArrow(merge_counts, schema)
    )
    totals = np.zeros(2 * _NUM_BUCKETS, np.float32)
    for cells, counts in decode_stripes([merged.toArrow()]):
        totals[cells] = counts
    return totals.reshape(2, _NUM_BUCKETS)


def _select_features(
    doc_freqs: np.ndarray,
    class_sizes: np.ndarray,
    min_evidence: float,
    min_ratio: float,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top hash buckets by G statistic and return them with their log-count ratios."""
    if not class_sizes.all():
        return np.empty(0, np.int64), np.empty(0)
    class_sizes = class_sizes[:, None].astype(np.float64)
    class_priors = class_sizes / class_sizes.sum()
    totals = doc_freqs.sum(axis=1, keepdims=True, dtype=np.float64)

    def compute_log_ratios(counts: np.ndarray) -> np.ndarray:
        clean, toxic = counts / totals + 2 * _SMOOTHING / totals.sum()
        return np.log(toxic / clean)

    def compute_g_stats(counts: np.ndarray) -> np.ndarray:
        observed = np.array([counts, np.maximum(class_sizes - counts, 0)]) + 1e-9
        g = 2 * (
            observed
            * np.log(observed / (observed.sum(1, keepdims=True) * class_priors))
        ).sum((0, 1))
        return np.where(
            np.abs(compute_log_ratios(counts)) >= math.log(min_ratio), g, -np.inf
        )

    g_stats = np.concatenate(
        [compute_g_stats(chunk) for chunk in np.split(doc_freqs, 64, axis=1)]
    )
    buckets = np.flatnonzero(g_stats >= min_evidence)
    buckets = np.sort(
        buckets[np.argsort(-g_stats[buckets], kind="stable")[:max_features]]
    )
    return buckets, compute_log_ratios(doc_freqs[:, buckets])


def _build_feature_vectors(
    examples: DataFrame,
    orders: tuple[int, ...],
    buckets: np.ndarray,
    log_ratios: np.ndarray,
) -> DataFrame:
    """Return ``label`` and sparse ``features``: length-normalised counts scaled by log ratio."""
    symbol_table = alphabet(_UNICODE_CATEGORIES)
    n_features = len(buckets)
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_feature = np.full(_NUM_BUCKETS, -1, np.int32)
        bucket_to_feature[buckets] = np.arange(n_features)
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                chunk = batch.slice(start, _TEXT_BATCH_SIZE)
                features = to_sparse_vectors(chunk["text"], bucket_to_feature)
                yield pa.record_batch({"label": chunk["toxic"], "features": features})

    def to_sparse_vectors(texts: pa.Array, bucket_to_feature: np.ndarray) -> pa.Array:
        hits, lengths = [], np.zeros(len(texts))
        for rows, buckets_by_order in _hash_ngrams(texts, symbol_table, orders):
            lengths += np.bincount(rows, minlength=len(texts))
            for features in map(bucket_to_feature.take, buckets_by_order):
                hits.append(
                    rows[features >= 0].astype(np.int64) * n_features
                    + features[features >= 0]
                )
        keys, counts = np.unique(np.concatenate(hits), return_counts=True)
        rows, features = np.divmod(keys, n_features)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        entries = (
            features.astype(np.int32),
            counts * log_ratios[features] * _length_norm_factor(lengths)[rows],
        )
        header = np.zeros(len(texts), np.int8), np.full(
            len(texts), n_features, np.int32
        )
        list_arrays = (pa.ListArray.from_arrays(offsets, column) for column in entries)
        return pa.StructArray.from_arrays(
            [*header, *list_arrays], vector_type.names
        ).cast(vector_type)

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    vectors = checkpoint(examples.mapInArrow(featurise, schema))
    # Each task sends a full gradient on every iteration, so coalesce to a few large partitions.
    n_entries = vectors.agg(F.sum(size(unwrap_udt("features")["indices"]) + 1)).first()[
        0
    ]
    return vectors.coalesce(max(_MIN_TASKS, n_entries // _ENTRIES_PER_TASK))
