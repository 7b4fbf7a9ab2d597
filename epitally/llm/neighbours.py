"""Approximate nearest neighbour search by cosine similarity, using multi-probe LSH and exact reranking.

Vectors are partitioned into bounded-size shards by id rather than by bucket, so a vector with
millions of duplicates causes no skew. Each shard builds an LSH index, processes the queries block by
block and emits only its top k per query. For unit vectors, the Euclidean distance that the hashes
preserve gives the same ranking as cosine similarity.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from epitally.llm.arrays import iter_runs
from epitally.llm.multiprobe import NUM_TABLES, LshHashes, LshIndex, tune_lsh
from epitally.scaling.scratch import checkpoint

_MIN_SHARD_ROWS = 2048


@dataclass(frozen=True)
class _VectorDataset:
    """Checkpointed valid vectors with their count, dimensionality and per-task row limit."""

    rows: DataFrame
    size: int
    dimensions: int
    task_rows: int

    @property
    def shards(self) -> int:
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        min_shards = max(1, math.ceil(self.size / self.task_rows))
        return max(min_shards, min(parallelism, self.size // _MIN_SHARD_ROWS))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    tuning_rows: int = 256,
    task_bytes: int = 64 << 20,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding the query's own id.

    Both DataFrames need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact cosine similarity in double precision. Ties are broken by
    the smaller id.

    Every vector is indexed. The hashes are tuned to reach ``recall`` on at most ``tuning_rows``
    queries, whose true neighbours are computed by brute force over all vectors. A query with fewer
    than ``k`` candidates falls back to brute force, as do all queries if no configuration reaches
    the target recall.

    A row is ignored if its id or vector is null, or if the vector is all zeros, has a null or
    non-finite component, or does not have the most common length. Duplicate ids are resolved by
    keeping the lexicographically greatest vector.
    """
    if k < 1 or tuning_rows < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and tuning_rows must be positive, and recall lies in (0, 1]"
        )
    corpus, query_set = _prepare_datasets(vectors, queries, task_bytes)
    hashes = _tune_hashes(corpus, query_set, k, recall, tuning_rows)
    results = checkpoint(
        _search_shards(corpus, query_set.rows, query_set.size, k, hashes)
    )

    complete_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = checkpoint(
        query_set.rows.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if hashes and (n_incomplete := incomplete_queries.count()):
        complete_results = results.join(complete_ids, "query_id", "left_semi")
        return complete_results.unionByName(
            _search_shards(corpus, incomplete_queries, n_incomplete, k, None)
        )
    return results


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, task_bytes: int = 64 << 20
) -> DataFrame:
    """Run a brute-force version of :func:`nearest_neighbours`, the ground truth for recall."""
    corpus, query_set = _prepare_datasets(vectors, queries, task_bytes)
    return _search_shards(corpus, query_set.rows, query_set.size, k, None)


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = df.select(col("vec_id").cast("long"), "embedding").dropna()
    valid_df = valid_df.filter(is_finite & exists(vector, lambda x: x != 0))
    return valid_df.groupBy("vec_id").agg(F.max(vector).alias("embedding"))


def _prepare_datasets(
    vectors: DataFrame, queries: DataFrame, task_bytes: int
) -> tuple[_VectorDataset, _VectorDataset]:
    vectors = checkpoint(_get_valid_vectors(vectors))
    length = F.size("embedding")
    length_counts = vectors.groupBy(length.alias("length")).count()
    size, dimensions = length_counts.agg(F.max(struct("count", "length"))).first()[
        0
    ] or (0, 0)
    queries = checkpoint(_get_valid_vectors(queries).filter(length == dimensions))
    task_rows = max(1, task_bytes // (16 * (dimensions + NUM_TABLES)))
    return (
        _VectorDataset(
            vectors.filter(length == dimensions), size, dimensions, task_rows
        ),
        _VectorDataset(queries, queries.count(), dimensions, task_rows),
    )


def _tune_hashes(
    corpus: _VectorDataset,
    query_set: _VectorDataset,
    k: int,
    recall: float,
    tuning_rows: int,
) -> LshHashes | None:
    def sample(df: DataFrame, size: int) -> DataFrame:
        return df.orderBy(xxhash64("vec_id")).limit(size)

    tuning_queries = checkpoint(sample(query_set.rows, tuning_rows))
    ground_truth = _search_shards(
        corpus, tuning_queries, min(tuning_rows, query_set.size), k, None
    )
    ground_truth = ground_truth.join(
        broadcast(tuning_queries.toDF("query_id", "query")), "query_id"
    )
    ground_truth = corpus.rows.join(
        broadcast(checkpoint(ground_truth)), "vec_id"
    ).toArrow()
    if not len(ground_truth):
        return None
    ground_truth = ground_truth.sort_by("query_id")
    query_slices = [run for _, run in iter_runs(ground_truth["query_id"].to_numpy())]
    queries = _ScaledVectors(ground_truth["query"]).units()
    neighbours = _ScaledVectors(ground_truth["embedding"]).units()
    corpus_sample = _ScaledVectors(
        sample(corpus.rows, 4 * tuning_rows).toArrow()["embedding"]
    ).units()
    return tune_lsh(
        queries[[run.start for run in query_slices]],
        [neighbours[run] for run in query_slices],
        corpus_sample,
        corpus.size / corpus.shards,
        recall,
    )


class _ScaledVectors:
    """Embedding matrix with each row scaled by a power of two.

    The scaling preserves cosine similarity and prevents overflow when components are squared.
    """

    def __init__(self, column: pa.ChunkedArray):
        flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
        rows = flat.reshape(len(column), -1)
        self.rows = np.ldexp(
            rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1], out=rows
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.rows, self.rows))

    def units(self) -> np.ndarray:
        return self.rows / self.norms[:, None]


def _search_shards(
    corpus: _VectorDataset,
    queries: DataFrame,
    n_queries: int,
    k: int,
    hashes: LshHashes | None,
) -> DataFrame:
    """Search every shard with every query block, using brute force if ``hashes`` is None."""
    partition_counts = {
        "shard": corpus.shards,
        "block": max(1, math.ceil(n_queries / corpus.task_rows)),
    }

    def partition_and_replicate(df: DataFrame, partition_col: str, replica_col: str):
        df = df.withColumn(
            partition_col,
            pmod(xxhash64("vec_id"), lit(partition_counts[partition_col])).cast("int"),
        )
        df = df.withColumn(
            replica_col,
            explode(sequence(lit(0), lit(partition_counts[replica_col] - 1))),
        )
        return df.toDF(*df.columns).groupBy("shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        top_k = (
            _top_k_in_shard(shard, block, k, hashes)
            if len(shard) and len(block)
            else []
        )
        columns = zip(
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *top_k
        )
        return pa.table(
            list(map(np.concatenate, columns)), ["query_id", "vec_id", "score"]
        )

    cogrouped = partition_and_replicate(corpus.rows, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _top_k_in_shard(
    shard: pa.Table, block: pa.Table, k: int, hashes: LshHashes | None
) -> list[tuple]:
    shard = _drop_excess_duplicates(shard.sort_by("vec_id"), k + 1)
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _ScaledVectors(shard["embedding"])
    query_ids = block["vec_id"].to_numpy()
    queries = _ScaledVectors(block["embedding"])
    if hashes:
        candidates = map(
            LshIndex(hashes, vectors.units()).candidates, hashes.visits(queries.units())
        )
    else:
        candidates = repeat(np.arange(len(vec_ids)))
    results = []
    for query_id, query, norm, candidate_idx in zip(
        query_ids, queries.rows, queries.norms, candidates
    ):
        candidate_idx = candidate_idx[vec_ids[candidate_idx] != query_id]
        # Unlike matmul, a row-wise sum rounds the same way at any position, so duplicates tie exactly.
        scores = (vectors.rows[candidate_idx] * query).sum(axis=1) / (
            vectors.norms[candidate_idx] * norm
        )
        top_idx = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
        top_idx = top_idx[np.argsort(-scores[top_idx], kind="stable")[:k]]
        results.append(
            (
                np.full(len(top_idx), query_id),
                vec_ids[candidate_idx[top_idx]],
                scores[top_idx],
            )
        )
    return results


def _drop_excess_duplicates(shard: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first ``max_copies`` of each vector; later duplicates tie and miss the top k."""
    counts = Counter()
    keep_mask = []
    for row in _ScaledVectors(shard["embedding"]).rows:
        counts[key := row.tobytes()] += 1
        keep_mask.append(counts[key] <= max_copies)
    return shard.filter(keep_mask)
