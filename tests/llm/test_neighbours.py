"""Test approximate nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from epitally.llm import multiprobe, queries
from epitally.llm.neighbours import exact_neighbours, nearest_neighbours
from epitally.sources.tables import create_local_df
from tests.llm.corpus import sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir


def make_embeddings_df(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, records, "vec_id bigint, embedding array<double>")
    )


def units(vectors):
    vectors = np.array(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn(records, is_query, k=5):
    ids = np.array([i for i, _ in records])
    vectors = units([vector for _, vector in records])
    for query_id, query_vector in zip(ids.tolist(), vectors):
        if is_query(query_id):
            scores = (vectors * query_vector).sum(axis=1)
            top_indices = [
                idx
                for idx in np.lexsort((ids, -scores))[: k + 1]
                if ids[idx] != query_id
            ][:k]
            for rank, idx in enumerate(top_indices, 1):
                yield query_id, rank, int(ids[idx]), float(scores[idx])


def assert_recall(result_df, expected):
    actual_scores = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in result_df.collect()
    }
    expected_scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    assert len(actual_scores) == len(expected_scores)
    assert len(actual_scores.keys() & expected_scores) >= 0.9 * len(expected_scores)
    assert all(
        abs(actual_scores[pair] - expected_scores[pair]) < 1e-12
        for pair in actual_scores.keys() & expected_scores
    )


def make_clustered_vectors(n_vectors, spread):
    rng = np.random.default_rng(1)
    return rng.normal(size=(n_vectors // 20, 32)).repeat(20, 0) + spread * rng.normal(
        size=(n_vectors, 32)
    )


@pytest.mark.parametrize("spread", [0.2, 10.0])
def test_recall_holds_for_queries_outside_tuning_sample(spark, spread):
    records = list(enumerate(make_clustered_vectors(3000, spread).tolist()))
    embeddings_df = make_embeddings_df(spark, records)
    queries_df = embeddings_df.filter("vec_id % 3 = 0")
    result_df = nearest_neighbours(
        embeddings_df, queries_df, tuning_rows=100, task_bytes=700_000
    )
    assert_recall(result_df, brute_force_knn(records, lambda i: i % 3 == 0))


def test_reranks_few_candidates_for_tight_clusters():
    vectors = units(make_clustered_vectors(20_000, 0.2))
    true_neighbours = [
        vectors[np.argsort(-vectors @ query)[1:6]] for query in vectors[::200]
    ]
    hashes = multiprobe.tune_lsh(
        vectors[::200], true_neighbours, vectors[::10], len(vectors), 0.97
    )
    index = multiprobe.LshIndex(hashes, vectors)
    candidate_counts = [
        len(index.candidates(buckets)) for buckets in hashes.visits(vectors[7::200])
    ]
    assert np.mean(candidate_counts) < 0.01 * len(vectors)


def test_probes_start_with_query_buckets_and_decrease_in_hit_rate():
    vectors = units(make_clustered_vectors(2000, 0.3))
    hashes = multiprobe.LshHashes(32, 12, 0.8)
    probes = np.array(list(hashes.visits(vectors[::20])))
    assert np.array_equal(
        np.sort(probes[:, :32]), np.sort(hashes.buckets(vectors[::20]))
    )
    hits = np.array(list(map(np.isin, probes, hashes.buckets(vectors[1::20]))))
    hit_rates = [segment.mean() for segment in np.split(hits, [32, 256, 1024], axis=1)]
    assert hit_rates == sorted(hit_rates, reverse=True)


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors = make_clustered_vectors(600, 1.0)
    vectors[::3] = vectors[0]
    records = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, records)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 6 = 0"), task_bytes=200_000
    )
    assert_rows_equal(result_df, brute_force_knn(records, lambda i: i % 6 == 0))
    assert_rows_equal(
        exact_neighbours(embeddings_df, embeddings_df),
        brute_force_knn(records, lambda i: True),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-3.0, 0.0]), (3, [1.0, 1.0]), (4, [0.0, 1.0])]
    edge_case_rows = [
        (3, [1e300, 1e300]),
        (4, [0.0, 1e-300]),
        (1, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (5, None),
    ]
    edge_case_rows += [
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, valid_rows[:3] + edge_case_rows + [(11, [1.0, 2.0, 3.0])]
    )
    assert_rows_equal(
        nearest_neighbours(embeddings_df, embeddings_df),
        brute_force_knn(valid_rows, lambda i: True),
    )


@pytest.mark.parametrize("stored, asked", [(0, 0), (0, 2), (2, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, stored, asked):
    records = [(1, [1.0, 2.0]), (2, [2.0, 1.0])]
    input_dfs = make_embeddings_df(spark, records[:stored]), make_embeddings_df(
        spark, records[:asked]
    )
    assert nearest_neighbours(*input_dfs).collect() == []


def test_embedding_neighbours_query_meets_recall_target(spark):
    expected = brute_force_knn(
        sample_rows("embeddings", "vec_id", "embedding"), lambda i: i % 50 == 0
    )
    assert_recall(queries.embedding_neighbours(spark, get_data_dir("sf0.01")), expected)
