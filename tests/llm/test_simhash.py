"""Test SimHash fingerprints, VP-tree search and connected components against brute-force references."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from epitally.llm import queries, simhash
from epitally.llm.components import connected_components
from epitally.llm.vantage import HALF_MASKS, VantagePointTree, find_near_pairs
from epitally.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    make_documents_df,
    random_text,
    sample_rows,
    split_on_whitespace,
)
from tests.support import get_data_dir


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(records):
    """Yield each row's ID, unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_simhash(text) for _, text in records]
    components = []
    for idx, fingerprint in enumerate(fingerprints):
        connected = [
            c
            for c in components
            if any((fingerprint ^ fingerprints[other]).bit_count() <= 3 for other in c)
        ]
        components = [c for c in components if c not in connected] + [
            sum(connected, [idx])
        ]
    for component in components:
        min_id = min(
            (records[idx][0] for idx in component if records[idx][0] is not None),
            default=None,
        )
        yield from ((records[idx][0], fingerprints[idx], min_id) for idx in component)


def make_clustered_points(seed):
    """Generate random points with near-duplicates, a dense cluster, and many points sharing their upper 32 bits."""
    rng = random.Random(seed)

    def flip_random_bits(point, bit_positions, max_flips):
        return point ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips))
        )

    base_points = [rng.getrandbits(64) for _ in range(1200)] + [0, 2**63, 2**64 - 1]
    points = base_points + [
        flip_random_bits(point, range(64), 5) for point in base_points
    ]
    points += [flip_random_bits(base_points[0], range(0, 64, 3), 7) for _ in range(900)]
    points += [base_points[1] >> 32 << 32 | rng.getrandbits(18) for _ in range(900)]
    return np.sort(np.array(list(set(points)), np.uint64).view(np.int64)).view(
        np.uint64
    )


def brute_force_near_pairs(points, radius):
    within_radius = np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    return set(zip(*(indices.tolist() for indices in np.nonzero(within_radius))))


def make_near_duplicates():
    words = random_text(1, 900).split()
    chain = [(100 - i, " ".join(words[4 * i :])) for i in range(40)]
    return (
        chain
        + [(200 + i, random_text(2, 50)) for i in range(60)]
        + [(300, random_text(2, 50).upper())]
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_vp_tree_pairs_match_brute_force(radius):
    points = make_clustered_points(radius)
    batches = (
        batch for mask in HALF_MASKS for batch in find_near_pairs(points, mask, radius)
    )
    assert {
        pair for batch in batches for pair in zip(*batch.tolist())
    } == brute_force_near_pairs(points, radius)


def test_vp_tree_prunes_most_candidate_pairs():
    points = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    leaves = VantagePointTree(points, HALF_MASKS[0], 3, 256).leaves(points)
    assert sum(len(members) ** 2 for _, members in leaves) < 0.01 * len(points) ** 2


@pytest.mark.parametrize(
    "sharding", [{"shard_rows": 300}, {"shard_rows": 50, "sample_rows": 200}]
)
def test_overlapping_shards_find_all_pairs(spark, sharding):
    points = make_clustered_points(7)
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark,
        [(point,) for point in [*signed_points, *signed_points, None]],
        "fingerprint long",
    )
    pairs_df = simhash.find_fingerprint_pairs(fingerprints_df, 3, **sharding).select(
        "low", "high"
    )
    assert to_multiset(pairs_df) == to_multiset(
        (signed_points[i], signed_points[j])
        for i, j in brute_force_near_pairs(points, 3)
    )


def test_connected_components_map_chains_and_hubs_to_min_node(spark):
    chain = random.Random(3).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, 1000 + i) for i in range(300)),
        (3001, 3000),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [(node, -150) for node in range(-149, 150)] + [(3001, 3000)]
    expected += [(node, 1000) for node in [*range(1001, 1300), 2000]]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_edge_cases_and_near_duplicate_chains_match_brute_force(spark, either_size):
    records = EDGE_CASE_ROWS + make_near_duplicates()
    result_rows = simhash.find_near_duplicates(
        make_documents_df(spark, records), shard_rows=8
    ).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result_rows
    ]
    assert to_multiset(unsigned_rows) == to_multiset(
        reference_connected_components(records)
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    text = f"{'a b c ' * 12_000}{random_text(5, 40_000, vocabulary=2)}"
    fingerprint = (
        make_documents_df(spark, [(1, text)])
        .select(simhash.fingerprint(col("text")))
        .first()[0]
    )
    assert fingerprint % 2**64 == reference_simhash(text)


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark, either_size):
    records = EDGE_CASE_ROWS + make_near_duplicates()
    docs_df = make_documents_df(spark, records)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        (fingerprint, min_id)
        for doc_id, fingerprint, min_id in reference_connected_components(records)
        if doc_id == min_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (min_id,) for _, min_id in representatives
    )


def test_empty_input_has_no_components(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_returns_hex_fingerprints(spark):
    expected = reference_connected_components(
        sample_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    result_df = queries.simhash_components(spark, get_data_dir("sf0.001"))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in expected
    )
