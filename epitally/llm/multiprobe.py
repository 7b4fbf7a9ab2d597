"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007).

Each hash table quantizes several Gaussian projections into slots, and a bucket combines one slot per
projection. A neighbour outside the query's bucket has most likely crossed the slot boundaries
closest to the query, so buckets are probed in order of the summed squared distances to the
boundaries crossed.
"""

import heapq
from collections.abc import Iterator

import numpy as np

from epitally.llm.arrays import concat_ranges

NUM_TABLES = 32

_PROBES_PER_TABLE = 128
_PROJECTION_CHOICES = (20, 16, 12, 10, 8, 6, 4, 2)
_WIDTH_PER_DISTANCE = 2.5
_VECTOR_BATCH_SIZE = 4096
_QUERY_BATCH_SIZE = 64
# Cost of reranking one candidate, relative to one bucket lookup.
_RERANK_COST = 3


class LshHashes:
    """The hash functions for all tables and the total number of probes per query."""

    def __init__(self, dimensions: int, num_projections: int, width: float):
        rng = np.random.default_rng(num_projections)
        self.probes = NUM_TABLES * _PROBES_PER_TABLE
        self._directions = (
            rng.normal(size=(dimensions, NUM_TABLES * num_projections)) / width
        )
        self._shifts = rng.random((NUM_TABLES, num_projections))
        self._factors = rng.integers(2**63, size=(NUM_TABLES, num_projections))
        self._table_keys = rng.integers(2**63, size=NUM_TABLES)
        self._perturbations = _perturbations(num_projections)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket key of each unit vector in each table."""
        batch_starts = range(0, len(unit_vectors), _VECTOR_BATCH_SIZE)
        return np.vstack(
            [
                self._located(unit_vectors[i : i + _VECTOR_BATCH_SIZE])[0]
                for i in batch_starts
            ]
        )

    def visits(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's probe sequence across all tables, most promising bucket first."""
        key_deltas = np.hstack([-self._factors, self._factors])[None]
        for start in range(0, len(unit_vectors), _QUERY_BATCH_SIZE):
            keys, slot_offsets = self._located(
                unit_vectors[start : start + _QUERY_BATCH_SIZE]
            )
            boundary_distances = np.concatenate(
                [slot_offsets, 1 - slot_offsets], axis=2
            )
            sort_idx = np.argsort(boundary_distances, axis=2)
            costs = (
                np.take_along_axis(boundary_distances, sort_idx, 2) ** 2
                @ self._perturbations
            )
            probe_keys = (
                keys[..., None]
                + np.take_along_axis(key_deltas, sort_idx, 2) @ self._perturbations
            )
            for buckets, cost in zip(probe_keys, costs):
                yield buckets.ravel()[np.argsort(cost, axis=None)[: self.probes]]

    def _located(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket keys and each projection's fractional offset within its slot."""
        projected = (unit_vectors @ self._directions).reshape(
            -1, *self._shifts.shape
        ) + self._shifts
        slots = np.floor(projected)
        keys = (slots.astype(np.int64) * self._factors).sum(axis=2) + self._table_keys
        return keys, projected - slots


class LshIndex:
    """An index of unit vectors by bucket key."""

    def __init__(self, hashes: LshHashes, unit_vectors: np.ndarray):
        keys = hashes.buckets(unit_vectors).ravel()
        sort_idx = np.argsort(keys)
        self._keys = keys[sort_idx]
        self._rows = sort_idx // NUM_TABLES
        self._size = len(unit_vectors)

    def candidates(self, buckets: np.ndarray) -> np.ndarray:
        """Return the distinct row indices found in any of the buckets."""
        buckets = np.sort(buckets)
        bounds = (
            np.searchsorted(self._keys, buckets, side) for side in ("left", "right")
        )
        is_candidate = np.zeros(self._size, bool)
        is_candidate[self._rows[concat_ranges(*bounds)]] = True
        return np.flatnonzero(is_candidate)


def tune_lsh(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    shard_sample: np.ndarray,
    shard_rows: float,
    recall: float,
) -> LshHashes | None:
    """Return the lowest-cost hashes that reach ``recall`` on the queries' true ``neighbours``.

    All vectors must have unit length. ``shard_sample`` represents the other vectors in a shard.
    Returns None if no configuration reaches the target recall.
    """
    differences = np.vstack(
        [
            query_neighbours - query
            for query, query_neighbours in zip(queries, neighbours)
        ]
    )
    radius = np.quantile(np.linalg.norm(differences, axis=1), recall)
    width = _WIDTH_PER_DISTANCE * max(radius, 1e-3)
    best_hashes, best_cost = None, np.inf
    for num_projections in _PROJECTION_CHOICES:
        hashes = LshHashes(queries.shape[1], num_projections, width)
        first_hit_ranks = [
            np.flatnonzero(np.isin(probe_sequence, buckets)).min(initial=hashes.probes)
            for probe_sequence, query_neighbours in zip(
                hashes.visits(queries), neighbours
            )
            for buckets in hashes.buckets(query_neighbours)
        ]
        cutoff_rank = np.quantile(first_hit_ranks, recall, method="higher")
        if cutoff_rank < hashes.probes:
            hashes.probes = max(NUM_TABLES, int(cutoff_rank) + 1)
            index = LshIndex(hashes, shard_sample)
            candidate_counts = [
                len(index.candidates(probes))
                for probes in hashes.visits(queries[:_QUERY_BATCH_SIZE])
            ]
            cost = hashes.probes + _RERANK_COST * shard_rows * np.mean(
                candidate_counts
            ) / len(shard_sample)
            if cost < best_cost:
                best_hashes, best_cost = hashes, cost
    return best_hashes


def _perturbations(num_projections: int) -> np.ndarray:
    """Return the most likely perturbation sets as 0/1 columns over slot boundaries, nearest first.

    The two boundaries of a slot have mirrored positions in that order and never appear in one set.
    """
    num_boundaries = 2 * num_projections
    heap, selected = [(1, (0,))], [()]
    while heap and len(selected) < _PROBES_PER_TABLE:
        _, perturbation = heapq.heappop(heap)
        if not any(
            num_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            selected.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < num_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum((b + 1) * (b + 2) // 2 for b in successor), successor)
                )
    return np.array(
        [
            [boundary in perturbation for perturbation in selected]
            for boundary in range(num_boundaries)
        ],
        np.int64,
    )
