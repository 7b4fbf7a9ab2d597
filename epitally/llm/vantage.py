"""Vantage-point trees that find all pairs of 64-bit fingerprints within a Hamming radius.

A node partitions its points by their distance to a vantage point. By the triangle inequality, two
points' distances to it differ by no more than the distance between them. So if the inner branch
also includes a margin beyond its boundary, every matching pair falls entirely within one branch,
and no comparisons across branches are needed.

Distances between fingerprints concentrate around their mean, so a margin of the full radius would
duplicate over a quarter of the points at each level. But a matching pair differs by at most half
the radius in one half of the bits. One tree is therefore built per half, measuring distance on
that half with half the margin. Where points are too similar in that half, a node uses all bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)

_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_MAX_LEAF_POINTS = 256
_SPLIT_TRIALS = 8
_TRIAL_SAMPLE_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 20
# A split is accepted only if it leaves at most this fraction of the pairwise comparisons.
_MAX_SPLIT_COST_RATIO = 0.95


class VantageSplit(NamedTuple):
    """A node's split: the outer branch starts past ``boundary``; the inner overlaps by ``margin``."""

    vantage: int
    mask: int
    boundary: int
    margin: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the points in the inner and outer branches."""
        distances = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.mask)
        )
        return distances <= self.boundary + self.margin, distances > self.boundary


class VantagePointTree:
    """A tree over one half of the bits. Nodes above ``leaf_size`` points are split if worthwhile."""

    def __init__(
        self, points: np.ndarray, half_mask: int, radius: int, leaf_size: float
    ):
        rng = np.random.default_rng(len(points))
        # Maps each internal node to its split and first child id. The second child has the next id.
        self._nodes: dict[int, tuple[VantageSplit, int]] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size and (
                split := _find_best_split(node_points, half_mask, radius, rng)
            ):
                first_child = 2 * len(self._nodes) + 1
                self._nodes[node] = split, first_child
                stack += enumerate(
                    (node_points[mask] for mask in split.branches(node_points)),
                    first_child,
                )

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route points through the tree and yield each leaf's id with the indices that reach it."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self._nodes:
                yield node, indices
                continue
            split, first_child = self._nodes[node]
            child_masks = enumerate(split.branches(points[indices]), first_child)
            stack += (
                (child, indices[mask]) for child, mask in child_masks if mask.any()
            )


def find_near_pairs(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of points within ``radius``, in bounded batches of shape (2, n).

    Every such pair that differs by at most half the radius in the bits of ``half_mask`` is yielded
    at least once.
    """
    buffer, n_buffered = [], 0
    for _, indices in VantagePointTree(
        points, half_mask, radius, _MAX_LEAF_POINTS
    ).leaves(points):
        leaf_points = points[indices]
        step = max(1, _PAIR_BATCH_SIZE // max(1, len(leaf_points)))
        for start in range(0, len(leaf_points), step):
            is_near = (
                np.bitwise_count(
                    leaf_points[start : start + step, None] ^ leaf_points[start:]
                )
                <= radius
            )
            pairs = np.array(np.divmod(np.flatnonzero(is_near), is_near.shape[1]))
            buffer.append(indices[start + pairs[:, pairs[0] < pairs[1]]])
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= _PAIR_BATCH_SIZE:
                yield np.hstack(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _find_best_split(
    points: np.ndarray, half_mask: int, radius: int, rng: np.random.Generator
) -> VantageSplit | None:
    """Return the sampled split that leaves the fewest comparisons, or None if none saves enough."""
    sample = (
        points
        if len(points) <= _TRIAL_SAMPLE_SIZE
        else rng.choice(points, _TRIAL_SAMPLE_SIZE)
    )
    vantages = rng.choice(sample, _SPLIT_TRIALS)
    # Also try random vantage points: a tight cluster may split better around a point outside it.
    vantages[::2] = rng.integers(_FULL_MASK, size=_SPLIT_TRIALS // 2, dtype=np.uint64)
    for mask, margin in ((half_mask, radius // 2), (_FULL_MASK, radius)):
        distances = np.bitwise_count((vantages[:, None] ^ sample) & np.uint64(mask))
        counts = np.array(
            [np.bincount(row, minlength=65 + margin) for row in distances]
        )
        cdf = counts.cumsum(axis=1) / len(sample)
        cost_ratios = cdf[:, margin:] ** 2 + (1 - cdf[:, :65]) ** 2
        trial, boundary = np.unravel_index(cost_ratios.argmin(), cost_ratios.shape)
        if cost_ratios[trial, boundary] <= _MAX_SPLIT_COST_RATIO:
            return VantageSplit(int(vantages[trial]), mask, int(boundary), margin)
    return None
