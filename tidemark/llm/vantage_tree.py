"""A vantage-point tree (Yianilos 1993) over 64-bit fingerprints, with vectorized batch queries.

Each node splits its points at their median Hamming distance from a vantage point. By the triangle
inequality, a query's distance to the split boundary is a lower bound on its distance to any point
on the other side.

Distances between full fingerprints concentrate around 32, so a single bound prunes little. Each
level therefore measures distance on a disjoint block of bits, which makes the bounds of all crossed
boundaries additive. A branch is pruned once their sum exceeds the query's distance budget.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Leaf IDs are encoded as (node index within the level) * _LEVELS + depth.
_LEVELS = 128
_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 1024


def level_masks(n_points: int) -> list[int]:
    """Return the widest disjoint bit masks that provide enough levels for ``n_points``."""
    width = 64 // max(n_points.bit_length(), 1)
    return [(((1 << width) - 1) << shift) % (1 << 64) for shift in range(0, 64, width)]


def leaf_depth(leaf_id: int) -> int:
    """Return the depth encoded in a leaf ID."""
    return leaf_id % _LEVELS


class _Level(NamedTuple):
    """One tree level: each node's vantage point, radius and inner child index (-1 for a leaf)."""

    mask: np.uint64
    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray


class VantageTree:
    """Splits ``points``, one level per mask, until no node holds more than ``leaf_size``."""

    def __init__(
        self,
        points: np.ndarray,
        masks: Sequence[int],
        leaf_size: float,
        max_distance: int,
    ):
        self.max_distance, self.levels = max_distance, []
        nodes = np.zeros(len(points), np.int64)
        n_nodes = 1
        for mask in map(np.uint64, masks):
            sizes = np.bincount(nodes, minlength=n_nodes)
            should_split = sizes > leaf_size
            if not should_split.any():
                break
            vantage = np.zeros(n_nodes, np.uint64)
            np.maximum.at(vantage, nodes, points)
            distances = np.bitwise_count((points ^ vantage[nodes]) & mask)
            bins = int(mask).bit_count() + 1
            histograms = np.bincount(nodes * bins + distances, minlength=n_nodes * bins)
            cum_counts = histograms.reshape(n_nodes, bins).cumsum(axis=1)[:, :-1]
            radius = (
                np.abs(2 * cum_counts - sizes[:, None]).argmin(axis=1).astype(np.int8)
            )
            inner = np.where(should_split, 2 * should_split.cumsum() - 2, -1)
            self.levels.append(_Level(mask, vantage, radius, inner))
            children = inner[nodes] + (distances > radius[nodes])
            active = should_split[nodes]
            points = points[active]
            nodes = children[active]
            n_nodes = 2 * int(should_split.sum())

    def route(
        self, points: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, leaf ID and remaining distance budget for every leaf visit.

        A point with its full budget has not crossed a boundary yet, and its first crossing can only
        be inward. So for two nearby points in different leaves, exactly one visits the other's leaf.
        """
        idx = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        budgets = np.full(len(points), budget, np.int8)
        visits = []
        for depth, level in enumerate(self.levels):
            if (is_leaf := level.inner[nodes] < 0).any():
                visits.append(
                    (idx[is_leaf], nodes[is_leaf] * _LEVELS + depth, budgets[is_leaf])
                )
                idx = idx[~is_leaf]
                nodes = nodes[~is_leaf]
                budgets = budgets[~is_leaf]
            distances = np.bitwise_count(
                (points[idx] ^ level.vantage[nodes]) & level.mask
            )
            margin = distances.view(np.int8) - level.radius[nodes]
            outside = margin > 0
            remaining = budgets - np.maximum(margin, 1 - margin)
            crossing = np.flatnonzero(
                (remaining >= 0) & (outside | (budgets < self.max_distance))
            )
            nodes = level.inner[nodes] + outside
            idx = np.append(idx, idx[crossing])
            budgets = np.append(budgets, remaining[crossing])
            nodes = np.append(nodes, nodes[crossing] ^ 1)
        visits.append((idx, nodes * _LEVELS + len(self.levels), budgets))
        return tuple(map(np.concatenate, zip(*visits)))


class NeighbourSearch:
    """Indexes ``points`` in a tree with small leaves to find neighbours within ``max_distance``."""

    def __init__(self, points: np.ndarray, masks: Sequence[int], max_distance: int):
        self.tree = VantageTree(points, masks, _LEAF_SIZE, max_distance)
        point_idx, leaves, _ = self.tree.route(points, 0)
        order = np.argsort(leaves)
        self.points = points[point_idx[order]]
        self.leaves = leaves[order]

    def pairs(
        self, queries: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of neighbour pairs as indices into ``queries`` and ``self.points``."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_idx, leaves, _ = self.tree.route(
                queries[start : start + _QUERY_BATCH_SIZE], budget
            )
            query_idx += start
            point_idx = self.leaves.searchsorted(leaves)
            stop = self.leaves.searchsorted(leaves, "right")
            while len(active := np.flatnonzero(point_idx < stop)):
                query_idx = query_idx[active]
                point_idx = point_idx[active]
                stop = stop[active]
                is_match = (
                    np.bitwise_count(queries[query_idx] ^ self.points[point_idx])
                    <= self.tree.max_distance
                )
                if is_match.any():
                    yield query_idx[is_match], point_idx[is_match]
                point_idx += 1
