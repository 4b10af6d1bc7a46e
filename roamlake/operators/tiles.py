"""Vectorized NumPy routines that nearest-neighbour join tasks run on each batch.

Tiles are the leaves of a complete k-d tree over unit vectors. Nodes are numbered from 1, and node ``n`` has
children ``2n`` and ``2n + 1``. Distances are Euclidean (chord) distances between unit vectors.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from roamlake.functions.geo import AXES

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances within this tolerance (0.1 micrometres) may be ties; all such candidates are kept for Spark to rank.
DISTANCE_TOLERANCE = 1.6e-14
DISTANCES_PER_BLOCK = 250_000


def to_vectors(batch: pa.Table | pa.RecordBatch, prefix: str = "") -> np.ndarray:
    return np.column_stack([batch[prefix + axis].to_numpy() for axis in AXES])


@dataclass(frozen=True)
class TileSplits:
    """Splitting planes that partition space into ``2 ** depth`` tiles with roughly equal sample counts."""

    depth: int
    axis: np.ndarray
    offset: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> TileSplits:
        axis = np.zeros(2**depth, dtype=int)
        offset = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axis[node] = np.ptp(points, axis=0).argmax()
                offset[node] = np.median(points[:, axis[node]])
            is_above = points[:, axis[node]] > offset[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_above],
                points[is_above],
            )
        return cls(depth, axis, offset)

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's tile and its clearance, a lower bound on the distance to any other tile."""
        node = np.ones(len(points), dtype=np.int64)
        point_idx = np.arange(len(points))
        clearance = np.full(len(points), np.inf)
        for _ in range(self.depth):
            signed_dist = points[point_idx, self.axis[node]] - self.offset[node]
            node = 2 * node + (signed_dist > 0)
            clearance = np.minimum(clearance, np.abs(signed_dist))
        return node, clearance - DISTANCE_TOLERANCE


@dataclass(frozen=True)
class BoundingBoxTree:
    """The count and bounding box of the targets under each k-d tree node."""

    depth: int
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_tiles(cls, tiles: pa.Table, depth: int) -> BoundingBoxTree:
        """Build the tree from one row per non-empty ``tile`` with its ``size`` and ``low_`` and ``high_`` corners."""
        num_nodes = 2 ** (depth + 1)
        leaf_ids = tiles["tile"].to_numpy()
        size = np.zeros(num_nodes)
        low = np.full((num_nodes, 3), np.inf)
        high = np.full((num_nodes, 3), -np.inf)
        for level in range(depth + 1):
            np.add.at(size, leaf_ids >> level, tiles["size"].to_numpy())
            np.minimum.at(low, leaf_ids >> level, to_vectors(tiles, "low_"))
            np.maximum.at(high, leaf_ids >> level, to_vectors(tiles, "high_"))
        return cls(depth, size, low, high)

    def tiles_in_reach(
        self, points: np.ndarray, search_radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, tile) pairs where the tile may contain one of the point's ``k`` nearest targets.

        ``search_radius`` is an upper bound on the distance to each point's k-th nearest target. It is tightened
        using the farthest corner of any bounding box that contains at least ``k`` targets.
        """
        search_radius = search_radius.copy()
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            point_idx = np.concatenate([point_idx, point_idx])
            node = np.concatenate([2 * node, 2 * node + 1])
            below = self.low[node] - points[point_idx]
            above = points[point_idx] - self.high[node]
            min_dist = np.linalg.norm(np.maximum(np.maximum(below, above), 0), axis=1)
            max_dist = np.linalg.norm(np.minimum(below, above), axis=1)
            np.minimum.at(
                search_radius,
                point_idx,
                np.where(self.size[node] >= k, max_dist, np.inf),
            )
            is_candidate = (self.size[node] > 0) & (
                min_dist <= search_radius[point_idx] + DISTANCE_TOLERANCE
            )
            point_idx = point_idx[is_candidate]
            node = node[is_candidate]
        return point_idx, node


def find_closest_targets(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's ``k`` nearest targets, including ties.

    Returns point and target indexes, sorted by point, and an upper bound on each point's distance to its
    k-th nearest target. The bound is infinite if there are fewer than ``k`` targets.
    """
    # Centre the coordinates on the tile to keep the matrix product numerically precise at the tile's scale.
    centre = np.median(targets, axis=0)
    points = points - centre
    targets = targets - centre
    point_sq_norms = (points**2).sum(axis=1)
    target_sq_norms = (targets**2).sum(axis=1)
    kth_idx = min(k, len(targets)) - 1
    block_size = max(1, DISTANCES_PER_BLOCK // len(targets))
    matches = []
    search_radius = np.full(len(points), np.inf)
    for start in range(0, len(points), block_size):
        block = slice(start, start + block_size)
        scores = points[block] @ (-2 * targets.T)
        scores += target_sq_norms
        kth_score = (
            np.partition(scores, kth_idx, axis=1)[:, kth_idx]
            if kth_idx
            else scores.min(axis=1)
        )
        scale = np.sqrt(np.maximum(kth_score + point_sq_norms[block], 0)) + np.sqrt(
            point_sq_norms[block]
        )
        threshold = kth_score + DISTANCE_TOLERANCE * (2 * scale + DISTANCE_TOLERANCE)
        matches.append(
            np.flatnonzero(scores <= threshold[:, None]) + start * len(targets)
        )
        if len(targets) >= k:
            search_radius[block] = np.sqrt(threshold + point_sq_norms[block])
    point_idx, target_idx = np.divmod(np.concatenate(matches), len(targets))
    return point_idx, target_idx, search_radius
