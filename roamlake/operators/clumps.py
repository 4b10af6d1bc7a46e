"""Vectorized audience counts for one block of places, computed within a single task.

The sites (place positions) of a cell are split recursively, as in a k-d tree. If a node's bounding box is fully in or
fully out of range of each of a user's points, the user is counted once for the whole node. Only users with a partial
overlap are passed to its children. At the leaves, the sites in range of a point are encoded as a bitmask.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNT_COLUMNS = ("events", "users", "returning_users")
MASK_BITS = 64
POINTS_PER_BATCH = 1_024


def count_points_in_block(
    user_points: pa.Table, sites: pa.Table, limit: float, leaf_size: int
) -> pa.Table:
    """Return the ``COUNT_COLUMNS`` for sites with points in the same ``cell`` within the squared chord ``limit``."""
    cell, user, events = (
        user_points[name].to_numpy() for name in ("cell", "user_id", "events")
    )
    first_day, last_day = (
        user_points[name].cast(pa.int32()).to_numpy()
        for name in ("first_day", "last_day")
    )
    # A point that spans several days gets a second row for its last day, with zero events.
    multi_day = np.flatnonzero(first_day < last_day)
    idx = np.concatenate([np.arange(len(cell)), multi_day])
    activity = np.stack(
        [
            user[idx],
            np.concatenate([first_day, last_day[multi_day]]),
            np.pad(events, (0, len(multi_day))),
        ]
    )
    order = np.lexsort((activity[1], activity[0], cell[idx]))
    cell, points, activity = (
        cell[idx[order]],
        _to_unit_vectors(user_points)[:, idx[order]],
        activity[:, order],
    )

    sites = sites.sort_by("cell")
    site_cell = sites["cell"].to_numpy()
    targets = _to_unit_vectors(sites)
    counts = np.zeros((len(COUNT_COLUMNS), sites.num_rows), dtype=np.int64)
    for cell_id in np.intersect1d(cell, site_cell):
        rows, site_rows = (
            slice(*np.searchsorted(cells, [cell_id, cell_id + 1]))
            for cells in (cell, site_cell)
        )
        counts[:, site_rows] = _count_for_cell(
            points[:, rows], activity[:, rows], targets[:, site_rows], limit, leaf_size
        )
    return pa.table(
        {"lat": sites["lat"], "lon": sites["lon"], **dict(zip(COUNT_COLUMNS, counts))}
    ).filter(counts[1] > 0)


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    phi, lam = (np.radians(table[name].to_numpy()) for name in ("lat", "lon"))
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", vectors, vectors)


def _changes(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _count_for_cell(
    points: np.ndarray,
    activity: np.ndarray,
    sites: np.ndarray,
    limit: float,
    leaf_size: int,
) -> np.ndarray:
    """Return a node's per-site counts. ``activity`` has each point's user, day and events, sorted by user and day."""
    counts = np.zeros((len(COUNT_COLUMNS), sites.shape[1]), dtype=np.int64)
    low = sites.min(axis=1, keepdims=True)
    high = sites.max(axis=1, keepdims=True)
    intersects_box = _squared_norms(points - points.clip(low, high)) <= limit
    if not intersects_box.any():
        return counts
    points = points.compress(intersects_box, axis=1)
    activity = activity.compress(intersects_box, axis=1)
    if sites.shape[1] <= leaf_size:
        # Move the origin to the corner of the bounding box so the matrix product stays precise at this scale.
        return _count_with_bitmasks(points - low, activity, sites - low, limit)

    user, day, events = activity
    covers_box = _squared_norms(np.maximum(points - low, high - points)) <= limit
    starts = np.flatnonzero(_changes(user))
    sizes = np.diff(starts, append=len(user))
    is_resolved = np.logical_and.reduceat(covers_box, starts)
    is_pruned = np.repeat(is_resolved, sizes)
    covering_idx = np.flatnonzero(covers_box)
    # Of a user's points that cover the whole box, all but the first and last affect only the event count.
    is_pruned[covering_idx[1:-1][user[covering_idx[:-2]] == user[covering_idx[2:]]]] = (
        True
    )
    is_returning = is_resolved & (day[starts] < day[starts + sizes - 1])
    counts += np.array(
        [[events[is_pruned].sum()], [is_resolved.sum()], [is_returning.sum()]]
    )
    points = points.compress(~is_pruned, axis=1)
    activity = activity.compress(~is_pruned, axis=1)
    order = np.argsort(sites[(high - low).argmax()])
    for child_idx in np.split(
        order, [max(len(order) // (2 * leaf_size), 1) * leaf_size]
    ):
        counts[:, child_idx] += _count_for_cell(
            points, activity, sites[:, child_idx], limit, leaf_size
        )
    return counts


def _count_with_bitmasks(
    points: np.ndarray, activity: np.ndarray, sites: np.ndarray, limit: float
) -> np.ndarray:
    user, day, events = activity
    # Each entry of ``rows @ columns`` is the limit minus the squared distance between a point and a site.
    rows = np.vstack([points, limit - _squared_norms(points), np.ones(len(user))]).T
    columns = np.zeros((5, MASK_BITS))
    columns[:, : sites.shape[1]] = np.vstack(
        [2 * sites, np.ones(sites.shape[1]), -_squared_norms(sites)]
    )
    masks = np.empty(len(user), dtype=np.uint64)
    event_counts = np.zeros(MASK_BITS)
    for start in range(0, len(user), POINTS_PER_BATCH):
        batch = slice(start, start + POINTS_PER_BATCH)
        in_range = rows[batch] @ columns >= 0
        masks[batch] = np.packbits(in_range).view(np.uint64)
        event_counts += events[batch].astype(float) @ in_range.astype(float)

    day_starts = np.flatnonzero(_changes(user) | _changes(day))
    user = user[day_starts]
    visited = np.bitwise_or.reduceat(masks, day_starts)
    revisited = np.zeros_like(visited)
    starts = np.flatnonzero(_changes(user))
    day_rank = np.arange(len(user)) - np.repeat(
        starts, np.diff(starts, append=len(user))
    )
    # Reduce each user's daily masks pairwise, accumulating the result in the user's first row.
    pending, step = np.flatnonzero(day_rank), 1
    while len(pending):
        should_merge = day_rank[pending] & step > 0
        right = pending[should_merge]
        pending = pending[~should_merge]
        revisited[right - step] |= revisited[right] | (
            visited[right - step] & visited[right]
        )
        visited[right - step] |= visited[right]
        step *= 2
    user_counts = [
        np.unpackbits(m[starts].view(np.uint8)).reshape(-1, MASK_BITS).sum(axis=0)
        for m in (visited, revisited)
    ]
    return np.array([event_counts, *user_counts], dtype=np.int64)[:, : sites.shape[1]]
