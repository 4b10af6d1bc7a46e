"""Brute-force, in-memory reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np


def pairwise_distances_km(points, other_points) -> np.ndarray:
    """Return the great-circle distance matrix between the (lat, lon) pairs in ``points`` and ``other_points``."""
    (lat, lon), (other_lat, other_lon) = (
        np.array(points).T[:, :, None],
        np.array(other_points).T[:, None, :],
    )
    lat_term, lon_term = (
        np.sin(np.radians(delta) / 2) ** 2
        for delta in (other_lat - lat, other_lon - lon)
    )
    haversine = (
        lat_term + np.cos(np.radians(lat)) * np.cos(np.radians(other_lat)) * lon_term
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def most_frequent(values: Iterable):
    """Return the most frequent value other than ``None``, breaking ties by the lowest value."""
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def build_adjacency(edges: Iterable[tuple]) -> dict[int, set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def multi_source_bfs(
    edges: Iterable[tuple], seeds: dict, choose_label: Callable
) -> dict[int, tuple]:
    """Return the label and hop count of each node reached by breadth-first search from the labelled ``seeds``."""
    neighbours, visited, frontier = build_adjacency(edges), {}, seeds
    for hops in itertools.count():
        visited |= {node: (label, hops) for node, label in frontier.items()}
        unvisited = {
            neighbour
            for node in frontier
            for neighbour in neighbours[node]
            if neighbour not in visited
        }
        frontier = {
            node: choose_label(
                frontier[src] for src in neighbours[node] if src in frontier
            )
            for node in unvisited
        }
        if not frontier:
            return visited


def components(nodes: Iterable[int], edges: list[tuple]) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component."""
    component_ids = {}
    for node in sorted(nodes):
        if node not in component_ids:
            component_ids |= dict.fromkeys(
                multi_source_bfs(edges, {node: node}, min), node
            )
    return component_ids


def page_rank(weighted_edges: list[tuple], iterations: int = 20) -> dict[int, float]:
    nodes = sorted({node for src, dst, _ in weighted_edges for node in (src, dst)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in weighted_edges:
        adjacency[nodes.index(src), nodes.index(dst)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    return dict(zip(nodes, scores))


def propagate_labels(edges: list[tuple], iterations: int = 10) -> dict[int, int]:
    adjacency = build_adjacency(edges)
    labels = {node: node for node in adjacency}
    for _ in range(iterations):
        labels = {
            node: most_frequent(labels[src] for src in [node, *neighbours])
            for node, neighbours in adjacency.items()
        }
    return labels


def dense_areas(
    keys: list[int], points: list[tuple], km: float, min_neighbours: int
) -> list[tuple]:
    """Return (key, is core point, cluster ID) for each point."""
    within_radius = pairwise_distances_km(points, points) <= km
    is_core = within_radius.sum(axis=1) > min_neighbours
    core_edges = [
        (keys[i], keys[j])
        for i, j in np.argwhere(within_radius & is_core & is_core[:, None])
    ]
    cluster_ids = components(itertools.compress(keys, is_core), core_edges)
    return [
        (
            key,
            bool(core),
            min(
                (
                    cluster_ids[core_key]
                    for core_key in itertools.compress(keys, is_near & is_core)
                ),
                default=None,
            ),
        )
        for key, core, is_near in zip(keys, is_core, within_radius)
    ]


def nearest_centroid_indexes(points, centroids) -> np.ndarray:
    """Return the index of each point's nearest centroid. Ties within a micrometre resolve to the lowest index."""
    distances = pairwise_distances_km(points, centroids)
    return (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)


def fit_kmeans(points, centroids, iterations: int = 10) -> np.ndarray:
    lat, lon = np.radians(points).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    centroids = np.array(centroids)
    for _ in range(iterations):
        assignments = nearest_centroid_indexes(points, centroids)
        for index in set(assignments):
            x, y, z = vectors[assignments == index].sum(axis=0)
            centroids[index] = np.degrees(
                [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
            )
    return centroids


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
