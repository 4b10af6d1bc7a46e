"""Test graph operators on worst-case topologies: very long paths and a hub with a third of the edges."""

from __future__ import annotations

import itertools
import random

import pytest

from roamlake.operators import graph
from roamlake.operators.components import connected_components
from roamlake.operators.search import propagate_labels_bfs
from tests import brute_force
from tests.builders import make_df, to_sorted_tuples

HUB = 0


def _generate_edges() -> list[tuple[int, int]]:
    rng = random.Random(3)
    path_edges = list(itertools.pairwise([HUB, *rng.sample(range(1_000, 2_000), 300)]))
    star_edges = [(HUB, leaf) for leaf in range(1, 300)]
    random_edges = {tuple(sorted(rng.sample(range(250, 600), 2))) for _ in range(300)}
    return [*path_edges, *star_edges, *sorted(random_edges), (-5, 2**62)]


EDGES = _generate_edges()
NODES = sorted({node for edge in EDGES for node in edge})


@pytest.fixture
def edges(spark, monkeypatch, configure):
    """Return the edges DataFrame, with settings that treat the graph as large so the hub is split across tasks."""
    monkeypatch.setattr(graph, "MIN_EDGES_PER_TASK", 10)
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    return make_df(spark, "src bigint, dst bigint", EDGES)


def test_connected_components_over_multiple_passes(edges):
    labels = dict(to_sorted_tuples(connected_components(edges, chunk_edges=100)))
    expected = brute_force.components(NODES, EDGES)
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_page_rank(edges):
    scores_df = graph.page_rank(
        edges.selectExpr("*", "dst % 3 + 1 AS weight"), iterations=4
    )
    expected = brute_force.page_rank(
        [(src, dst, dst % 3 + 1) for src, dst in EDGES], iterations=4
    )
    assert dict(to_sorted_tuples(scores_df)) == pytest.approx(expected, rel=1e-10)


def test_label_propagation(edges):
    assert dict(
        to_sorted_tuples(graph.propagate_labels(edges, 4))
    ) == brute_force.propagate_labels(EDGES, 4)


@pytest.mark.parametrize("by_majority", [False, True])
def test_bfs_reaches_end_of_long_path(spark, edges, by_majority):
    seeds = {node: node % 3 for node in range(7, 300, 20)}
    actual_df = propagate_labels_bfs(
        edges,
        make_df(spark, "node bigint, label bigint", seeds.items()),
        by_majority,
        3,
    )
    expected = brute_force.multi_source_bfs(
        EDGES, seeds, brute_force.most_frequent if by_majority else min
    )
    assert to_sorted_tuples(actual_df) == sorted(
        (node, *label_and_hops) for node, label_and_hops in expected.items()
    )
