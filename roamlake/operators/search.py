"""Multi-source breadth-first search (BFS) with no depth limit.

Each hop runs as one Spark job. A few hops cover most of a social graph, but long chains of nodes may remain.
In a long-running search, the unvisited nodes are split into connected components. Each component within a
size limit is then searched locally in a single task instead of with one job per hop.
"""

from __future__ import annotations

import itertools
import sys
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.operators.components import connected_components
from roamlake.operators.graph import messaging
from roamlake.operators.pairs import to_bidirectional_edges
from roamlake.operators.ranking import most_frequent
from roamlake.scratch import materialize, new_scratch_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REACHED_SCHEMA = "node bigint, label bigint, hops int"
HOPS_BETWEEN_LOCAL_SEARCHES = 16
MAX_COMPONENT_EDGES = 200_000


def propagate_labels_bfs(
    edges: DataFrame,
    seeds: DataFrame,
    by_majority: bool,
    local_search_interval: int = HOPS_BETWEEN_LOCAL_SEARCHES,
) -> DataFrame:
    """Propagate labels from ``seeds`` (``node``, ``label``) through an undirected graph using BFS.

    Returns each reached ``node``, its ``label`` and its distance from the seeds in ``hops``. A node takes the
    lowest label among its neighbours one hop closer to the seeds. With ``by_majority``, it takes their most
    frequent label instead, breaking ties by lowest label.
    """
    spark = edges.sparkSession
    reached_dir = new_scratch_path(edges.sparkSession, "reached")
    adjacency = materialize(to_bidirectional_edges(edges))
    batch_ids = itertools.count()

    def read_reached(path: str) -> DataFrame:
        return spark.read.schema(REACHED_SCHEMA).parquet(path, recursiveFileLookup=True)

    def write_reached(nodes: DataFrame) -> DataFrame:
        path = f"{reached_dir}/{next(batch_ids)}"
        nodes.write.parquet(path)
        return read_reached(path).drop("hops")

    with messaging(adjacency) as send_messages:
        frontier = previous = write_reached(seeds.withColumn("hops", F.lit(0)))
        for hops in itertools.count(1):
            if frontier.isEmpty():
                return read_reached(reached_dir)
            if hops % local_search_interval == 0:
                previous = previous.union(
                    write_reached(
                        _search_small_components(
                            adjacency, read_reached(reached_dir), hops, by_majority
                        )
                    )
                )
            if by_majority:
                candidates = most_frequent(send_messages(frontier), ["node"], "label")
            else:
                candidates = (
                    send_messages(frontier)
                    .groupBy("node")
                    .agg(F.min("label").alias("label"))
                )
            # In an undirected graph, the frontier's visited neighbours are all in the current or previous frontier.
            unvisited = candidates.join(frontier.union(previous), "node", "left_anti")
            frontier, previous = (
                write_reached(unvisited.withColumn("hops", F.lit(hops))),
                frontier,
            )


def _search_small_components(
    edges: DataFrame, reached: DataFrame, next_hop: int, by_majority: bool
) -> DataFrame:
    """Complete the BFS for connected components of unreached nodes with at most ``MAX_COMPONENT_EDGES`` edges."""
    edges_to_unreached = materialize(
        edges.join(reached.select(F.col("node").alias("dst")), "dst", "left_anti").join(
            reached.select(F.col("node").alias("src"), "label"), "src", "left"
        )
    )
    components = connected_components(
        edges_to_unreached.filter("label IS NULL AND src < dst").select("src", "dst")
    )
    component_edges = edges_to_unreached.join(
        components.withColumnRenamed("node", "dst"), "dst"
    )
    small_components = (
        component_edges.groupBy("component")
        .agg(F.count("*").alias("links"), F.count("label").alias("entrances"))
        .filter((F.col("links") <= MAX_COMPONENT_EDGES) & (F.col("entrances") > 0))
    )
    return (
        materialize(component_edges.join(small_components, "component", "left_semi"))
        .groupBy("component")
        .applyInArrow(
            lambda component: _search_component(component, next_hop, by_majority),
            REACHED_SCHEMA,
        )
    )


def _search_component(edges: pa.Table, next_hop: int, by_majority: bool) -> pa.Table:
    """Run an in-memory BFS over the edges ending in one component. Edges from reached nodes carry their ``label``."""
    neighbours, frontier, visited = defaultdict(list), {}, {}
    for edge in edges.to_pylist():
        neighbours[edge["src"]].append(edge["dst"])
        if edge["label"] is not None:
            frontier[edge["src"]] = edge["label"]

    def select_label(counts: Counter) -> int:
        return min(
            counts, key=lambda label: (-counts[label] if by_majority else 0, label)
        )

    for hops in itertools.count(next_hop):
        label_counts = defaultdict(Counter)
        for node, label in frontier.items():
            for neighbour in neighbours[node]:
                label_counts[neighbour][label] += 1
        frontier = {
            node: select_label(counts)
            for node, counts in label_counts.items()
            if node not in visited
        }
        if not frontier:
            break
        visited.update(
            {
                node: {"node": node, "label": label, "hops": hops}
                for node, label in frontier.items()
            }
        )
    schema = pa.schema({"node": pa.int64(), "label": pa.int64(), "hops": pa.int32()})
    return pa.Table.from_pylist(list(visited.values()), schema)
