"""Iterative message-passing graph algorithms.

Node values are checkpointed to shared storage, so losing an executor means recomputing only a few iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roamlake.operators.pairs import to_bidirectional_edges
from roamlake.operators.ranking import most_frequent
from roamlake.operators.skew import lookup_join
from roamlake.scratch import materialize
from roamlake.session import get_shuffle_partitions

MIN_EDGES_PER_TASK = 50_000
ITERATIONS_PER_CHECKPOINT = 3

SendMessagesFn = Callable[[DataFrame], DataFrame]


@contextmanager
def messaging(edges: DataFrame) -> Iterator[SendMessagesFn]:
    """Partition materialized ``src`` to ``dst`` edges once and yield a function that sends messages along them.

    The function takes rows of ``node`` and values, and returns one row per outgoing edge of those nodes with
    the edge's columns, the sender's values and the receiver as ``node``. Only the values are shuffled.
    Hubs with more edges than the average partition are salted; there are fewer such hubs than partitions.
    """
    num_edges = edges.count()
    num_partitions = max(
        1,
        min(
            get_shuffle_partitions(edges.sparkSession),
            math.ceil(num_edges / MIN_EDGES_PER_TASK),
        ),
    )
    partition_size = num_edges / num_partitions
    hubs = (
        edges.groupBy("src").count().filter(F.col("count") > partition_size).collect()
        if num_partitions > 1
        else []
    )

    def num_salts(node_column: str) -> Column:
        salt_counts = [
            F.when(F.col(node_column) == hub, math.ceil(degree / partition_size))
            for hub, degree in hubs
        ]
        return F.coalesce(*salt_counts, F.lit(1))

    join_keys = ["src", "_part"]
    salted_edges = edges.withColumn("_part", F.pmod(F.hash("dst"), num_salts("src")))
    salted_edges = (
        salted_edges.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts("src") - 1))

    def send(values: DataFrame) -> DataFrame:
        senders = values.withColumnRenamed("node", "src").withColumn("_part", all_salts)
        return salted_edges.join(senders, join_keys).withColumnRenamed("dst", "node")

    try:
        yield send
    finally:
        salted_edges.unpersist()


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return the weighted PageRank ``score`` of each ``node`` after a fixed number of synchronous iterations.

    ``edges`` is a materialized table of ``src``, ``dst`` and a positive ``weight``. Scores start uniform and sum
    to 1. The scores of dangling nodes (those with no outgoing edges) are redistributed across all nodes.
    """
    nodes = materialize(
        edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    )
    num_nodes = nodes.count()
    scores = nodes.withColumn("score", F.lit(1 / max(num_nodes, 1)))
    if num_nodes == 0:
        return scores
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, ["src"]).select(
        "src", "dst", F.expr("weight / total").alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in every iteration's result.
    with messaging(
        materialize(transitions.union(nodes.select("node", "node", F.lit(0.0))))
    ) as send:
        inflow = F.sum(F.col("score") * F.col("share")).alias("inflow")
        for _ in range(iterations):
            observation = Observation()
            received = materialize(
                send(scores)
                .groupBy("node")
                .agg(inflow)
                .observe(observation, F.sum("inflow").alias("total"))
            )
            base_score = (1 - damping * observation.get["total"]) / num_nodes
            scores = received.select(
                "node", (damping * F.col("inflow") + base_score).alias("score")
            )
    return scores


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Detect communities in a materialized undirected graph by label propagation, returning ``node`` and ``label``.

    Each node starts with its own id as its label. In each synchronous iteration it takes the most frequent label
    among itself and its neighbours, breaking ties by the lowest label.
    """
    adjacency = to_bidirectional_edges(edges)
    labels = materialize(
        adjacency.select(
            F.col("src").alias("node"), F.col("src").alias("label")
        ).distinct()
    )
    with messaging(materialize(adjacency.union(labels))) as send:
        for iteration in range(1, iterations + 1):
            labels = most_frequent(send(labels), ["node"], "label")
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                labels = materialize(labels)
    return labels
