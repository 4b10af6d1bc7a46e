"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration contracts every node with its neighbours and picks a pseudo-random member as the
representative. This removes a constant fraction of the nodes, so the iteration count is logarithmic regardless
of graph diameter. Each task also merges any other nodes that are connected by its local edges.
"""

from __future__ import annotations

import functools
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.operators.pairs import to_bidirectional_edges
from roamlake.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def _merge_chunk(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Run union-find on one chunk, returning each node's ``root`` and flagging its edge sources with ``is_source``."""
    nodes, endpoints = np.unique(
        edges[["src", "dst"]].to_numpy().ravel(), return_inverse=True
    )
    permutation = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes, (src, dst) = (
        nodes[permutation],
        np.argsort(permutation)[endpoints].reshape(-1, 2).T,
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_source = np.bincount(src, minlength=len(nodes)) > 0
    return pd.DataFrame({"node": nodes, "root": nodes[root], "is_source": is_source})


def _merge_partition(
    batches: Iterator[pd.DataFrame], seed: int, chunk_edges: int
) -> Iterator[pd.DataFrame]:
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield _merge_chunk(pd.concat(chunk), seed)
            chunk = []
    if chunk:
        yield _merge_chunk(pd.concat(chunk), seed)


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by one of its nodes.

    ``edges`` has two bigint columns. The edges of a high-degree node may be split across tasks, in which case
    the resulting roots are merged in the next iteration.
    """
    mappings = []
    for seed in itertools.count():
        merge = functools.partial(_merge_partition, seed=seed, chunk_edges=chunk_edges)
        # Chunking depends on row order, so materialize the roots before using them as a shuffle key.
        roots = materialize(
            to_bidirectional_edges(edges.distinct())
            .hint("rebalance", "src")
            .mapInPandas(merge, "node bigint, root bigint, is_source boolean")
        )
        canonical_root = F.min(F.when(F.col("is_source"), F.col("root")))
        mappings.append(roots.groupBy("node").agg(canonical_root.alias("component")))
        # A node has at most one row per chunk.
        edges = materialize(
            roots.select(
                "root", canonical_root.over(Window.partitionBy("node")).alias("own")
            )
            .where(F.col("root") != F.col("own"))
            .select(
                F.least("root", "own").alias("src"),
                F.greatest("root", "own").alias("dst"),
            )
        )
        if edges.isEmpty():
            break
    labels = materialize(mappings.pop())
    for mapping in reversed(mappings):
        merged = mapping.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = materialize(
            merged.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return labels
