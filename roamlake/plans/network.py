"""Graph analysis of the direct-message network. Graph inputs are materialized tables of user pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.operators.components import connected_components
from roamlake.operators.graph import page_rank, propagate_labels
from roamlake.operators.pairs import PAIR_KEYS, to_bidirectional_edges
from roamlake.operators.ranking import most_frequent
from roamlake.operators.search import propagate_labels_bfs
from roamlake.operators.sets import find_common_items
from roamlake.operators.skew import lookup_join
from roamlake.plans.channels import count_subscribers
from roamlake.scratch import materialize


def _with_zone(nodes: DataFrame, locations: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node", "user_id").join(
        locations.select("user_id", "zone_id"), "user_id", "left"
    )


def count_triangles(friendships: DataFrame) -> DataFrame:
    """Compute each user's degree, triangle count and local clustering coefficient."""
    edges = to_bidirectional_edges(friendships, "friend_id", "user_id")
    triangle_counts = (
        find_common_items(friendships, PAIR_KEYS, edges, "friend_id")
        .groupBy("user_id")
        .count()
    )
    degree = F.col("degree")
    return (
        edges.groupBy("user_id")
        .agg(F.count("*").alias("degree"))
        .join(triangle_counts, "user_id", "left")
        .select("user_id", "degree", F.zeroifnull("count").alias("triangles"))
        .withColumn(
            "clustering", F.try_divide(2 * F.col("triangles"), degree * (degree - 1))
        )
    )


def find_components(users: DataFrame, friendships: DataFrame) -> DataFrame:
    """Find each user's connected component, identified by its lowest user id. Isolated users are singletons."""
    labels = connected_components(friendships)
    components = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    members = lookup_join(labels, components, ["component"]).withColumnRenamed(
        "node", "user_id"
    )
    return users.join(members, "user_id", "left").select(
        "user_id",
        F.coalesce("lowest", "user_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def compute_influence(
    contacts: DataFrame, locations: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on sender-to-recipient edges weighted by message count, and add each user's last zone."""
    directions = [
        F.expr(f"struct(user_{src} AS src, user_{dst} AS dst, {src}_sent AS weight)")
        for src, dst in (("left", "right"), ("right", "left"))
    ]
    edges = materialize(
        contacts.select(F.inline(F.array(*directions))).filter(F.col("weight") > 0)
    )
    return _with_zone(page_rank(edges, iterations), locations)


def detect_communities(
    friendships: DataFrame, locations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Detect communities by label propagation, and add each community's size and most common zone."""
    labelled = _with_zone(propagate_labels(friendships, iterations), locations)
    members = materialize(labelled.withColumnRenamed("label", "community_id"))
    top_zones = most_frequent(members, ["community_id"], "zone_id").withColumnRenamed(
        "zone_id", "community_zone_id"
    )
    sizes = members.groupBy("community_id").agg(F.count("*").alias("community_size"))
    enriched = lookup_join(
        members, sizes.join(top_zones, "community_id", "left"), ["community_id"]
    )
    return enriched.select(
        "user_id", "community_id", "community_size", "community_zone_id"
    )


def compute_hops_to_top_channel(
    users: DataFrame, friendships: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Count the friendship hops from each user to the nearest subscriber of the largest channel."""
    top_channel = (
        count_subscribers(subscribers)
        .orderBy(F.col("subscribers").desc(), "channel_id")
        .limit(1)
    )
    audience = subscribers.filter(
        F.col("channel_id") == top_channel.select("channel_id").scalar()
    )
    reached = propagate_labels_bfs(
        friendships,
        audience.select("user_id", "user_id").toDF("node", "label"),
        by_majority=False,
    )
    return users.join(
        reached.select("node", "hops", "label").toDF("user_id", "hops", "source_id"),
        "user_id",
        "left",
    )


def infer_zones(
    users: DataFrame, friendships: DataFrame, locations: DataFrame
) -> DataFrame:
    """Infer each unlocated user's zone as the most common zone among friends labelled in earlier rounds."""
    seeds = locations.select("user_id", "zone_id").dropna().toDF("node", "label")
    labelled = propagate_labels_bfs(friendships, seeds, by_majority=True)
    return users.join(
        labelled.toDF("user_id", "zone_id", "found_in_round"), "user_id", "left"
    )
