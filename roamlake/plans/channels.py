"""Channel audience analytics. Every function expects a materialized, deduplicated ``subscribers`` table."""

from __future__ import annotations

import functools
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.operators.pairs import PAIR_KEYS
from roamlake.operators.ranking import first_per_group, top_per_group
from roamlake.operators.sets import find_common_items, find_similar_sets
from roamlake.plans.contacts import with_contact_flag
from roamlake.scratch import materialize


def count_subscribers(subscribers: DataFrame) -> DataFrame:
    return subscribers.groupBy("channel_id").agg(F.count("*").alias("subscribers"))


def count_channel_pairs(subscribers: DataFrame, contact_pairs: DataFrame) -> DataFrame:
    """Count each channel's subscriber pairs and how many of them are in ``contact_pairs``.

    Starting from the contacts and finding their shared channels avoids enumerating all subscriber pairs.
    """
    contact_counts = (
        find_common_items(contact_pairs, PAIR_KEYS, subscribers, "user_id")
        .groupBy("channel_id")
        .count()
    )
    return (
        count_subscribers(subscribers)
        .join(contact_counts, "channel_id", "left")
        .select(
            "channel_id",
            "subscribers",
            F.expr("subscribers * (subscribers - 1) div 2").alias("pairs"),
            F.zeroifnull("count").alias("contact_pairs"),
        )
        .withColumn("non_contact_pairs", F.col("pairs") - F.col("contact_pairs"))
    )


def find_similar_subscribers(
    subscribers: DataFrame,
    contact_pairs: DataFrame,
    min_jaccard: Fraction = Fraction(1, 2),
    min_shared: int = 3,
) -> DataFrame:
    """Find all user pairs with similar channel sets by Jaccard similarity, regardless of location."""
    pairs = find_similar_sets(
        subscribers.select("user_id", "channel_id"), min_jaccard, min_shared
    )
    user_pairs = pairs.select("left", "right", "shared", "jaccard").toDF(
        *PAIR_KEYS, "shared_channels", "jaccard"
    )
    return with_contact_flag(user_pairs, contact_pairs)


def find_overlapping_channels(
    subscribers: DataFrame, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find channel pairs with similar subscriber sets by Jaccard similarity.

    Users follow few channels, so the filtered exact join is cheaper than computing hundreds of MinHash values
    per subscription. ``similarity_estimate`` is therefore exact.
    """
    return find_similar_sets(
        subscribers.select("channel_id", "user_id"), min_jaccard
    ).select(
        F.col("left").alias("channel_left"),
        F.col("right").alias("channel_right"),
        F.col("jaccard").alias("similarity_estimate"),
        F.col("left_size").alias("left_subscribers"),
        F.col("right_size").alias("right_subscribers"),
    )


def _count_zone_users(locations: DataFrame) -> DataFrame:
    return locations.groupBy("zone_id").agg(F.count("*").alias("zone_users"))


def get_top_channels(
    subscribers: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each zone's top channels by reach; ``lift`` is the ratio of zone reach to overall reach."""
    user_zones = locations.select("user_id", "zone_id")
    counts = (
        subscribers.join(user_zones, "user_id")
        .groupBy("zone_id", "channel_id")
        .agg(F.count("*").alias("subscribers"))
        .withColumn(
            "everywhere", F.sum("subscribers").over(Window.partitionBy("channel_id"))
        )
    )
    ranked = top_per_group(
        counts,
        ["zone_id"],
        [F.col("subscribers").desc(), "channel_id"],
        top_n,
        "channel_rank",
    )
    reach = F.col("subscribers") / F.col("zone_users")
    overall_reach = F.col("everywhere") / user_zones.agg(F.count("*")).scalar()
    return ranked.join(_count_zone_users(locations), "zone_id").select(
        "zone_id",
        "channel_rank",
        "channel_id",
        "subscribers",
        reach.alias("reach"),
        (reach / overall_reach).alias("lift"),
    )


def build_campaign_plan(
    subscribers: DataFrame, locations: DataFrame, max_channels: int = 5
) -> DataFrame:
    """Select the channels to advertise in for each zone by greedy maximum coverage of its users.

    The largest channels overlap heavily, so each iteration picks the channel with the most users not yet reached.
    This is a (1 - 1/e)-approximation of the optimum (Nemhauser et al., 1978). All zones are processed together.
    """
    uncovered = subscribers.join(locations.select("user_id", "zone_id"), "user_id")
    picks = []
    for pick_no in range(1, max_channels + 1):
        uncovered = materialize(uncovered)
        gains = uncovered.groupBy("zone_id", "channel_id").agg(
            F.count("*").alias("new_users")
        )
        best = materialize(
            first_per_group(gains, ["zone_id"], [-F.col("new_users"), "channel_id"])
        )
        picks.append(
            best.select(
                "zone_id", F.lit(pick_no).alias("pick_no"), "channel_id", "new_users"
            )
        )
        uncovered = uncovered.join(
            uncovered.join(best, ["zone_id", "channel_id"], "left_semi"),
            "user_id",
            "left_anti",
        )
    cumulative_users = F.sum("new_users").over(
        Window.partitionBy("zone_id").orderBy("pick_no")
    )
    return (
        functools.reduce(DataFrame.union, picks)
        .join(_count_zone_users(locations), "zone_id")
        .withColumn("reach", cumulative_users / F.col("zone_users"))
        .drop("zone_users")
    )
