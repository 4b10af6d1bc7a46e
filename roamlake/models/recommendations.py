"""Channel recommendations from non-negative implicit ALS trained on all subscriptions.

The latent factors act as topics (Hu, Koren and Volinsky, 2008). To avoid cross joining users and channels, the exact
top-k is found from a prefix of each topic's ranked list with the threshold algorithm (Fagin, Lotem and Naor, 2003).
Candidates are scored inside tasks, so only a few rows per user are materialized regardless of search depth.
"""

from __future__ import annotations

import functools
import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.models.scoring import SCORE_TOLERANCE, top_channels
from roamlake.operators.skew import lookup_join
from roamlake.operators.timeline import Timeline, with_running_sum
from roamlake.plans.contacts import get_subscribers
from roamlake.scratch import materialize, materialize_all
from roamlake.session import get_shuffle_partitions
from roamlake.sources.folders import create_empty_df

RECOMMENDATION_SCHEMA = (
    "user_id bigint, suggestion_rank int, channel_id bigint, score double"
)
NUM_FACTORS = 16
# ALS alpha: the extra weight of a subscription relative to a channel that the user does not follow.
CONFIDENCE = 20.0
SUBSCRIPTIONS_PER_BLOCK = 1_000_000
# Channel popularity is appended as an extra factor, with a user weight just large enough to break ties.
POPULARITY_WEIGHT = 1e-6
NUM_INDEX_BUCKETS = 4_096
DEPTH_GROWTH = 4


def channel_recommendations(
    events: DataFrame, size: int = 10, topics: int = NUM_FACTORS
) -> DataFrame:
    """Recommend the top ``size`` new channels per subscriber, fewer only if no more exist. Ignores duplicate events."""
    followed = materialize(get_subscribers(events))
    if followed.isEmpty():
        return create_empty_df(events.sparkSession, RECOMMENDATION_SCHEMA)
    users, channels = _factorise(followed, topics)
    followed_by_user = followed.groupBy("user_id").agg(
        F.collect_list("channel_id").alias("followed")
    )
    ranks = (
        _rank_channels_by_topic(channels)
        .groupBy("channel_id")
        .agg(F.min("rank").alias("rank"))
    )
    # Force sort-merge joins: the planner underestimates the size of arrays and exploded rows and would broadcast them.
    users, channels = materialize_all(
        users.join(followed_by_user.hint("merge"), "user_id"),
        channels.join(ranks.hint("merge"), "channel_id"),
    )
    depth, results = DEPTH_GROWTH**2 * size, []
    while not users.isEmpty():
        top_k, unresolved_users = _top_channels_within_depth(
            users, channels, depth, size
        )
        results.append(top_k.join(unresolved_users, "user_id", "left_anti"))
        users = unresolved_users
        depth = depth * DEPTH_GROWTH
    return functools.reduce(DataFrame.union, results).select(
        "user_id", "suggestion_rank", "channel_id", "score"
    )


def _factorise(followed: DataFrame, topics: int) -> list[DataFrame]:
    """Fit ALS and return the users and the channels, each with a subscription ``count`` and latent ``factors``."""
    users, channels = materialize_all(
        _numbered(followed, "user_id", "user"),
        _numbered(followed, "channel_id", "item"),
    )
    pairs = lookup_join(
        lookup_join(followed, users, ["user_id"]),
        channels,
        ["channel_id"],
        like=followed,
    )
    n_blocks = min(
        math.ceil(followed.count() / SUBSCRIPTIONS_PER_BLOCK),
        get_shuffle_partitions(followed.sparkSession),
    )
    als = ALS(
        rank=topics, implicitPrefs=True, nonnegative=True, alpha=CONFIDENCE, seed=0
    ).setNumBlocks(n_blocks)
    model = als.fit(pairs.select("user", "item", F.lit(1.0).alias("rating")))
    factor_specs = (
        (users, "user", model.userFactors, F.lit(POPULARITY_WEIGHT)),
        (channels, "item", model.itemFactors, F.log1p("count")),
    )
    return materialize_all(
        *[
            df.join(factors.toDF(index_col, "factors"), index_col)
            .withColumn(
                "factors",
                F.array_append(
                    F.col("factors").cast("array<double>"), popularity_factor
                ),
            )
            .drop(index_col)
            for df, index_col, factors, popularity_factor in factor_specs
        ]
    )


def _numbered(followed: DataFrame, key: str, name: str) -> DataFrame:
    """Return each id with its ``count`` and a sequential index, since ALS requires 32-bit ids."""
    ids = (
        followed.groupBy(key)
        .count()
        .withColumn("place", F.pmod(F.hash(key), F.lit(NUM_INDEX_BUCKETS)))
    )
    return with_running_sum(
        ids, Timeline([], ["place", key], F.col("place")), F.lit(1), name
    ).drop("place")


def _rank_channels_by_topic(channels: DataFrame) -> DataFrame:
    """Rank the channels with a positive ``weight`` in each ``topic`` by descending weight."""
    weights = channels.select(
        "channel_id", F.posexplode("factors").alias("topic", "weight")
    ).filter("weight > 0")
    timeline = Timeline(
        ["topic"],
        ["lightness", "channel_id"],
        F.floor(F.col("lightness") * NUM_INDEX_BUCKETS),
    )
    return with_running_sum(
        weights.withColumn("lightness", -F.log("weight")), timeline, F.lit(1), "rank"
    ).drop("lightness")


def _top_channels_within_depth(
    users: DataFrame, channels: DataFrame, depth: int, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top channels among the first ``depth`` of any topic, and the users who need a deeper search.

    The maximum remaining weight in each topic gives an upper bound on the score of any lower-ranked channel.
    """
    is_candidate = F.col("rank") <= depth
    top_k = materialize(top_channels(users, channels.filter(is_candidate), size))
    max_weights = (
        channels.filter(~is_candidate)
        .select(F.posexplode("factors"))
        .groupBy("pos")
        .max("col")
        .collect()
    )
    upper_bound = sum(
        F.col("factors")[topic] * weight for topic, weight in sorted(max_weights)
    )
    is_unresolved = F.lit(bool(max_weights)) & (
        F.col("score").isNull() | (F.col("score") < upper_bound * (1 - SCORE_TOLERANCE))
    )
    kth_scores = top_k.filter(F.col("suggestion_rank") == size).select(
        "user_id", "score"
    )
    return top_k, materialize(
        users.join(kth_scores.hint("merge"), "user_id", "left")
        .filter(is_unresolved)
        .drop("score")
    )
