"""Approximate aggregations that use mergeable, bounded-size sketches to avoid large shuffles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import month_start, utc_day, week_start
from roamlake.operators.skew import lookup_join, prepare_for_skew_join
from roamlake.plans.staging import REACTION, SUBSCRIPTION, is_type
from roamlake.scratch import materialize

AUDIENCE_SKETCH_SCHEMA = "zone_id bigint, event_day date, users_sketch binary"
# HyperLogLog with 2 ** 13 registers: at most 8 KiB, and a standard error of about 1.2%.
SKETCH_BITS = 13
QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Approximate subscriber count at which a channel's sketch reaches its maximum size.
LARGE_AUDIENCE_THRESHOLD = 500


def build_audience_sketches(zoned: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active users per zone and day. Duplicate events do not affect the result."""
    user_days = zoned.select(
        "zone_id", utc_day("event_ts").alias("event_day"), "user_id"
    )
    return user_days.groupBy("zone_id", "event_day").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users_sketch")
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct users per zone by merging the daily sketches."""
    periods = {
        "week": week_start("event_day"),
        "month": month_start("event_day"),
        "all": F.lit(None).cast("date"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(sketches.columns, list(periods), "grain", "period")
        .groupBy("zone_id", "grain", "period")
        .agg(
            F.coalesce("period", F.min("event_day")).alias("period_start"),
            F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias(
                "users_estimate"
            ),
        )
        .drop("period")
    )


def compute_distance_quantiles(distances: DataFrame) -> DataFrame:
    """Estimate quantiles of event distance to each zone's centre, from rows with ``zone_id`` and ``distance_km``."""
    estimates = F.percentile_approx(
        "distance_km", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = distances.groupBy("zone_id").agg(
        F.count("distance_km").alias("events"),
        F.max("distance_km").alias("max_km"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
    return summary.filter(F.col("events") > 0)


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find users, subscribed channels and reacted-to messages with more than ``min_share`` of their kind's events.

    The frequent-items sketch's error is below 4 / num_counters of the events, or ``min_share / 8``. The reporting
    threshold is ``0.75 * min_share``, so no item above ``min_share`` is missed and none below half of it is returned.
    """
    items = {
        "user": F.col("user_id"),
        "channel": F.when(is_type(SUBSCRIPTION), F.col("channel_id")),
        "message": F.when(is_type(REACTION), F.col("message_id")),
    }
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(32 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("item_id"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        events.select(*[item.alias(kind) for kind, item in items.items()])
        .unpivot([], list(items), "kind", "item_id")
        .dropna()
        .groupBy("kind")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("kind_events"))
        .select(
            "kind",
            F.inline("frequent").alias("item_id", "events_estimate"),
            "kind_events",
        )
        .filter(F.col("events_estimate") >= 0.75 * min_share * F.col("kind_events"))
    )


def estimate_co_subscribers(subscribers: DataFrame) -> DataFrame:
    """Estimate how many other users share a channel with each user in materialized ``subscribers``.

    The estimate is based on the union of a user's channel sketches. Large channels have the biggest sketches and
    are shared by many users, so these are merged once per distinct combination (``mix``). The result is clamped
    between exact bounds: the largest audience and the sum of all audiences, each excluding the user.
    """
    other_subscribers = F.col("audience") - 1
    is_large = F.col("audience") >= LARGE_AUDIENCE_THRESHOLD
    channels = materialize(
        subscribers.groupBy("channel_id").agg(
            F.count("*").alias("audience"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )
    users = materialize(
        lookup_join(
            subscribers,
            channels.withColumn("sketch", F.when(~is_large, F.col("sketch"))),
            ["channel_id"],
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("channels"),
            F.max(other_subscribers).alias("at_least"),
            F.sum(other_subscribers).alias("at_most"),
            F.bit_xor(F.when(is_large, F.xxhash64("channel_id")).otherwise(0)).alias(
                "mix"
            ),
            F.when(F.count("sketch") > 0, F.hll_union_agg("sketch")).alias("small"),
        )
    )
    representatives = users.groupBy("mix").agg(F.min("user_id").alias("user_id"))
    mix_channels = materialize(
        subscribers.join(prepare_for_skew_join(representatives), "user_id").select(
            "mix", "channel_id"
        )
    )
    large_sketches = lookup_join(
        mix_channels, channels.filter(is_large), ["channel_id"]
    )
    mix_sketches = materialize(
        large_sketches.groupBy("mix").agg(F.hll_union_agg("sketch").alias("large"))
    )
    raw_estimate = (
        F.hll_sketch_estimate(
            F.coalesce(F.hll_union("large", "small"), "large", "small")
        )
        - 1
    )
    estimate = F.least(F.greatest(raw_estimate, "at_least"), "at_most").alias(
        "co_subscribers_estimate"
    )
    return lookup_join(users, mix_sketches, ["mix"], "left").select(
        "user_id", "channels", estimate
    )
