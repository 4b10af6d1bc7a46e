"""Friend suggestions: users who share a channel, were last seen close together and have never messaged each other."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km
from roamlake.functions.times import to_local_time
from roamlake.operators.changes import DELETE, INSERT, diff
from roamlake.operators.pairs import (
    PAIR_KEYS,
    add_other_prefix,
    to_bidirectional_edges,
    user_pair,
)
from roamlake.operators.proximity import distance_join
from roamlake.operators.skew import pair_join, prepare_for_skew_join
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import (
    get_contact_pairs,
    get_subscribers,
    with_contact_flag,
)
from roamlake.plans.positions import get_last_locations
from roamlake.scratch import materialize

NEARBY_KM = 1.0
DEFAULT_TIMEZONE = "Australia/Sydney"
SUGGESTION_SCHEMA = "user_left bigint, user_right bigint, zone_id bigint"
FRIEND_MART_SCHEMA = "user_left bigint, user_right bigint, processed_dttm timestamp, zone_id bigint, local_time timestamp"


def join_subscriber_locations(
    subscribers: DataFrame, locations: DataFrame, *extra: str
) -> DataFrame:
    """Join subscribers to their last position and zone, plus the ``extra`` columns of ``locations``."""
    return subscribers.join(
        prepare_for_skew_join(
            locations.select("user_id", "lat", "lon", "zone_id", *extra)
        ),
        "user_id",
    )


def _aggregate_by_pair(matches: DataFrame, condition: Column) -> DataFrame:
    coord_cols = ["lat", "lon", "other_lat", "other_lon"]
    common_zone = F.when(F.col("zone_id") == F.col("other_zone_id"), F.col("zone_id"))
    return (
        matches.filter(condition)
        .groupBy(*user_pair())
        .agg(
            F.first(common_zone).alias("zone_id"),
            F.count("*").alias("shared_channels"),
            haversine_km(*map(F.first, coord_cols)).alias("distance_km"),
        )
    )


def find_nearby_co_subscribers(
    subscriber_locations: DataFrame, max_km: float = NEARBY_KM
) -> DataFrame:
    """Find pairs of users who share a channel and are at most ``max_km`` apart.

    Expects the materialized output of ``join_subscriber_locations``. The join key combines channel and grid cell,
    which avoids enumerating all pairs in a large channel.
    Returns the pair, ``zone_id`` (null if the users' zones differ), ``shared_channels`` and ``distance_km``.
    """
    matches = distance_join(
        subscriber_locations, subscriber_locations, max_km, on=["channel_id"]
    )
    return _aggregate_by_pair(matches, F.col("user_id") < F.col("other_user_id"))


def find_flagged_nearby_co_subscribers(
    subscriber_locations: DataFrame, flag_col: str, max_km: float = NEARBY_KM
) -> DataFrame:
    """Return the ``find_nearby_co_subscribers`` pairs in which ``flag_col`` is true for at least one user."""
    matches = distance_join(
        subscriber_locations,
        subscriber_locations.filter(flag_col),
        max_km,
        on=["channel_id"],
    )
    return _aggregate_by_pair(
        matches, ~F.col(flag_col) | (F.col("user_id") < F.col("other_user_id"))
    )


def find_nearby_pairs(
    events: DataFrame, zones: Zones, max_km: float = NEARBY_KM
) -> DataFrame:
    """Run ``find_nearby_co_subscribers`` on inputs derived from ``events``. Unaffected by duplicate events."""
    subscriber_locations = join_subscriber_locations(
        get_subscribers(events), get_last_locations(events, zones)
    )
    return find_nearby_co_subscribers(materialize(subscriber_locations), max_km)


def suggestions(
    events: DataFrame, zones: Zones, max_km: float = NEARBY_KM
) -> DataFrame:
    """Return the pairs from ``find_nearby_pairs`` with no direct message in either direction."""
    return find_nearby_pairs(events, zones, max_km).join(
        get_contact_pairs(events), PAIR_KEYS, "left_anti"
    )


def friend_mart(
    suggested_pairs: DataFrame, zones: Zones, processed_at: datetime
) -> DataFrame:
    """Add the processing timestamp to each suggestion, in UTC and in the local time of the pair's zone."""
    timezone = F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE))
    return zones.describe(suggested_pairs, timezone="timezone").select(
        *PAIR_KEYS,
        F.lit(processed_at).alias("processed_dttm"),
        "zone_id",
        to_local_time(F.lit(processed_at), timezone).alias("local_time"),
    )


def diff_suggestions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``diff`` of two sets of suggestions, comparing only each pair's zone."""
    return diff(
        old.select(*PAIR_KEYS, "zone_id"), new.select(*PAIR_KEYS, "zone_id"), PAIR_KEYS
    )


def to_change_feed(changes: DataFrame) -> DataFrame:
    """Convert ``diff_suggestions`` output to the published change feed of added, removed and rezoned pairs."""
    change = F.col("change")
    return changes.select(
        *PAIR_KEYS,
        F.when(change == INSERT, "added")
        .when(change == DELETE, "removed")
        .otherwise("rezoned")
        .alias("change"),
        F.col("old.zone_id").alias("old_zone_id"),
        F.col("zone_id").alias("new_zone_id"),
    )


def compute_suggestion_outcomes(
    suggested_pairs: DataFrame, later_contacts: DataFrame
) -> DataFrame:
    """Compute the suggestion-to-contact conversion rate by shared channel count and whether the users share a zone."""
    return (
        with_contact_flag(suggested_pairs, later_contacts, "wrote")
        .groupBy("shared_channels", F.col("zone_id").isNotNull().alias("same_zone"))
        .agg(F.count("*").alias("pairs"), F.count_if("wrote").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("pairs"))
    )


def find_friends_of_friends(
    friendships: DataFrame, contact_pairs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find same-zone pairs with common friends and no direct message, scored by the Adamic-Adar index (2003).

    ``friendships`` must be materialized. The join key combines common friend and zone, so every generated pair
    either contributes to the result or is in ``contact_pairs``.
    """
    edges = to_bidirectional_edges(friendships, "user_id", "via")
    degrees = (
        edges.groupBy("via")
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > 1)
    )
    user_zones = locations.select("user_id", "zone_id")
    zoned_edges = materialize(
        edges.join(prepare_for_skew_join(user_zones), "user_id").join(
            prepare_for_skew_join(degrees), "via"
        )
    )
    join_keys = ["via", "zone_id"]
    return (
        pair_join(
            zoned_edges,
            add_other_prefix(zoned_edges.drop("degree"), join_keys),
            join_keys,
        )
        .filter(F.col("user_id") < F.col("other_user_id"))
        .groupBy(*user_pair(), "zone_id")
        .agg(
            F.count("*").alias("common_friends"),
            F.sum(1 / F.log("degree")).alias("score"),
        )
        .join(contact_pairs, PAIR_KEYS, "left_anti")
    )
