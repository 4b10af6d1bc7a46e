"""Friend suggestion queries based on shared channels, mutual friends and proximity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roamlake.functions.times import DayRange
from roamlake.plans import channels, friends, nearby
from roamlake.plans.contacts import (
    get_contact_pairs,
    get_friendships,
    get_subscribers,
    with_contact_flag,
)
from roamlake.plans.top_suggestions import get_top_suggestions
from roamlake.queries.snapshot import DEPTH, RUN_DATE, Snapshot
from roamlake.scratch import materialize


def nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-subscribers last seen within a kilometre of each other over all history, flagging existing contacts."""
    snapshot = Snapshot(spark, data_dir)
    return with_contact_flag(
        friends.find_nearby_pairs(snapshot.rows, snapshot.zones),
        get_contact_pairs(snapshot.rows),
    )


def friend_top_suggestions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Return the top ten friend suggestions for each user."""
    snapshot = Snapshot(spark, data_dir)
    return get_top_suggestions(
        snapshot.rows_in(DayRange.lookback(run_date, depth)), snapshot.zones
    )


def friend_suggestion_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Count how many of a run's suggested pairs messaged each other in the ``depth`` days after it."""
    snapshot = Snapshot(spark, data_dir)
    later_contacts = get_contact_pairs(
        snapshot.rows_in(DayRange.following(run_date, depth))
    )
    return friends.compute_suggestion_outcomes(
        snapshot.suggestions(run_date, depth), later_contacts
    )


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users in the same city who have mutual friends but have never messaged each other."""
    snapshot = Snapshot(spark, data_dir)
    return friends.find_friends_of_friends(
        materialize(get_friendships(snapshot.rows)),
        get_contact_pairs(snapshot.rows),
        snapshot.locations,
    )


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users in any location who share at least three channels and at least half of their combined channels."""
    snapshot = Snapshot(spark, data_dir)
    return channels.find_similar_subscribers(
        materialize(get_subscribers(snapshot.rows)), get_contact_pairs(snapshot.rows)
    )


def channel_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's subscriber pairs, and how many of them have never messaged each other."""
    snapshot = Snapshot(spark, data_dir)
    return channels.count_channel_pairs(
        materialize(get_subscribers(snapshot.rows)), get_contact_pairs(snapshot.rows)
    )


def nearby_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other users last seen within a kilometre of each user, and how many of them are not contacts."""
    snapshot = Snapshot(spark, data_dir)
    return nearby.count_neighbours(
        materialize(snapshot.locations), get_contact_pairs(snapshot.rows)
    )


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five nearest neighbours, with no distance limit."""
    return nearby.find_nearest_users(materialize(Snapshot(spark, data_dir).locations))


def dense_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense spatial clusters of users, regardless of city boundaries."""
    return nearby.dense_areas(materialize(Snapshot(spark, data_dir).locations))


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who were within 100 metres and 15 minutes of each other."""
    snapshot = Snapshot(spark, data_dir)
    return nearby.find_encounters(snapshot.tracks, get_contact_pairs(snapshot.rows))
