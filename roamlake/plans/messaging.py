"""Messaging metrics: distances, reply times and reactions."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km
from roamlake.functions.times import DAY_SECONDS, seconds_between, time_bucket
from roamlake.operators.pairs import (
    PAIR_KEYS,
    add_other_prefix,
    user_pair,
    join_both_users,
)
from roamlake.operators.ranking import first_per_group
from roamlake.operators.skew import lookup_join, pair_join
from roamlake.operators.timeline import EVENT_ORDER, as_of_join, runs
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import filter_direct_messages
from roamlake.plans.positions import observation_struct
from roamlake.plans.staging import (
    MESSAGE,
    REACTION,
    deduplicate_events,
    is_located,
    is_type,
)
from roamlake.scratch import materialize

MAX_REACTION_DELAY_SECONDS = DAY_SECONDS
DISTANCE_BANDS_KM = (0, 1, 3, 10, 30, 100, 300, 1_000, 3_000)


def message_flows(zoned: DataFrame) -> DataFrame:
    """Aggregate direct messages by the sender's city and the recipient's last known city at send time."""
    messages = filter_direct_messages(zoned).select(
        F.col("message_to").alias("user_id"),
        *EVENT_ORDER,
        F.col("user_id").alias("sender"),
        "zone_id",
        "lat",
        "lon",
    )
    return (
        as_of_join(messages, zoned, ["zone_id", "lat", "lon"])
        .filter(F.col("source").isNotNull())
        .groupBy(
            F.col("zone_id").alias("from_zone"),
            F.col("source.zone_id").alias("to_zone"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("sender").alias("senders"),
            F.avg(haversine_km("lat", "lon", "source.lat", "source.lon")).alias(
                "mean_km"
            ),
        )
    )


def compute_reply_times(events: DataFrame, zones: Zones) -> DataFrame:
    """Compute reply counts and median reply time for direct messages, by sender zone.

    A turn is a run of consecutive messages from one user of a pair. It is assigned the zone of its first located
    message, if any, and reply time is measured from its start. The exact median keeps one counter per minute.
    Duplicate events do not affect the result.
    """
    messages = deduplicate_events(filter_direct_messages(events)).select(
        *user_pair("user_id", "message_to"),
        "user_id",
        *EVENT_ORDER,
        observation_struct(is_located()).alias("first"),
    )
    wait_minutes = F.col("wait_minutes")
    turns = runs(
        messages, "user_id", operator.ne, {"first": F.min}, keys=PAIR_KEYS
    ).select(
        "first.lat",
        "first.lon",
        F.floor(seconds_between("start_ts", "next_ts") / 60).alias("wait_minutes"),
    )
    return (
        zones.assign(turns)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("turns"),
            F.count(wait_minutes).alias("answered"),
            F.count_if(wait_minutes < 24 * 60).alias("answered_in_a_day"),
            F.median(wait_minutes).alias("median_wait_minutes"),
        )
    )


def compute_contact_distances(contacts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count contact pairs and messages by distance band, using materialized last known ``locations``."""
    positions = locations.select("user_id", "lat", "lon")
    distance = haversine_km("lat", "lon", "other_lat", "other_lon")
    band = F.greatest(
        *[F.when(F.col("distance_km") >= start, start) for start in DISTANCE_BANDS_KM]
    )
    return (
        join_both_users(materialize(contacts), positions)
        .withColumn("distance_km", distance)
        .groupBy(band.alias("from_km"))
        .agg(
            F.count("*").alias("pairs"),
            F.count_if("mutual").alias("mutual_pairs"),
            F.sum(F.col("left_sent") + F.col("right_sent")).alias("messages"),
        )
    )


def filter_thread_events(events: DataFrame) -> DataFrame:
    """Keep messages and reactions with a non-null ``message_id``."""
    return events.filter(is_type(MESSAGE, REACTION) & F.col("message_id").isNotNull())


def compute_reaction_reach(events: DataFrame, zones: Zones) -> DataFrame:
    """Count the users and cities that reacted to each message. Duplicate events do not affect the result.

    The earliest message with a given id is the original. It is assigned a zone only if it has reactions.
    """
    threads = filter_thread_events(events)
    columns = ["message_id", "event_id", "user_id", "lat", "lon"]
    reactions = materialize(
        zones.assign(
            deduplicate_events(threads.filter(is_type(REACTION))).select(columns)
        )
    )
    messages = threads.filter(is_type(MESSAGE)).select(*columns, "event_ts")
    originals = add_other_prefix(
        first_per_group(messages, ["message_id"], EVENT_ORDER), ["message_id"]
    )
    measures = {
        "reactions": F.count("*"),
        "reactors": F.count_distinct("user_id"),
        "zones_reached": F.count_distinct("zone_id"),
        "farthest_km": F.max(haversine_km("other_lat", "other_lon", "lat", "lon")),
    }
    reach = (
        lookup_join(reactions, originals, ["message_id"])
        .groupBy("message_id", "other_user_id", "other_lat", "other_lon")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumnsRenamed(
            {"other_user_id": "author_id", "other_lat": "lat", "other_lon": "lon"}
        )
    )
    return zones.assign(reach).select("message_id", "author_id", "zone_id", *measures)


def match_reactions(reactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Join materialized reactions to messages with the same ``message_id`` sent at most a day earlier.

    The join key includes a daily time bucket, so a frequently reused id does not produce pairs across weeks.
    """
    join_keys = ["message_id", "slot"]
    columns = ["message_id", "event_id", "event_ts", "zone_id"]
    bucket = time_bucket("event_ts", MAX_REACTION_DELAY_SECONDS)
    bucketed_reactions = reactions.select(*columns, bucket.alias("slot"))
    bucketed_messages = messages.select(
        *columns, F.explode(F.array(bucket, bucket + 1)).alias("slot")
    )
    delay = seconds_between("other_event_ts", "event_ts")
    return (
        pair_join(
            bucketed_reactions,
            add_other_prefix(bucketed_messages, join_keys),
            join_keys,
        )
        .filter(delay.between(0, MAX_REACTION_DELAY_SECONDS))
        .select(
            F.col("event_id").alias("reaction_event_id"),
            F.col("other_event_id").alias("message_event_id"),
            "message_id",
            F.col("zone_id").alias("reaction_zone_id"),
            F.col("other_zone_id").alias("message_zone_id"),
            F.floor(delay).alias("delay_seconds"),
        )
    )
