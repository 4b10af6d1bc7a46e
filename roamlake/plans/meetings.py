"""Detect meetings between nearby friends and decide which ones trigger an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km, unit_vector
from roamlake.functions.times import HOUR_SECONDS, seconds_between, time_bucket, utc_day
from roamlake.operators.pairs import (
    PAIR_KEYS,
    add_other_prefix,
    to_bidirectional_edges,
    user_pair,
)
from roamlake.operators.proximity import bounding_box, intersects_other_box
from roamlake.operators.ranking import first_per_group
from roamlake.operators.sets import find_common_items
from roamlake.operators.skew import pair_join, prepare_for_skew_join
from roamlake.operators.timeline import as_of_join, with_previous
from roamlake.plans.friends import NEARBY_KM
from roamlake.scratch import materialize
from roamlake.session import run_concurrently

# Positions older than this are considered stale.
POSITION_TTL_SECONDS = HOUR_SECONDS
ALERT_COOLDOWN_DAYS = 7
OBSERVATION_COLUMNS = ["user_id", "event_ts", "event_id", "lat", "lon", "zone_id"]
FIRST_MESSAGE_SCHEMA = (
    "user_left bigint, user_right bigint, left_ts timestamp, right_ts timestamp"
)
MEETING_SCHEMA = """
    user_left bigint, user_right bigint, event_day date, event_ts timestamp, zone_id bigint, distance_km double,
    is_alert boolean
"""


def get_first_message_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge ``incoming`` rows from ``get_first_messages`` with ``existing`` ones and return new or changed pairs."""
    ts_columns = ["left_ts", "right_ts"]
    return (
        incoming.join(
            existing.select(*PAIR_KEYS, F.struct(*ts_columns).alias("known")),
            PAIR_KEYS,
            "left",
        )
        .withColumns({name: F.least(name, f"known.{name}") for name in ts_columns})
        .filter(~F.struct(*ts_columns).eqNullSafe(F.col("known")))
        .drop("known")
    )


def _explode_valid_days(observations: DataFrame) -> DataFrame:
    """Add ``event_day``, repeating an observation for the next day if its TTL crosses midnight."""
    expiry = F.timestamp_seconds(F.unix_seconds("event_ts") + POSITION_TTL_SECONDS)
    first_day = utc_day("event_ts")
    last_day = utc_day(expiry)
    days = F.when(first_day == last_day, F.array(first_day)).otherwise(
        F.array(first_day, last_day)
    )
    return observations.withColumn("event_day", F.explode(days))


def _hour_bit(later: int = 0) -> Column:
    """Return a 64-bit mask with one bit set for the observation's TTL-sized time bucket, offset by ``later``."""
    bit_index = F.pmod(time_bucket("event_ts", POSITION_TTL_SECONDS) + later, F.lit(64))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))


def _find_shared_days(observations: DataFrame, friends: DataFrame) -> DataFrame:
    """Find each pair's days on which one friend was observed in an hour when the other had a valid position.

    Only days on which either friend has a fresh observation are returned, unless the friendship ``is_new``.
    """
    days = materialize(
        _explode_valid_days(observations)
        .groupBy("user_id", "event_day")
        .agg(
            F.bool_or("is_fresh").alias("is_fresh"),
            F.bit_or(_hour_bit()).alias("seen"),
            F.bit_or(_hour_bit().bitwiseOR(_hour_bit(later=1))).alias("placed"),
        )
    )
    other_days = add_other_prefix(days, ["event_day"]).withColumnRenamed(
        "other_user_id", "user_right"
    )
    return materialize(
        find_common_items(
            friends, PAIR_KEYS, days.select("user_id", "event_day"), "user_id"
        )
        .join(
            days.withColumnRenamed("user_id", "user_left"), ["user_left", "event_day"]
        )
        .join(other_days, ["user_right", "event_day"])
        .filter(
            "(is_fresh OR other_is_fresh OR is_new) AND (seen & other_placed | other_seen & placed) != 0"
        )
        .select(*PAIR_KEYS, "since", "event_day")
    )


def _summarize_friend_days(
    observations: DataFrame, shared_days: DataFrame
) -> DataFrame:
    """For each user and shared day, return the time range and bounding box of each friend's valid observations."""
    days = (
        observations.withColumns(unit_vector())
        .groupBy("user_id", "event_day")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *bounding_box(),
        )
    )
    other_days = prepare_for_skew_join(add_other_prefix(days, ["event_day"]))
    return materialize(
        to_bidirectional_edges(shared_days, "user_id", "other_user_id").join(
            other_days, ["other_user_id", "event_day"]
        )
    )


def _drop_repeated_observations(observations: DataFrame) -> DataFrame:
    """Drop observations with the same position and clock hour as the user's previous observation."""

    def dedup_key(prefix: str) -> Column:
        return F.struct(
            time_bucket(f"{prefix}event_ts", HOUR_SECONDS).alias("hour"),
            f"{prefix}lat",
            f"{prefix}lon",
        )

    changed = with_previous(observations, ["event_ts", "lat", "lon"]).filter(
        dedup_key("") != dedup_key("previous.")
    )
    return materialize(changed.select("user_id", "event_ts", "lat", "lon", "zone_id"))


def meetings(
    observations: DataFrame, friends: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Find the first meeting within ``radius_km`` per UTC day for each pair from ``get_friendship_starts``.

    Proximity is checked at each position change and at a user's first event of each hour. The friend's position is
    their latest unexpired observation, looked up only if their daily summary is close in space and time.
    ``observations`` is a materialized table of located events. Only days with an ``is_fresh`` observation are
    searched, plus all days of a friendship that ``is_new``. Days without overlapping friend activity are pruned
    first using narrow aggregates, so their observations are never sorted.
    """
    shared_days = _find_shared_days(observations, friends)
    user_days = materialize(
        shared_days.select(
            F.explode(F.array(*PAIR_KEYS)).alias("user_id"), "event_day"
        ).distinct()
    )
    candidates = materialize(
        _explode_valid_days(observations.select(OBSERVATION_COLUMNS)).join(
            user_days, user_days.columns, "left_semi"
        )
    )
    same_day = candidates.filter(F.col("event_day") == utc_day("event_ts"))
    deduplicated, friend_days = run_concurrently(
        observations.sparkSession,
        [
            lambda: _drop_repeated_observations(same_day),
            lambda: _summarize_friend_days(candidates, shared_days),
        ],
    )
    positions = deduplicated.withColumns(
        {"event_day": utc_day("event_ts"), **unit_vector()}
    )
    probes = materialize(
        pair_join(positions, friend_days, ["user_id", "event_day"])
        .filter(F.col("event_ts") >= F.greatest("since", "other_first_ts"))
        .filter(
            (seconds_between("other_last_ts", "event_ts") <= POSITION_TTL_SECONDS)
            & intersects_other_box(radius_km)
        )
        .select(
            *user_pair(),
            F.col("other_user_id").alias("user_id"),
            "event_day",
            "event_ts",
            "lat",
            "lon",
            "zone_id",
        )
    )
    probe_keys = prepare_for_skew_join(probes.select("user_id", "event_day").distinct())
    sources = candidates.join(probe_keys, probe_keys.columns, "left_semi")
    matches = (
        as_of_join(probes, sources, ["event_ts", "lat", "lon"])
        .filter(seconds_between("source.event_ts", "event_ts") <= POSITION_TTL_SECONDS)
        .withColumn(
            "distance_km", haversine_km("lat", "lon", "source.lat", "source.lon")
        )
        .filter(F.col("distance_km") <= radius_km)
    )
    columns = ["event_ts", "zone_id", "distance_km"]
    return first_per_group(
        matches.select(*PAIR_KEYS, "event_day", *columns),
        [*PAIR_KEYS, "event_day"],
        columns,
    )


def find_new_meetings(
    detected: DataFrame, existing: DataFrame, cooldown_days: int = ALERT_COOLDOWN_DAYS
) -> DataFrame:
    """Return the ``detected`` meetings whose pair and day are not in ``existing``, with an ``is_alert`` flag.

    To avoid repeated alerts, a meeting is not flagged if the pair met in the preceding ``cooldown_days`` or, for a
    late-arriving meeting, already has a recorded meeting in the following ``cooldown_days``.
    """
    join_keys = [*PAIR_KEYS, "event_day"]
    window = Window.partitionBy(*PAIR_KEYS).orderBy(F.unix_date("event_day"))
    meetings_before = F.count("*").over(window.rangeBetween(-cooldown_days, -1))
    existing_after = F.count("is_known").over(window.rangeBetween(1, cooldown_days))
    return (
        detected.join(
            existing.select(*join_keys, F.lit(True).alias("is_known")),
            join_keys,
            "full",
        )
        .withColumn("is_alert", meetings_before + existing_after == 0)
        .filter(F.col("is_known").isNull())
        .drop("is_known")
    )


def build_notifications(alerts: DataFrame) -> DataFrame:
    """Expand each meeting alert into one notification for each of the two users."""
    notifications = alerts.select(
        *PAIR_KEYS, F.col("event_ts").alias("alert_ts"), "zone_id", "distance_km"
    )
    return to_bidirectional_edges(notifications, "user_id", "contact_id")
