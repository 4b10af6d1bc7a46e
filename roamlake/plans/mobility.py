"""Per-user mobility and activity patterns derived from time-ordered events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import haversine_km, grid_cell
from roamlake.functions.times import (
    HOUR_SECONDS,
    iso_weekday,
    seconds_between,
    utc_day,
    utc_hour,
)
from roamlake.operators.ranking import first_per_group
from roamlake.operators.skew import lookup_join
from roamlake.operators.timeline import EVENT_ORDER, runs, with_previous
from roamlake.plans.cities import Zones
from roamlake.plans.positions import observation_struct, with_local_time
from roamlake.plans.staging import is_located

SESSION_GAP_SECONDS = 30 * 60
MIN_JUMP_KM = 100
MAX_SPEED_KMH = 1_000
STEP_COLUMNS = [
    "event_id",
    "user_id",
    "previous_event_id",
    "distance_km",
    "gap_seconds",
    "speed_kmh",
]


def sessionize(
    events: DataFrame, zones: Zones, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Split each user's events into sessions at gaps over ``gap_seconds``, zoned by their first located event."""
    sessions = runs(
        events.withColumns(
            {
                "end_ts": F.col("event_ts"),
                "events": F.lit(1),
                "first": observation_struct(is_located()),
            }
        ),
        mark="event_ts",
        breaks=lambda previous_ts, current_ts: seconds_between(previous_ts, current_ts)
        > gap_seconds,
        measures={"end_ts": F.max, "events": F.sum, "first": F.min},
    )
    session_positions = sessions.select(
        "user_id",
        F.col("run_no").alias("session_no"),
        "start_ts",
        "end_ts",
        "events",
        "first.lat",
        "first.lon",
    )
    return zones.assign(session_positions).drop("lat", "lon")


def with_steps(located: DataFrame) -> DataFrame:
    """Add the id of the user's previous located event, and the distance, elapsed time and speed since that event."""
    return (
        with_previous(located, [*EVENT_ORDER, "lat", "lon"])
        .select(
            *located.columns,
            F.col("previous.event_id").alias("previous_event_id"),
            haversine_km("previous.lat", "previous.lon", "lat", "lon").alias(
                "distance_km"
            ),
            seconds_between("previous.event_ts", "event_ts").alias("gap_seconds"),
        )
        .withColumn(
            "speed_kmh",
            F.try_divide(F.col("distance_km") * HOUR_SECONDS, "gap_seconds"),
        )
    )


def is_impossible_step() -> Column:
    """Check whether a step exceeds both ``MIN_JUMP_KM`` and ``MAX_SPEED_KMH`` (roughly airliner speed)."""
    too_fast = (F.col("gap_seconds") == 0) | (F.col("speed_kmh") > MAX_SPEED_KMH)
    return (F.col("distance_km") > MIN_JUMP_KM) & too_fast


def impossible_travel(located: DataFrame) -> DataFrame:
    """Return events that imply impossible travel from the user's previous position."""
    return with_steps(located).filter(is_impossible_step()).select(STEP_COLUMNS)


def compute_user_mobility(located: DataFrame, zones: Zones) -> DataFrame:
    """Compute each user's total distance, maximum distance from their first position and zone entropy.

    ``located`` is a materialized table of events.
    """
    origins = located.groupBy("user_id").agg(
        F.min(observation_struct(is_located())).alias("origin")
    )
    origin_distance = haversine_km("origin.lat", "origin.lon", "lat", "lon").alias(
        "reach_km"
    )
    steps = with_steps(
        lookup_join(located, origins, ["user_id"]).select(
            *located.columns, origin_distance
        )
    )
    event_count = F.col("events")
    entropy = F.log(F.sum(event_count)) - F.sum(
        event_count * F.log(event_count)
    ) / F.sum(event_count)
    return (
        zones.zoned(steps)
        .groupBy("user_id", "zone_id")
        .agg(
            F.count("*").alias("events"),
            F.sum("distance_km").alias("total_km"),
            F.max("reach_km").alias("reach_km"),
        )
        .groupBy("user_id")
        .agg(
            F.sum(event_count).alias("events"),
            F.count("*").alias("zones"),
            F.zeroifnull(F.sum("total_km")).alias("total_km"),
            F.max("reach_km").alias("reach_km"),
            F.when(F.count("*") > 1, entropy).otherwise(0.0).alias("zone_entropy"),
        )
    )


def find_preferred_hours(zoned: DataFrame, zones: Zones) -> DataFrame:
    """Find the local hour in which each user is active on the most days, breaking ties by earliest hour.

    Duplicate events do not affect the result.
    """
    hours = (
        with_local_time(zoned, zones)
        .groupBy("user_id", utc_hour("local_ts").alias("local_hour"))
        .agg(F.count_distinct(utc_day("local_ts")).alias("days_active"))
    )
    return first_per_group(hours, ["user_id"], [-F.col("days_active"), "local_hour"])


def find_commute_anchors(zoned: DataFrame, zones: Zones) -> DataFrame:
    """Find the grid cells where each user is observed on the most nights and on the most working days.

    Duplicate events do not affect the result.
    """
    hour = utc_hour("local_ts")
    day = utc_day("local_ts")
    anchor = F.when((hour >= 22) | (hour < 6), "night").when(
        hour.between(9, 16) & (iso_weekday(day) <= 5), "work"
    )
    keys = ["user_id", "anchor"]
    cell = ["cell_y", "cell_x"]
    days = F.col("days")
    is_cell = F.col("cell_y").isNotNull()
    return (
        with_local_time(zoned, zones)
        .withColumns({"anchor": anchor, "day": day, **grid_cell()})
        .dropna(subset=["anchor"])
        .groupingSets([keys + cell, keys], *keys, *cell)
        .agg(F.count_distinct("day").alias("days"))
        .groupBy(*keys)
        .agg(
            F.min_by(
                F.struct(*cell, days.alias("days_seen")),
                F.when(is_cell, F.struct(-days, *cell)),
            ).alias("usual"),
            F.max(days).alias("days_total"),
        )
        .select(*keys, "usual.*", "days_total")
    )
