"""First and last known user positions, and position imputation for events without coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import (
    month_start,
    seconds_between,
    utc_day,
    to_local_time,
    week_start,
)
from roamlake.operators.ranking import last_per_group
from roamlake.operators.timeline import EVENT_ORDER, as_of_join
from roamlake.plans.cities import Zones
from roamlake.plans.staging import MESSAGE, REACTION, SUBSCRIPTION, is_located, is_type

LOCATION_SCHEMA = "user_id bigint, event_id bigint, act_ts timestamp, lat double, lon double, zone_id bigint"


def observation_struct(condition: Column) -> Column:
    """Return a struct of the event's timestamp, id and position if ``condition`` holds, otherwise null.

    Aggregate with ``min`` for the earliest matching event or ``max`` for the latest.
    """
    return F.when(condition, F.struct(*EVENT_ORDER, "lat", "lon"))


def get_last_positions(events: DataFrame) -> DataFrame:
    """Return each user's latest located subscription or direct message.

    Supports streaming input. Duplicate events do not affect the result.
    """
    actions = events.filter(
        is_type(MESSAGE, SUBSCRIPTION) & is_located() & F.col("act_ts").isNotNull()
    )
    actions = actions.select("user_id", "event_id", "act_ts", "lat", "lon")
    return last_per_group(actions, ["user_id"], ["act_ts", "event_id"])


def get_last_locations(events: DataFrame, zones: Zones) -> DataFrame:
    """Assign zones to the output of ``get_last_positions``, so only one row per user needs a zone lookup."""
    return zones.assign(get_last_positions(events))


def get_registrations(events: DataFrame, zones: Zones) -> DataFrame:
    """Return each user's first located message (basis ``message``) and first located event (basis ``any``)."""
    bases = {"message": is_type(MESSAGE), "any": F.lit(True)}
    first_events = (
        events.filter(is_located())
        .groupBy("user_id")
        .agg(
            *[
                F.min(observation_struct(condition)).alias(basis)
                for basis, condition in bases.items()
            ]
        )
        .select(
            "user_id",
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(basis).alias("basis"), f"{basis}.*")
                        for basis in bases
                    ]
                )
            ),
        )
    )
    day = utc_day("event_ts")
    return zones.zoned(first_events).select(
        "user_id",
        "basis",
        "event_id",
        F.col("event_ts").alias("registered_ts"),
        "zone_id",
        week_start(day).alias("week"),
        month_start(day).alias("month"),
    )


def impute_positions(events: DataFrame, zones: Zones) -> DataFrame:
    """Impute positions for unlocated reactions and subscriptions from the user's latest preceding located message."""
    unlocated = events.filter(is_type(REACTION, SUBSCRIPTION) & ~is_located()).select(
        "user_id", *EVENT_ORDER
    )
    messages = events.filter(is_type(MESSAGE) & is_located())
    imputed = as_of_join(unlocated, messages, [*EVENT_ORDER, "lat", "lon"]).select(
        "event_id",
        "user_id",
        F.col("source.event_id").alias("source_event_id"),
        "source.lat",
        "source.lon",
        F.floor(seconds_between("source.event_ts", "event_ts")).alias("age_seconds"),
    )
    return zones.assign(imputed).select(
        "event_id", "user_id", "source_event_id", "lat", "lon", "zone_id", "age_seconds"
    )


def get_last_local_times(events: DataFrame, zones: Zones) -> DataFrame:
    """Return the local time of each user's latest event with an observed or imputed position.

    An unlocated event can be the latest only if it follows all located events, in which case its position comes
    from the user's last located message. A single aggregation can therefore replace an as-of join.
    """
    candidates = events.groupBy("user_id").agg(
        F.max(observation_struct(is_located())).alias("located"),
        F.max(observation_struct(is_located() & is_type(MESSAGE))).alias("message"),
        F.max(
            observation_struct(~is_located() & is_type(REACTION, SUBSCRIPTION))
        ).alias("unlocated"),
    )
    should_impute = F.col("message").isNotNull() & (
        F.col("unlocated") > F.col("located")
    )
    imputed = F.struct(
        "unlocated.event_ts", "unlocated.event_id", "message.lat", "message.lon"
    )
    latest = candidates.withColumn(
        "last", F.when(should_impute, imputed).otherwise(F.col("located"))
    )
    return (
        zones.describe(
            zones.zoned(latest.select("user_id", "last.*")), timezone="timezone"
        )
        .select(
            "user_id",
            "event_id",
            "event_ts",
            "zone_id",
            "timezone",
            to_local_time("event_ts").alias("local_time"),
        )
        .withColumn(
            "utc_offset_minutes",
            (seconds_between("event_ts", "local_time") / 60).cast("int"),
        )
    )


def with_local_time(zoned: DataFrame, zones: Zones) -> DataFrame:
    """Add the local timestamp ``local_ts``, keeping only events in cities with a time zone."""
    enriched = zones.describe(zoned, timezone="timezone").withColumn(
        "local_ts", to_local_time("event_ts")
    )
    return enriched.dropna(subset=["local_ts"])
