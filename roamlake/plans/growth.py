"""Growth accounting and new user activation funnels per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.times import (
    DAY_SECONDS,
    month_start,
    seconds_between,
    utc_day,
    week_start,
)
from roamlake.operators.pairs import to_bidirectional_edges
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import get_first_messages, get_friendship_starts
from roamlake.plans.positions import observation_struct
from roamlake.plans.staging import (
    REACTION,
    SUBSCRIPTION,
    is_direct_message,
    is_located,
    is_type,
)
from roamlake.scratch import materialize


def compute_growth_accounting(zoned_events: DataFrame) -> DataFrame:
    """Count each zone's weekly users as new to the zone, retained from the previous week, returning or lost.

    The change in active users equals new plus returning minus lost. A week in which all of a zone's users churn still
    gets a row, up to the last week of the log. Each window partition holds only one user's weeks.
    Unaffected by duplicate events.
    """
    week = F.col("week")
    last_active = F.col("last_active")
    is_active = F.col("is_active")
    user_window = Window.partitionBy("zone_id", "user_id").orderBy(week)
    is_active_next_week = F.lead(week).over(user_window) == week + 7
    activity_flags = F.when(is_active_next_week, F.lit([True])).otherwise(
        F.lit([True, False])
    )
    totals = materialize(
        zoned_events.select(
            "zone_id", "user_id", week_start(utc_day("event_ts")).alias("week")
        )
        .distinct()
        .withColumns(
            {"last_active": F.lag(week).over(user_window), "entries": activity_flags}
        )
        .withColumn("is_active", F.explode("entries"))
        .withColumn("week", F.when(is_active, week).otherwise(week + 7))
        .groupBy("zone_id", week)
        .agg(
            F.count_if(is_active).alias("active_users"),
            F.count_if(is_active & last_active.isNull()).alias("new_users"),
            F.count_if(is_active & (last_active == week - 7)).alias("retained_users"),
            F.count_if(is_active & (last_active < week - 7)).alias("returning_users"),
            F.count_if(~is_active).alias("lost_users"),
        )
    )
    return totals.filter(week < totals.agg(F.max(week)).scalar())


def build_activation_funnel(
    events: DataFrame, zones: Zones, days: int = 14
) -> DataFrame:
    """Count the new users per zone and month who reached each milestone within ``days`` of their first event.

    The milestones are a reaction, a subscription, a direct message and a mutual contact. Users are attributed to the
    zone of their first geolocated event. Those whose activation window extends past the log's last date count as
    ``pending_users`` and are excluded from all milestones. Unaffected by duplicate events.
    """
    conditions = {
        "reacted": is_type(REACTION),
        "subscribed": is_type(SUBSCRIPTION),
        "wrote": is_direct_message(),
    }
    users = events.groupBy("user_id").agg(
        F.min("event_ts").alias("joined"),
        F.min(observation_struct(is_located())).alias("first"),
        *[
            F.min(F.when(condition, F.col("event_ts"))).alias(name)
            for name, condition in conditions.items()
        ],
    )
    friend_edges = to_bidirectional_edges(
        get_friendship_starts(get_first_messages(events)), "user_id", "friend_id"
    )
    first_friend = friend_edges.groupBy("user_id").agg(
        F.min("since").alias("made_friends")
    )
    milestones = [*conditions, "made_friends"]
    reached = {
        name: ~F.col("pending")
        & (seconds_between("joined", name) <= days * DAY_SECONDS)
        for name in milestones
    }
    return (
        zones.zoned(
            users.join(first_friend, "user_id", "left").select(
                "joined", "first.lat", "first.lon", *milestones
            )
        )
        .withColumn(
            "pending", utc_day("joined") + days > events.agg(F.max("date")).scalar()
        )
        .groupBy("zone_id", month_start(utc_day("joined")).alias("month"))
        .agg(
            F.count("*").alias("new_users"),
            F.count_if("pending").alias("pending_users"),
            *[
                F.count_if(is_reached).alias(name)
                for name, is_reached in reached.items()
            ],
        )
    )
