"""City visits, home city detection and the user mart built from them."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import utc_day, to_local_time
from roamlake.operators.skew import lookup_join
from roamlake.operators.timeline import EVENT_ORDER, runs
from roamlake.plans.cities import Zones
from roamlake.plans.staging import MESSAGE, deduplicate_events, is_located, is_type
from roamlake.scratch import materialize

HOME_DAYS = 27
VISIT_COLUMNS = [
    "user_id",
    "visit_no",
    "zone_id",
    "start_ts",
    "end_ts",
    "stay_days",
    "messages",
]
VISIT_SCHEMA = """
    user_id bigint, visit_no bigint, zone_id bigint, start_ts timestamp, end_ts timestamp, stay_days int,
    messages bigint, is_last boolean
"""
USER_MART_SCHEMA = """
    user_id bigint, act_city string, home_city string, home_since date, travel_count bigint,
    travel_array array<string>, local_time timestamp
"""


def is_visit_message() -> Column:
    """Return whether an event counts towards visits: a message with coordinates and a ``message_id``."""
    return is_type(MESSAGE) & F.col("message_id").isNotNull() & is_located()


def _segment_into_visits(zoned_messages: DataFrame) -> DataFrame:
    """Segment zoned rows into visits. The ``messages`` column holds the number of messages each row represents."""
    aggregations = {"zone_id": F.min, "last_ts": F.max, "messages": F.sum}
    zone_runs = runs(
        zoned_messages.withColumn("last_ts", F.col("event_ts")),
        "zone_id",
        operator.ne,
        aggregations,
    )
    end_ts = F.coalesce("next_ts", "last_ts")
    return zone_runs.select(
        "user_id",
        F.col("run_no").alias("visit_no"),
        "zone_id",
        "start_ts",
        end_ts.alias("end_ts"),
        F.datediff(utc_day(end_ts), utc_day("start_ts")).alias("stay_days"),
        "messages",
        F.col("next_ts").isNull().alias("is_last"),
    )


def visits(events: DataFrame, zones: Zones) -> DataFrame:
    """Return the maximal runs of a user's messages in one zone, as ``VISIT_SCHEMA``. Ignores duplicate events.

    A visit ends when the next one starts; the last one ends with its last message.
    """
    return build_visits_from_zoned(
        zones.zoned(deduplicate_events(events.filter(is_visit_message())))
    )


def build_visits_from_zoned(zoned_messages: DataFrame) -> DataFrame:
    """Build ``visits`` from visit messages that are already deduplicated and assigned to zones."""
    return _segment_into_visits(zoned_messages.withColumn("messages", F.lit(1)))


def get_revision_starts(new_messages: DataFrame) -> DataFrame:
    """Return each user's earliest timestamp in ``new_messages`` as ``revised_from``."""
    return new_messages.groupBy("user_id").agg(F.min("event_ts").alias("revised_from"))


def recompute_visits(
    existing_visits: DataFrame,
    existing_messages: DataFrame,
    new_messages: DataFrame,
    revision_starts: DataFrame,
) -> DataFrame:
    """Return the visits that the zoned ``new_messages`` add to or change in ``existing_visits``, renumbered.

    Only the history from each user's timestamp in the materialized ``revision_starts`` onwards is segmented again, so
    ``existing_messages`` need not include older messages: one summary row represents the earlier part of the visit in
    progress. A new message never merges two visits, so every changed visit is replaced by a result row with the same
    ``visit_no``.
    """
    revised_from = F.col("revised_from")
    columns = ["user_id", *EVENT_ORDER, "zone_id"]
    replayed_messages = (
        lookup_join(existing_messages, revision_starts, ["user_id"])
        .filter(F.col("event_ts") >= revised_from)
        .select(columns)
    )
    open_visit_aggs = [
        F.max(F.when(F.col("start_ts") < revised_from, F.col(name))).alias(name)
        for name in ("visit_no", "zone_id", "start_ts")
    ]
    open_visits = materialize(
        lookup_join(existing_visits, revision_starts, ["user_id"])
        .filter(F.col("is_last") | (F.col("end_ts") >= revised_from))
        .unionByName(
            replayed_messages.select("user_id", F.lit(-1).alias("messages")),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(*open_visit_aggs, F.sum("messages").alias("messages"))
        .dropna()
    )
    summary_rows = open_visits.select(
        "user_id", F.col("start_ts").alias("event_ts"), "zone_id", "messages"
    )
    message_rows = replayed_messages.union(new_messages.select(columns)).withColumn(
        "messages", F.lit(1)
    )
    return (
        _segment_into_visits(
            message_rows.unionByName(summary_rows, allowMissingColumns=True)
        )
        .join(
            open_visits.select("user_id", (F.col("visit_no") - 1).alias("unchanged")),
            "user_id",
            "left",
        )
        .withColumn("visit_no", F.col("visit_no") + F.zeroifnull("unchanged"))
        .drop("unchanged")
    )


def latest_long_stay(home_days: int = HOME_DAYS) -> Column:
    """Return the aggregate that finds a user's home: their latest visit of more than ``home_days`` days."""
    stay = F.struct(
        "visit_no", "zone_id", utc_day("start_ts").alias("since"), "stay_days"
    )
    return F.max(F.when(F.col("stay_days") > home_days, stay))


def _last_visit_value(column: str) -> Column:
    return F.max(F.when(F.col("is_last"), F.col(column)))


def find_homes(
    visits: DataFrame, zones: Zones, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return the home city of each user who has one, and whether they are currently ``away`` from it."""
    homes = (
        visits.groupBy("user_id")
        .agg(
            latest_long_stay(home_days).alias("home"),
            _last_visit_value("zone_id").alias("current_zone"),
        )
        .filter(F.col("home").isNotNull())
        .select("user_id", "home.*", "current_zone")
    )
    return zones.describe(homes, home_city="city_name").select(
        "user_id",
        "zone_id",
        "home_city",
        F.col("since").alias("home_since"),
        "stay_days",
        (F.col("current_zone") != F.col("zone_id")).alias("away"),
    )


def user_mart(visits: DataFrame, zones: Zones, home_days: int = HOME_DAYS) -> DataFrame:
    """Return each user's current city, home, cities visited in order, and the local time of their last message.

    ``travel_array`` is by definition a single array per user; it grows with the number of visits, not messages.
    """
    enriched = zones.describe(visits, city="city_name", timezone="timezone").withColumn(
        "local_time", to_local_time("end_ts")
    )
    users = enriched.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("visit_no", "city")))["city"].alias(
            "travel_array"
        ),
        latest_long_stay(home_days).alias("home"),
        _last_visit_value("local_time").alias("local_time"),
    )
    return users.select(
        "user_id",
        F.element_at("travel_array", -1).alias("act_city"),
        F.element_at("travel_array", F.col("home.visit_no").cast("int")).alias(
            "home_city"
        ),
        F.col("home.since").alias("home_since"),
        F.size("travel_array").cast("bigint").alias("travel_count"),
        "travel_array",
        "local_time",
    )


def get_current_cities(events: DataFrame, zones: Zones) -> DataFrame:
    """Return the city of each user's latest message, without computing visits. Ignores duplicate events."""
    latest = F.max(F.struct(*EVENT_ORDER, "lat", "lon")).alias("last")
    latest_messages = (
        events.filter(is_visit_message())
        .groupBy("user_id")
        .agg(latest)
        .select("user_id", "last.*")
    )
    enriched = zones.describe(zones.zoned(latest_messages), act_city="city_name")
    return enriched.select("user_id", "event_id", "event_ts", "zone_id", "act_city")
