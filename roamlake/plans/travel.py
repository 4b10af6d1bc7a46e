"""Travel frequency, destinations and companions, all derived from ``plans.visits.visits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.times import HOUR_SECONDS, month_start, seconds_between, utc_day
from roamlake.operators.pairs import PAIR_KEYS
from roamlake.operators.sets import find_common_items
from roamlake.operators.skew import lookup_join, pair_join
from roamlake.operators.timeline import Timeline, with_lags, with_running_sum
from roamlake.plans.cities import Zones
from roamlake.plans.visits import HOME_DAYS, latest_long_stay
from roamlake.scratch import materialize


def get_moves(visits: DataFrame) -> DataFrame:
    """Return every visit after a user's first, with the previous zone as ``from_zone``."""
    arrivals = with_lags(visits, "visit_no", "zone_id", 1).filter(F.col("visit_no") > 1)
    return arrivals.withColumnRenamed("zone_id_1", "from_zone")


def with_home_zone(visits: DataFrame) -> DataFrame:
    """Add ``home_zone`` to materialized visits, dropping users who have no home."""
    homes = (
        visits.groupBy("user_id")
        .agg(latest_long_stay()["zone_id"].alias("home_zone"))
        .dropna()
    )
    return lookup_join(visits, homes, ["user_id"])


def build_travel_histogram(visits: DataFrame) -> DataFrame:
    """Count users by number of visits. The unpartitioned windows process only one row per distinct visit count."""
    total_users = F.sum("users").over(Window.partitionBy())
    return (
        visits.filter("is_last")
        .groupBy(F.col("visit_no").alias("travel_count"))
        .agg(F.count("*").alias("users"))
        .withColumn("share", F.col("users") / total_users)
        .withColumn(
            "cumulative_share",
            F.sum("users").over(Window.orderBy("travel_count")) / total_users,
        )
    )


def rank_destinations(visits: DataFrame, zones: Zones) -> DataFrame:
    """Rank cities by arrivals. The exact median buffers one counter per distinct stay length, not every stay."""
    destinations = (
        visits.filter(F.col("visit_no") > 1)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_distinct("user_id").alias("travellers"),
            F.median("stay_days").alias("median_stay_days"),
        )
    )
    rank = (
        F.rank()
        .over(Window.orderBy(F.col("arrivals").desc()))
        .alias("destination_rank")
    )
    enriched = zones.describe(destinations, zone_name="city_name")
    return enriched.select(
        "zone_id", "zone_name", "arrivals", "travellers", "median_stay_days", rank
    )


def compute_visitor_origins(visits: DataFrame) -> DataFrame:
    """Aggregate materialized visits by zone and visitor home zone. ``share`` is the fraction of the zone's visitors."""
    return (
        with_home_zone(visits)
        .filter(F.col("zone_id") != F.col("home_zone"))
        .groupBy("zone_id", "home_zone")
        .agg(
            F.count_distinct("user_id").alias("visitors"),
            F.count("*").alias("stays"),
            F.sum("stay_days").alias("stay_days"),
        )
        .withColumn(
            "share",
            F.col("visitors") / F.sum("visitors").over(Window.partitionBy("zone_id")),
        )
    )


def compute_city_flows(visits: DataFrame, zones: Zones) -> DataFrame:
    """Compute the monthly origin-destination matrix. ``net_moves`` subtracts the moves in the opposite direction."""
    zone_pair_window = Window.partitionBy(
        "month", F.least("from_zone", "to_zone"), F.greatest("from_zone", "to_zone")
    )
    flows = (
        get_moves(visits)
        .groupBy(
            month_start(utc_day("start_ts")).alias("month"),
            "from_zone",
            F.col("zone_id").alias("to_zone"),
        )
        .agg(
            F.count("*").alias("moves"), F.count_distinct("user_id").alias("travellers")
        )
        .withColumn(
            "net_moves", 2 * F.col("moves") - F.sum("moves").over(zone_pair_window)
        )
    )
    return zones.with_distance_between(flows, "from_zone", "to_zone")


def find_round_trips(visits: DataFrame, zones: Zones) -> DataFrame:
    """Find trips that start and end at a user's home. ``visits`` should be materialized.

    Two home visits always have a trip between them, so the running count of home visits is the trip number.
    """
    at_home = F.col("zone_id") == F.col("home_zone")
    with_trip_no = with_running_sum(
        with_home_zone(visits),
        Timeline.of_positions("visit_no"),
        at_home.cast("int"),
        "trip_no",
    )
    stops = zones.with_distance_between(
        with_trip_no.filter(~at_home & (F.col("trip_no") > 0)), "home_zone", "zone_id"
    )
    return (
        stops.groupBy("user_id", "trip_no")
        .agg(
            F.min("start_ts").alias("left_ts"),
            F.max("end_ts").alias("back_ts"),
            F.sort_array(F.collect_list(F.struct("visit_no", "zone_id")))[
                "zone_id"
            ].alias("route"),
            F.max("distance_km").alias("farthest_km"),
            F.bool_or("is_last").alias("still_away"),
        )
        .filter(~F.col("still_away"))
        .drop("still_away")
    )


def find_relocations(visits: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Find each change of a user's home. A user has at most one long stay per month, which bounds the window size."""
    user_window = Window.partitionBy("user_id").orderBy("visit_no")
    return (
        visits.filter(F.col("stay_days") > home_days)
        .withColumn("from_zone", F.lag("zone_id").over(user_window))
        .filter(F.col("from_zone") != F.col("zone_id"))
        .select(
            "user_id",
            F.row_number().over(user_window).alias("move_no"),
            "from_zone",
            F.col("zone_id").alias("to_zone"),
            utc_day("start_ts").alias("moved_on"),
        )
    )


def find_frequent_routes(
    visits: DataFrame, lengths: range = range(3, 6), min_travellers: int = 2
) -> DataFrame:
    """Find sequences of consecutive cities, such as ``1>14>1``, followed by at least ``min_travellers`` users."""
    max_lag = max(lengths) - 1
    zone_columns = [f"zone_id_{lag}" for lag in range(max_lag, 0, -1)] + ["zone_id"]
    routes = [
        F.struct(
            F.concat_ws(">", *zone_columns[-stops:]).alias("route"),
            F.lit(stops).alias("stops"),
        )
        for stops in lengths
    ]
    return (
        with_lags(visits, "visit_no", "zone_id", max_lag)
        .select("user_id", "visit_no", F.inline(F.array(*routes)))
        .filter(F.col("visit_no") >= F.col("stops"))
        .groupBy("route", "stops")
        .agg(
            F.count_distinct("user_id").alias("travellers"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("travellers") >= min_travellers)
    )


def compute_daily_presence(visits: DataFrame) -> DataFrame:
    """Count residents, visitors and users without a home per zone and day, including days with no events.

    A day is attributed to the visit in progress at the end of that day, so a user has at most one such visit per day.
    Arrivals and departures are aggregated per zone first; only the running totals are exploded into daily rows.
    """
    zone = F.col("zone_id")
    home = F.col("home.zone_id")
    categories = {
        "residents": home == zone,
        "visitors": home != zone,
        "no_home": home.isNull(),
    }
    arrival = F.struct(utc_day("start_ts").alias("day"), F.lit(1).alias("step"))
    departure = F.struct(
        (utc_day("end_ts") + F.col("is_last").cast("int")).alias("day"),
        F.lit(-1).alias("step"),
    )
    zone_window = Window.partitionBy("zone_id").orderBy("day")
    running_totals = {name: F.sum(name).over(zone_window) for name in categories}
    return (
        visits.filter((F.col("stay_days") > 0) | F.col("is_last"))
        .withColumn("home", latest_long_stay().over(Window.partitionBy("user_id")))
        .select("zone_id", "home", F.inline(F.array(arrival, departure)))
        .groupBy("zone_id", "day")
        .agg(
            *[
                F.sum(F.when(condition, F.col("step")).otherwise(0)).alias(name)
                for name, condition in categories.items()
            ]
        )
        .withColumns({"next_day": F.lead("day").over(zone_window), **running_totals})
        .filter(F.greatest(*categories) > 0)
        .select(
            "zone_id",
            F.explode(F.sequence("day", F.col("next_day") - 1)).alias("presence_day"),
            *categories,
        )
    )


def find_travel_companions(visits: DataFrame, friendships: DataFrame) -> DataFrame:
    """Find friends with overlapping visits to a city that is home to neither. ``visits`` should be materialized.

    Visits are joined on user, zone and day, and each overlap is counted once, on the day it starts.
    """
    away_visits = with_home_zone(visits).filter(
        "zone_id != home_zone AND start_ts < end_ts"
    )
    days = F.explode(F.sequence(utc_day("start_ts"), utc_day("end_ts"))).alias("day")
    daily_stays = materialize(
        away_visits.select(
            "user_id", "zone_id", days, F.struct("start_ts", "end_ts").alias("stay")
        )
    )
    join_keys = ["zone_id", "day"]
    overlap_start = F.greatest("left.start_ts", "right.start_ts")
    overlap_end = F.least("left.end_ts", "right.end_ts")
    shared_days = materialize(
        find_common_items(
            friendships, PAIR_KEYS, daily_stays.drop("stay").distinct(), "user_id"
        )
    )
    with_left = materialize(
        pair_join(
            shared_days,
            daily_stays.toDF("user_left", *join_keys, "left"),
            ["user_left", *join_keys],
        )
    )
    return (
        pair_join(
            with_left,
            daily_stays.toDF("user_right", *join_keys, "right"),
            ["user_right", *join_keys],
        )
        .filter(
            (overlap_start < overlap_end) & (utc_day(overlap_start) == F.col("day"))
        )
        .groupBy(*PAIR_KEYS, "zone_id")
        .agg(
            F.count("*").alias("shared_stays"),
            (F.sum(seconds_between(overlap_start, overlap_end)) / HOUR_SECONDS).alias(
                "hours_together"
            ),
            F.min(overlap_start).alias("first_together_ts"),
        )
    )
