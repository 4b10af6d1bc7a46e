"""Per-user queries for location history, home city and mobility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.plans import mobility, positions, stays
from roamlake.plans.visits import (
    VISIT_COLUMNS,
    get_current_cities,
    find_homes,
    user_mart,
)
from roamlake.queries.snapshot import Snapshot


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive messages from the same city into visits."""
    return Snapshot(spark, data_dir).visits.select(VISIT_COLUMNS)


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent city in which each user stayed for more than 27 days."""
    data = Snapshot(spark, data_dir)
    return find_homes(data.visits, data.zones)


def act_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of each user's latest message, with no lookback limit."""
    data = Snapshot(spark, data_dir)
    return get_current_cities(data.rows, data.zones)


def get_travel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit count and ordered list of visited cities over the full history."""
    data = Snapshot(spark, data_dir)
    return user_mart(data.visits, data.zones).select(
        "user_id", "travel_count", "travel_array"
    )


def last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and zone of each user's latest geolocated subscription or direct message."""
    return Snapshot(spark, data_dir).locations


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time of each user's first message and first event of any type."""
    data = Snapshot(spark, data_dir)
    return positions.get_registrations(data.rows, data.zones)


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time of each user's latest event, in the time zone where it occurred."""
    data = Snapshot(spark, data_dir)
    return positions.get_last_local_times(data.rows, data.zones)


def events_position_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates for reactions and subscriptions from the user's last message."""
    data = Snapshot(spark, data_dir)
    return positions.impute_positions(data.events, data.zones)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout and assign a city to each session."""
    data = Snapshot(spark, data_dir)
    return mobility.sessionize(data.events, data.zones)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive user positions over 100 km apart that imply a speed above 1000 km/h."""
    return mobility.impossible_travel(Snapshot(spark, data_dir).located)


def user_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's total distance travelled, distance from their first position and city count."""
    data = Snapshot(spark, data_dir)
    return mobility.compute_user_mobility(data.tracks, data.zones)


def get_home_work_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's usual location at night and during working hours."""
    data = Snapshot(spark, data_dir)
    return mobility.find_commute_anchors(data.zones.zoned(data.rows), data.zones)


def get_step_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute great-circle distance, elapsed time and speed from each geolocated event's predecessor, if any."""
    return mobility.with_steps(Snapshot(spark, data_dir).located).select(
        mobility.STEP_COLUMNS
    )


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect locations where a user stayed for at least 20 minutes, at a much finer granularity than city visits."""
    data = Snapshot(spark, data_dir)
    return stays.stay_points(data.located, data.zones)


def get_preferred_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hour at which each user is most often active, for scheduling notifications."""
    data = Snapshot(spark, data_dir)
    return mobility.find_preferred_hours(data.zones.zoned(data.rows), data.zones)
