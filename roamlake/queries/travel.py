"""Queries for travel between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.plans import travel
from roamlake.plans.contacts import get_friendships
from roamlake.queries.snapshot import Snapshot
from roamlake.scratch import materialize


def travel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of visit counts per user."""
    return travel.build_travel_histogram(Snapshot(spark, data_dir).visits)


def popular_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destination cities by popularity and report the length of stay."""
    data = Snapshot(spark, data_dir)
    return travel.rank_destinations(data.visits, data.zones)


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves between each pair of cities by month."""
    data = Snapshot(spark, data_dir)
    return travel.compute_city_flows(data.visits, data.zones)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start and end in a user's home city, with their routes."""
    data = Snapshot(spark, data_dir)
    return travel.find_round_trips(materialize(data.visits), data.zones)


def relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change of a user's home city, with its date."""
    return travel.find_relocations(Snapshot(spark, data_dir).visits)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes of three to five cities shared by multiple travellers."""
    return travel.find_frequent_routes(Snapshot(spark, data_dir).visits)


def get_zone_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents and visitors per city and day, including users who sent no messages that day."""
    return travel.compute_daily_presence(Snapshot(spark, data_dir).visits)


def get_travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mutual contacts with overlapping visits to the same city while away from home."""
    data = Snapshot(spark, data_dir)
    return travel.find_travel_companions(
        materialize(data.visits), get_friendships(data.rows)
    )


def get_visitor_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home cities of each city's visitors, with the total length of stay."""
    return travel.compute_visitor_origins(materialize(Snapshot(spark, data_dir).visits))
