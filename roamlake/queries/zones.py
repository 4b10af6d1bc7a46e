"""Audience analytics queries by city and venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.plans import audience, growth, maps, places
from roamlake.plans.centres import refit_centres
from roamlake.plans.channels import build_campaign_plan, get_top_channels
from roamlake.plans.contacts import get_subscribers
from roamlake.plans.positions import get_last_positions, get_registrations
from roamlake.queries.snapshot import Snapshot
from roamlake.scratch import materialize


def top_zones_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by user count and by message, reaction and subscription counts."""
    data = Snapshot(spark, data_dir)
    return audience.rank_zones_by_activity(data.zoned, data.zones)


def top_zones_by_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by new user registrations in each month."""
    data = Snapshot(spark, data_dir)
    return audience.rank_zones_by_registration(
        get_registrations(data.rows, data.zones), data.zones
    )


def activity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten grid cells in each city by active user count."""
    return audience.find_hotspots(Snapshot(spark, data_dir).zoned)


def get_zone_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, distinct user counts and user growth per city by day, week and month."""
    return audience.count_activity_by_period(Snapshot(spark, data_dir).zoned)


def get_zone_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day active user counts per city."""
    data = Snapshot(spark, data_dir)
    return audience.count_rolling_active_users(data.zones.zoned(data.rows))


def get_zone_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates by week for each city's weekly cohorts of new users."""
    data = Snapshot(spark, data_dir)
    return audience.compute_retention(data.rows, data.zones)


def get_zone_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's activity by local weekday and hour."""
    data = Snapshot(spark, data_dir)
    return audience.build_local_hour_profile(data.zoned, data.zones)


def find_zone_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a city's activity was over three standard deviations above its mean for the prior four weeks."""
    return audience.detect_activity_spikes(Snapshot(spark, data_dir).zoned)


def get_zone_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by reach among the users last seen in each city."""
    data = Snapshot(spark, data_dir)
    return get_top_channels(get_subscribers(data.rows), materialize(data.locations))


def zone_centres_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each city's centre to its users' last known positions."""
    data = Snapshot(spark, data_dir)
    return refit_centres(materialize(get_last_positions(data.rows)), data.zones)


def find_nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest venue for each geolocated event."""
    data = Snapshot(spark, data_dir)
    return places.find_nearest_places(data.located, data.places)


def place_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and returning users within 500 metres of each venue."""
    data = Snapshot(spark, data_dir)
    return places.compute_footfall(data.located, materialize(data.places))


def zone_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's weekly user growth into new, retained, reactivated and churned users."""
    data = Snapshot(spark, data_dir)
    return growth.compute_growth_accounting(data.zones.zoned(data.rows))


def zone_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per city who react, subscribe, send a message and make a friend in their first two weeks."""
    data = Snapshot(spark, data_dir)
    return growth.build_activation_funnel(data.rows, data.zones)


def zone_campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five channels per city to maximize their combined reach among its users."""
    data = Snapshot(spark, data_dir)
    return build_campaign_plan(get_subscribers(data.rows), materialize(data.locations))


def anonymous_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a k-anonymous heat map of last known positions, with at least five users per grid cell."""
    return maps.anonymous_heat_map(get_last_positions(Snapshot(spark, data_dir).rows))


def find_city_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that have multiple active users but are far from every listed city."""
    data = Snapshot(spark, data_dir)
    return maps.find_city_list_gaps(data.rows, data.zones)
