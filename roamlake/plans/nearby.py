"""User proximity queries. ``locations`` is the materialized output of ``plans.positions.get_last_locations``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.columns import is_true
from roamlake.functions.geo import AXES, unit_vector
from roamlake.functions.times import utc_day
from roamlake.operators.density import with_dense_areas, with_neighbour_counts
from roamlake.operators.nearest import knn_join
from roamlake.operators.pairs import PAIR_KEYS, user_pair, join_both_users
from roamlake.operators.proximity import other_is_within
from roamlake.operators.ranking import top_per_group
from roamlake.operators.skew import lookup_join
from roamlake.operators.spacetime import spatiotemporal_self_join
from roamlake.plans.contacts import with_contact_flag
from roamlake.plans.friends import NEARBY_KM
from roamlake.scratch import materialize


def count_neighbours(
    locations: DataFrame, contacts: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Count the users within ``radius_km`` of each user, and how many of them are not ``contacts``.

    The stranger count is neighbours minus nearby contacts, so only contacts need pairwise comparison.
    """
    vectors = locations.withColumns(unit_vector()).select("user_id", *AXES)
    nearby_contact_counts = (
        join_both_users(materialize(contacts), vectors)
        .filter(other_is_within(radius_km))
        .select(F.explode(F.array(*PAIR_KEYS)).alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    return (
        with_neighbour_counts(
            locations.select("user_id", "zone_id", "lat", "lon"), radius_km
        )
        .join(nearby_contact_counts, "user_id", "left")
        .select(
            "user_id",
            "zone_id",
            "neighbours",
            (F.col("neighbours") - F.zeroifnull("count")).alias("strangers"),
        )
    )


def find_nearest_users(locations: DataFrame, k: int = 5) -> DataFrame:
    """Find each user's ``k`` nearest other users, with no distance limit."""
    users = locations.select("user_id", "zone_id", "lat", "lon")
    candidates = knn_join(
        users, users.withColumnRenamed("user_id", "target_id"), ["user_id"], k=k + 1
    )
    neighbours = candidates.filter(F.col("target_id") != F.col("user_id"))
    nearest = materialize(
        top_per_group(neighbours, ["user_id"], ["rank"], k, "neighbour_rank")
    )
    zones = users.select("user_id", "zone_id").toDF("target_id", "target_zone")
    return lookup_join(nearest, zones, ["target_id"]).select(
        "user_id",
        "neighbour_rank",
        F.col("target_id").alias("neighbour_id"),
        "distance_km",
        is_true(F.col("zone_id") == F.col("target_zone")).alias("same_zone"),
    )


def find_encounters(
    located: DataFrame,
    contacts: DataFrame,
    radius_km: float = 0.1,
    seconds: int = 15 * 60,
) -> DataFrame:
    """Find user pairs with events close in both space and time.

    ``located`` is a materialized table of events. Each encounter uses the earlier event's timestamp.
    """
    encounters = (
        spatiotemporal_self_join(located, radius_km, seconds)
        .groupBy(*user_pair())
        .agg(
            F.count_distinct(utc_day("event_ts")).alias("days_met"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    return with_contact_flag(encounters, contacts.select(*PAIR_KEYS))


def dense_areas(
    locations: DataFrame, radius_km: float = 0.5, min_neighbours: int = 3
) -> DataFrame:
    """Return each user's density-based cluster, if any, and the number of users in it."""
    points = locations.select("user_id", "zone_id", "lat", "lon")
    users = materialize(with_dense_areas(points, "user_id", radius_km, min_neighbours))
    in_area = F.col("area_id").isNotNull()
    sizes = users.groupBy("area_id").agg(F.count("*").alias("area_users"))
    return (
        lookup_join(users.filter(in_area), sizes, ["area_id"])
        .unionByName(users.filter(~in_area), allowMissingColumns=True)
        .select("user_id", "zone_id", "is_core", "area_id", "area_users")
    )
