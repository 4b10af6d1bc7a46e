"""Refit city centres to user positions with spherical k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import AXES, unit_vector, vector_to_lat_lon
from roamlake.plans.cities import Zones

# A mean of unit vectors shorter than this is floating-point noise and has no direction.
MIN_MEAN_LENGTH = 1e-12


def _update_centres(zones: Zones, points: DataFrame) -> Zones:
    """Run one spherical k-means iteration, moving each centre to the mean direction of its points."""
    vectors = (
        zones.zoned(points)
        .select(F.col("zone_id").alias("city_id"), "lat", "lon")
        .withColumns(unit_vector())
    )
    # Aggregating the union of cities and points takes one shuffle and keeps cities that have no points.
    means = (
        zones.cities.unionByName(vectors, allowMissingColumns=True)
        .groupBy("city_id")
        .agg(*[F.avg(name).alias(name) for name in (*AXES, "city_lat", "city_lon")])
    )
    has_direction = F.hypot(F.hypot("x", "y"), "z") > MIN_MEAN_LENGTH
    new_coords = {f"city_{name}": angle for name, angle in vector_to_lat_lon().items()}
    centres = {
        name: F.when(has_direction, angle).otherwise(F.col(name))
        for name, angle in new_coords.items()
    }
    return Zones(means.withColumns(centres).drop(*AXES))


def refit_centres(
    positions: DataFrame, zones: Zones, iterations: int = 10
) -> DataFrame:
    """Refit city centres to the materialized user ``positions`` and count each city's users before and after."""
    points = positions.select("lat", "lon")
    fitted_zones = zones
    for _ in range(iterations):
        fitted_zones = _update_centres(fitted_zones, points)
    centres = fitted_zones.cities.select("city_id", "city_lat", "city_lon").toDF(
        "zone_id", "centre_lat", "centre_lon"
    )
    for name, zone_lookup in (("users_before", zones), ("users_after", fitted_zones)):
        user_counts = (
            zone_lookup.zoned(points).groupBy("zone_id").agg(F.count("*").alias(name))
        )
        centres = centres.join(user_counts, "zone_id", "left").fillna(0, [name])
    return centres
