"""Grid-based audience maps that are independent of city boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import utc_day
from roamlake.plans.cities import Zones

# Side lengths of the nested grid cells in degrees, from about 400 m to the whole world.
SQUARE_SIDES = tuple(2.0**power for power in range(-8, 11, 2))


def _south_west_corner(
    side: float | Column, lat_col: str = "lat", lon_col: str = "lon"
) -> list[Column]:
    """Return ``south`` and ``west`` of the grid cell containing a position. The grid origin is (-90, -180)."""
    return [
        (F.floor((F.col(lat_col) + 90) / side) * side - 90).alias("south"),
        (F.floor((F.col(lon_col) + 180) / side) * side - 180).alias("west"),
    ]


def anonymous_heat_map(positions: DataFrame, min_users: int = 5) -> DataFrame:
    """Count users per grid cell at the finest resolution that keeps at least ``min_users`` in every cell.

    Users in a cell below the threshold are rolled up to its parent cell, and no user is counted twice.
    Any remainder still below the threshold in the global cell is suppressed.
    """
    side = F.col("side_degrees")
    users = F.col("users")
    cells = positions.select(F.col("lat").alias("south"), F.col("lon").alias("west"))
    cells = cells.withColumns(
        {"side_degrees": F.lit(SQUARE_SIDES[0]), "users": F.lit(1)}
    )
    for next_side in SQUARE_SIDES:
        resized = cells.withColumn(
            "side_degrees", F.when(users >= min_users, side).otherwise(next_side)
        )
        cells = resized.groupBy(side, *_south_west_corner(side, "south", "west")).agg(
            F.sum(users).alias("users")
        )
    return cells.filter(users >= min_users)


def find_city_list_gaps(
    events: DataFrame, zones: Zones, min_km: float = 25.0, min_users: int = 2
) -> DataFrame:
    """Find half-degree grid cells where at least ``min_users`` are active more than ``min_km`` from any listed city.

    These are candidates for the next version of the city list. The position (0, 0) is excluded because faulty
    devices report it. Unaffected by duplicate events.
    """
    remote_events = zones.locate(events.filter("lat != 0 OR lon != 0")).filter(
        F.col("distance_km") > min_km
    )
    return (
        remote_events.groupBy(*_south_west_corner(0.5), "user_id")
        .agg(
            F.count_distinct(utc_day("event_ts")).alias("days"),
            F.min("distance_km").alias("distance_km"),
        )
        .groupBy("south", "west")
        .agg(
            F.count("*").alias("users"),
            F.sum("days").alias("user_days"),
            F.min("distance_km").alias("nearest_km"),
        )
        .filter(F.col("users") >= min_users)
    )
