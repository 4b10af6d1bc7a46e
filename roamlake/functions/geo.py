"""Positions and distances on a spherical Earth. Coordinates are always in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamlake.functions.columns import ColumnOrName, as_column, is_true

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
AXES = ("x", "y", "z")


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether both coordinates are in range. The result is never null; NaN is out of range."""
    return is_true(as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180))


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two valid positions, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    half_angle = F.asin(
        F.sqrt(lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term)
    )
    # For antipodal points, rounding can push the sine just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(half_angle, F.lit(math.pi / 2))


def unit_vector(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Convert a position to ``x``, ``y`` and ``z`` on the unit sphere, for use with ``withColumns``.

    Euclidean distance between these vectors ranks pairs the same way as great-circle distance,
    but needs no per-pair trigonometry and no special handling of the poles or the antimeridian.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}


def vector_to_lat_lon() -> dict[str, Column]:
    """Convert the direction vector ``x``, ``y``, ``z``, such as a sum of unit vectors, to ``lat`` and ``lon``."""
    return {
        "lat": F.degrees(F.atan2("z", F.hypot("x", "y"))),
        "lon": F.degrees(F.atan2("y", "x")),
    }


def squared_chord(km: float) -> float:
    """Return the squared Euclidean distance between unit vectors that are ``km`` apart on the surface."""
    return (2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2


def grid_cell(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Return ``cell_y`` and ``cell_x`` on the 0.01-degree (about 1 km) grid used in reports."""
    return {
        "cell_y": F.floor(as_column(lat) * 100).cast("int"),
        "cell_x": F.floor(as_column(lon) * 100).cast("int"),
    }
