"""Parse the venue list and match events to venues. The list may have millions of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.columns import is_true
from roamlake.functions.parsing import (
    parse_degrees,
    parse_id,
    parse_timezone,
    trim_to_null,
)
from roamlake.functions.times import utc_day
from roamlake.operators.catchment import COUNT_COLUMNS, audiences_within
from roamlake.operators.nearest import knn_join
from roamlake.operators.ranking import first_per_group
from roamlake.operators.skew import lookup_join
from roamlake.scratch import materialize

PLACE_LINE_SCHEMA = "line_id bigint, line string"
PLACE_SCHEMA = "place_id bigint, place_name string, place_lat double, place_lon double, timezone string"
REQUIRED_FIELDS = ("place_id", "place_name", "place_lat", "place_lon")
FIELDS_PER_LINE = 5


def _parse_lines(lines: DataFrame) -> DataFrame:
    place_id, name, lat, lon, timezone = (
        F.get("fields", index) for index in range(FIELDS_PER_LINE)
    )
    return lines.withColumn("fields", F.split("line", ";")).withColumns(
        {
            "place_id": parse_id(place_id),
            "place_name": trim_to_null(name),
            "place_lat": parse_degrees(lat, 90),
            "place_lon": parse_degrees(lon, 180),
            "timezone": parse_timezone(timezone),
        }
    )


def _is_valid() -> Column:
    is_complete = F.least(*[F.col(name).isNotNull() for name in REQUIRED_FIELDS])
    return is_true(F.size("fields") == FIELDS_PER_LINE) & is_complete


def clean_places(lines: DataFrame) -> DataFrame:
    """One typed row per place id, from its first valid line of ``id;name;lat;lng;timezone``."""
    valid = (
        _parse_lines(lines)
        .filter(_is_valid())
        .select("line_id", *REQUIRED_FIELDS, "timezone")
    )
    return first_per_group(valid, ["place_id"], ["line_id"]).drop("line_id")


def get_invalid_place_lines(lines: DataFrame) -> DataFrame:
    return _parse_lines(lines).filter(~_is_valid()).select(lines.columns)


def _select_positions(places: DataFrame, id_column: str) -> DataFrame:
    return places.select("place_id", "place_lat", "place_lon").toDF(
        id_column, "lat", "lon"
    )


def find_nearest_places(located: DataFrame, places: DataFrame) -> DataFrame:
    """Find each located event's nearest venue, with no distance limit. Each distinct position is searched once."""
    events = materialize(located.select("event_id", "user_id", "lat", "lon"))
    position_keys = ["lat", "lon"]
    nearest = knn_join(
        events.select(position_keys).distinct(),
        _select_positions(places, "target_id"),
        position_keys,
    )
    matched = lookup_join(events, nearest, position_keys)
    return matched.select(
        "event_id", "user_id", F.col("target_id").alias("place_id"), "distance_km"
    )


def compute_footfall(
    located: DataFrame, places: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Count events, users and returning users within ``radius_km`` of each venue in materialized ``places``."""
    day = utc_day("event_ts")
    user_positions = materialize(
        located.groupBy("user_id", "lat", "lon").agg(
            F.count("*").alias("events"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    venues = _select_positions(places, "place_id")
    footfall = lookup_join(
        venues,
        audiences_within(user_positions, venues, radius_km),
        ["lat", "lon"],
        "left",
    )
    return footfall.select("place_id", *COUNT_COLUMNS).fillna(0)
