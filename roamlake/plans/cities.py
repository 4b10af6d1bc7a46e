"""Validate the city list and assign each position to a zone, defined as its nearest city."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from roamlake.functions.geo import haversine_km, unit_vector
from roamlake.functions.parsing import (
    parse_degrees,
    parse_id,
    parse_timezone,
    trim_to_null,
)
from roamlake.operators.nearest import knn_join
from roamlake.operators.ranking import first_per_group
from roamlake.operators.skew import lookup_join
from roamlake.plans.staging import is_located
from roamlake.scratch import materialize

CITY_SCHEMA = "city_id bigint, city_name string, city_lat double, city_lon double, timezone string"
INLINE_CITY_LIMIT = 200
# Rounding errors can put cosines that differ by less than this in the wrong order.
COSINE_TOLERANCE = 1e-14


@cache
def _required_fields() -> dict[str, Column]:
    return {
        "city_id": parse_id("id"),
        "city_name": trim_to_null("city"),
        "city_lat": parse_degrees("lat", 90),
        "city_lon": parse_degrees("lng", 180),
    }


def get_rejected_cities(raw_cities: DataFrame) -> DataFrame:
    """Return city file rows with a missing or invalid id, name or coordinate, including repeated headers."""
    return raw_cities.where(
        F.greatest(*[field.isNull() for field in _required_fields().values()])
    )


def clean_cities(raw_cities: DataFrame) -> DataFrame:
    """Parse cities and deduplicate by id, keeping the valid row that sorts first regardless of file order.

    The list is small and maintained by hand, so it is coalesced to one partition to avoid a shuffle.
    """
    required = _required_fields()
    fields = required | {"timezone": parse_timezone("timezone")}
    parsed = raw_cities.coalesce(1).select(
        *[field.alias(name) for name, field in fields.items()]
    )
    order_by = [
        "city_name",
        "city_lat",
        "city_lon",
        F.col("timezone").isNull(),
        "timezone",
    ]
    return first_per_group(parsed.dropna(subset=list(required)), ["city_id"], order_by)


def count_cities(raw_cities: DataFrame) -> tuple[int, int, int]:
    """For the rows of a city file, the numbers of cities, of rejected rows and of cities without a time zone."""
    city_flags = clean_cities(raw_cities).selectExpr(
        "true AS is_city", "timezone IS NULL AS lacks_zone"
    )
    all_flags = city_flags.union(
        get_rejected_cities(raw_cities).selectExpr("false", "false")
    ).coalesce(1)
    return tuple(
        all_flags.selectExpr(
            "count_if(is_city)", "count_if(NOT is_city)", "count_if(lacks_zone)"
        ).first()
    )


def _create_local_df(template_df: DataFrame, rows: Sequence[Row]) -> DataFrame:
    table = pa.Table.from_pylist(
        [row.asDict() for row in rows], to_arrow_schema(template_df.schema)
    )
    return template_df.sparkSession.createDataFrame(table)


class Zones:
    """Nearest-city lookups against a table with ``city_id``, ``city_lat``, ``city_lon`` and other attributes.

    A list of at most ``inline_limit`` cities is inlined into the generated code, so zone assignment needs no join
    or shuffle. A longer list is materialized and uses the distributed nearest-neighbour join.
    Both strategies use great-circle distance and break ties by lowest id.
    """

    def __init__(
        self, cities: DataFrame, inline_limit: int = INLINE_CITY_LIMIT
    ) -> None:
        head = cities.withColumns(unit_vector("city_lat", "city_lon")).take(
            inline_limit + 1
        )
        self._is_inline = len(head) <= inline_limit
        self.cities = (
            _create_local_df(cities, head) if self._is_inline else materialize(cities)
        )
        centres: dict[tuple[float, float], Row] = {}
        for city in sorted(head, key=lambda city: city.city_id):
            centres.setdefault((city.city_lat, city.city_lon), city)
        self._centres = list(centres.values())

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``zone_id``, which is null if the row has no position or the city list is empty."""
        if not self._centres:
            return points.withColumn("zone_id", F.lit(None).cast("bigint"))
        return (
            self._assign_inline(points)
            if self._is_inline
            else self._assign_by_join(points)
        )

    def has_zone(self) -> Column:
        """Return a predicate for rows that can be assigned a zone, without running the lookup."""
        return is_located() & F.lit(bool(self._centres))

    def zoned(self, points: DataFrame) -> DataFrame:
        """Filter to rows that can be assigned a zone and add ``zone_id``."""
        return self.assign(points.where(self.has_zone()))

    def describe(
        self, df: DataFrame, zone_col: str = "zone_id", **columns: str
    ) -> DataFrame:
        """Left join city attributes on ``zone_col``, e.g. ``describe(df, zone_name="city_name")``."""
        attributes = self.cities.select("city_id", *columns.values()).toDF(
            zone_col, *columns
        )
        enriched = df.join(
            F.broadcast(attributes) if self._is_inline else attributes, zone_col, "left"
        )
        return enriched.select(*df.columns, *columns)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``zone_id``, ``zone_name`` and ``distance_km`` to the city's centre."""
        enriched = self.describe(
            self.assign(points), zone_name="city_name", _lat="city_lat", _lon="city_lon"
        )
        return enriched.withColumn(
            "distance_km", haversine_km("lat", "lon", "_lat", "_lon")
        ).drop("_lat", "_lon")

    def with_distance_between(
        self, df: DataFrame, from_zone_col: str, to_zone_col: str
    ) -> DataFrame:
        """Add ``distance_km`` between the centres of the zones in two columns."""
        enriched = self.describe(df, from_zone_col, lat1="city_lat", lon1="city_lon")
        enriched = self.describe(
            enriched, to_zone_col, lat2="city_lat", lon2="city_lon"
        )
        return enriched.select(
            *df.columns,
            haversine_km("lat1", "lon1", "lat2", "lon2").alias("distance_km"),
        )

    def _assign_inline(self, points: DataFrame) -> DataFrame:
        """Assign the nearest city by highest cosine similarity, a dot product that needs no trigonometry per city.

        Falls back to comparing distances only when another cosine is within ``COSINE_TOLERANCE`` of the highest.
        """
        ids = ", ".join(f"{city.city_id}L" for city in self._centres)
        cosines = ", ".join(
            f"x * {city.x!r}D + y * {city.y!r}D + z * {city.z!r}D"
            for city in self._centres
        )
        best = "array_max(_cosines)"
        others = "array_remove(_cosines, array_max(_cosines))"
        is_unique = f"size({others}) = size(_cosines) - 1 AND nvl(array_max({others}), -2) < {best} - {COSINE_TOLERANCE}D"
        nearest_id = F.expr(
            f"if({is_unique}, element_at(array({ids}), int(array_position(_cosines, {best}))), NULL)"
        )
        # Non-nullable operands keep the generated code small enough for the JVM to compile.
        vector = {
            axis: F.coalesce(value, F.lit(1.0)) for axis, value in unit_vector().items()
        }
        # The explode blocks predicate pushdown on zone_id, which would copy the whole expression into each filter.
        zone_id = F.explode(
            F.array(F.when(is_located(), F.coalesce("_winner", self._by_distance)))
        )
        return (
            points.withColumns(vector)
            .withColumn("_cosines", F.expr(f"array({cosines})"))
            .select(*points.columns, nearest_id.alias("_winner"))
            .select(*points.columns, zone_id.alias("zone_id"))
        )

    @cached_property
    def _by_distance(self) -> Column:
        records = [
            {"id": city.city_id, "lat": city.city_lat, "lon": city.city_lon}
            for city in self._centres
        ]
        centres = F.from_json(
            F.lit(json.dumps(records)),
            "array<struct<id: bigint, lat: double, lon: double>>",
        )
        distances = F.transform(
            centres,
            lambda c: F.struct(haversine_km("lat", "lon", c.lat, c.lon), c.alias("to")),
        )
        return F.array_min(distances)["to"]["id"]

    def _assign_by_join(self, points: DataFrame) -> DataFrame:
        points = materialize(points)
        coord_cols = ["lat", "lon"]
        located = points.where(is_located())
        centres = self.cities.select("city_id", "city_lat", "city_lon").toDF(
            "target_id", *coord_cols
        )
        nearest = knn_join(located.select(coord_cols).distinct(), centres, coord_cols)
        zoned = lookup_join(
            located,
            nearest.select(*coord_cols, F.col("target_id").alias("zone_id")),
            coord_cols,
        )
        all_points = zoned.unionByName(
            points.where(~is_located()), allowMissingColumns=True
        )
        return all_points.select(*points.columns, "zone_id")
