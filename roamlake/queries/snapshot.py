"""Access to a directory with one Parquet table per input, and to derived DataFrames shared by queries."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange
from roamlake.plans.cities import Zones, clean_cities
from roamlake.plans.friends import suggestions
from roamlake.plans.places import PLACE_LINE_SCHEMA, clean_places
from roamlake.plans.positions import get_last_locations
from roamlake.plans.staging import (
    EVENT_COLUMNS,
    deduplicate_events,
    flatten_valid_events,
    is_located,
)
from roamlake.plans.visits import is_visit_message, build_visits_from_zoned
from roamlake.scratch import materialize, new_scratch_path
from roamlake.sources.city_file import CITY_FILE_SCHEMA, write_city_file
from roamlake.sources.event_log import read_log, read_updates
from roamlake.sources.folders import read_table

RUN_DATE = date(2022, 5, 31)
DEPTH = 30


class Snapshot:
    """Lazy access to ``geo_events``, ``event_updates``, ``geo_cities`` and the other tables in a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def workspace(self) -> str:
        """Return a new scratch path for a job's output."""
        return new_scratch_path(self.spark, "lake")

    def city_file(self, table: str = "geo_cities") -> str:
        """Export a city table as the semicolon-delimited CSV that the jobs read, and return its path."""
        path = new_scratch_path(self.spark, table)
        write_city_file(
            read_table(self.spark, self.path(table), CITY_FILE_SCHEMA), path
        )
        return path

    @property
    def log_path(self) -> str:
        return self.path("geo_events")

    @cached_property
    def raw(self) -> DataFrame:
        return read_log(self.spark, self.log_path)

    @cached_property
    def updates(self) -> DataFrame:
        return read_updates(self.spark, self.path("event_updates"))

    @cached_property
    def zones(self) -> Zones:
        return Zones(
            clean_cities(
                read_table(self.spark, self.path("geo_cities"), CITY_FILE_SCHEMA)
            )
        )

    @cached_property
    def places(self) -> DataFrame:
        return clean_places(
            read_table(self.spark, self.path("place_lines"), PLACE_LINE_SCHEMA)
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Valid events before deduplication. Plans unaffected by duplicates use these to avoid a full log shuffle."""
        return flatten_valid_events(self.raw)

    @cached_property
    def events(self) -> DataFrame:
        return self._distinct(F.lit(True))

    @cached_property
    def located(self) -> DataFrame:
        return self._distinct(is_located())

    @cached_property
    def tracks(self) -> DataFrame:
        """Materialized projection of geolocated events: user ID, timestamp, event ID and coordinates."""
        return materialize(
            self.located.select("user_id", "event_ts", "event_id", "lat", "lon")
        )

    @cached_property
    def zoned(self) -> DataFrame:
        return self.zones.zoned(self.located)

    @cached_property
    def users(self) -> DataFrame:
        return self.rows.select("user_id").distinct()

    @cached_property
    def visits(self) -> DataFrame:
        return build_visits_from_zoned(
            self.zones.zoned(self._distinct(is_visit_message()))
        )

    @cached_property
    def locations(self) -> DataFrame:
        return get_last_locations(self.rows, self.zones)

    def rows_in(self, days: DayRange) -> DataFrame:
        """Filter ``rows`` to the date partitions in ``days``."""
        return self.rows.filter(days.covers())

    def suggestions(self, run_date: date, depth: int) -> DataFrame:
        """Compute the friend suggestions for a daily run."""
        return suggestions(self.rows_in(DayRange.lookback(run_date, depth)), self.zones)

    def _distinct(self, condition: Column) -> DataFrame:
        return deduplicate_events(self.rows.filter(condition)).select(EVENT_COLUMNS)
