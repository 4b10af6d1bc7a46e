"""Load the city and venue dimensions, and keep stored events in sync with the city list."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.jobs.lock import exclusive_run
from roamlake.operators.changes import diff
from roamlake.plans.cities import (
    CITY_SCHEMA,
    Zones,
    clean_cities,
    count_cities,
    get_rejected_cities,
)
from roamlake.plans.places import (
    PLACE_LINE_SCHEMA,
    PLACE_SCHEMA,
    clean_places,
    get_invalid_place_lines,
)
from roamlake.plans.staging import (
    EVENT_SCHEMA,
    deduplicate_events,
    flatten_valid_events,
    is_located,
)
from roamlake.scratch import materialize
from roamlake.session import run_concurrently
from roamlake.sources.city_file import (
    CITY_FILE_SCHEMA,
    InvalidCityFileError,
    read_city_file,
)
from roamlake.sources.event_log import read_log
from roamlake.sources.folders import read_table
from roamlake.sources.tables import TableSpec, CopyOnWriteTable

CITY_LAYOUT = TableSpec.bucketed(CITY_SCHEMA, ["city_id"], buckets=1)
ZONED_SCHEMA = f"{EVENT_SCHEMA}, zone_id bigint, zone_name string, distance_km double"
ZONED_LAYOUT = TableSpec(ZONED_SCHEMA, ["event_id"], "date", keeps_replaced=True)
ZONE_COLUMNS = ["zone_id", "zone_name", "distance_km"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The stored, typed table and the number of rejected input rows."""

    table: DataFrame
    rejected: int


def _write_rejected_rows(df: DataFrame, path: str, schema: str) -> int:
    df.write.parquet(path, "overwrite")
    count = read_table(df.sparkSession, path, schema).count()
    log.info("set %d rows aside in %s", count, path)
    return count


def city_table(spark: SparkSession, lake: str) -> CopyOnWriteTable:
    return CopyOnWriteTable(spark, f"{lake}/cities", CITY_LAYOUT)


def zoned_table(spark: SparkSession, lake: str) -> CopyOnWriteTable:
    """Return the lake's table of events with their nearest city, partitioned by ``date``."""
    return CopyOnWriteTable(spark, f"{lake}/zoned", ZONED_LAYOUT)


def load_zones(
    spark: SparkSession, city_file: str, allow_no_cities: bool = False
) -> Zones:
    """Load zones from a city file and log its data quality issues, without writing anything.

    Raises ``InvalidCityFileError`` if the file has no valid city, unless ``allow_no_cities`` is set.
    """
    raw = read_city_file(spark, city_file)
    zones, (city_count, *issue_counts) = run_concurrently(
        spark, [lambda: Zones(clean_cities(raw)), lambda: count_cities(raw)]
    )
    level = logging.WARNING if any(issue_counts) else logging.INFO
    log.log(
        level,
        "%s: %d cities, %d rejected rows, %d cities without a time zone",
        city_file,
        city_count,
        *issue_counts,
    )
    if not city_count and not allow_no_cities:
        raise InvalidCityFileError(f"{city_file} yields no valid city")
    return zones


def write_rejected_cities(raw: DataFrame, lake: str) -> int:
    """Write the invalid rows of a city file and return their count."""
    return _write_rejected_rows(
        get_rejected_cities(raw), f"{lake}/cities_rejected", CITY_FILE_SCHEMA
    )


def load_cities(spark: SparkSession, city_file: str, lake: str) -> LoadResult:
    """Load the valid cities from the analysts' file and write the invalid rows to ``cities_rejected``."""
    raw = read_city_file(spark, city_file)
    table = city_table(spark, lake)
    table.replace(clean_cities(raw))
    return LoadResult(table.read(), write_rejected_cities(raw, lake))


def load_places(spark: SparkSession, source: str, lake: str) -> LoadResult:
    """Load venues from a table of numbered lines and write the invalid lines to ``places_rejected``."""
    lines = read_table(spark, source, PLACE_LINE_SCHEMA)
    clean_places(lines).write.parquet(f"{lake}/places", "overwrite")
    rejected_count = _write_rejected_rows(
        get_invalid_place_lines(lines), f"{lake}/places_rejected", PLACE_LINE_SCHEMA
    )
    return LoadResult(read_table(spark, f"{lake}/places", PLACE_SCHEMA), rejected_count)


def write_zoned_events(
    spark: SparkSession, source: str, zones: Zones, lake: str
) -> None:
    """Write every event in the log with its nearest city, for reuse by downstream jobs."""
    zoned_table(spark, lake).replace(
        zones.locate(deduplicate_events(flatten_valid_events(read_log(spark, source))))
    )


def rezone(
    spark: SparkSession,
    revised_city_file: str,
    lake: str,
    allow_no_cities: bool = False,
) -> DataFrame:
    """Sync a lake's cities and zoned events with a new version of the city list.

    Only date partitions where a zone id, zone name or distance changes are rewritten, so a rerun writes nothing.
    Returns the events that were reassigned to another zone.
    """
    zones = load_zones(spark, revised_city_file, allow_no_cities)
    with exclusive_run(spark, lake):
        changed, _ = run_concurrently(
            spark,
            [
                lambda: _rezone_events(zoned_table(spark, lake), zones),
                lambda: _merge_cities(city_table(spark, lake), zones),
            ],
        )
    return changed.filter(~F.col("zone_id").eqNullSafe(F.col("old_zone_id"))).select(
        "event_id",
        "old_zone_id",
        *[F.col(name).alias(f"new_{name}") for name in ZONE_COLUMNS],
    )


def _merge_cities(cities: CopyOnWriteTable, zones: Zones) -> None:
    cities.apply(materialize(diff(cities.read_for_update(), zones.cities, ["city_id"])))


def _rezone_events(events: CopyOnWriteTable, zones: Zones) -> DataFrame:
    """Recompute zones for the stored events in one pass, then upsert and return the changed rows."""
    zone_struct = F.struct(*ZONE_COLUMNS)
    existing = (
        events.read_for_update()
        .filter(is_located())
        .withColumn("old", zone_struct)
        .drop(*ZONE_COLUMNS)
    )
    changed = materialize(zones.locate(existing).filter(zone_struct != F.col("old")))
    events.upsert(changed, replacing=changed.select("event_id", "date"))
    return changed.withColumn("old_zone_id", F.col("old.zone_id"))
