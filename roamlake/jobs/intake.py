"""Ingestion of external inputs: untyped logs without event ids, and new versions of the city file."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange
from roamlake.jobs.dimensions import city_table, write_rejected_cities
from roamlake.jobs.lock import exclusive_run
from roamlake.jobs.marts import MartRun, build_marts
from roamlake.operators.days import count_rows_by_date
from roamlake.plans.cities import clean_cities, count_cities
from roamlake.plans.staging import id_bucket, row_hash, with_event_ids
from roamlake.plans.text_events import cast_to_log_types
from roamlake.scratch import materialize, scratch_scope
from roamlake.sources.city_file import InvalidCityFileError, read_city_file
from roamlake.sources.event_log import LOG_SCHEMA, read_log_without_ids
from roamlake.sources.folders import (
    COMPRESSED_PARQUET_OPTIONS,
    read_date_partitions,
    overwrite_date_partitions,
    collect_partition_values,
)

LOG_WITH_COPIES_SCHEMA = f"{LOG_SCHEMA}, copies bigint"

log = logging.getLogger(__name__)


def ingest_log(
    spark: SparkSession,
    source: str,
    lake: str,
    days: DayRange | None = None,
    source_number: int = 0,
) -> DataFrame:
    """Ingest ``days`` (default: all) of a log without ids into ``raw`` and return the events with their ``copies``.

    Rows identical in every source field are deduplicated into one event. Ids, timestamps and coordinates may arrive as
    strings. Invalid values become null, and the original row is also written to ``raw_faulty``. The date partitions
    that were read are overwritten in both tables. Event ids never collide across source numbers (0 to 9).
    """
    with exclusive_run(spark, lake), scratch_scope(spark):
        source_df = read_log_without_ids(spark, source, days)
        row_counts = materialize(_count_with_validation(source_df))
        dates = collect_partition_values(row_counts, "date")
        overwrite_date_partitions(
            _get_invalid_events(source_df, row_counts, source_number),
            f"{lake}/raw_faulty",
            dates,
        )
        events = cast_to_log_types(
            with_event_ids(source_df, source_number, row_counts)
        ).drop("original", "bad_fields")
        overwrite_date_partitions(
            events, f"{lake}/raw", dates, gathered=True, **COMPRESSED_PARQUET_OPTIONS
        )
    return read_date_partitions(
        spark, f"{lake}/raw", LOG_WITH_COPIES_SCHEMA, days or DayRange()
    )


def _count_with_validation(source_df: DataFrame) -> DataFrame:
    """Run ``count_rows_by_date`` on a log, also grouping rows with invalid fields by id bucket (``_slice``)."""
    typed_df = cast_to_log_types(
        source_df.withColumns(
            {"_hash": row_hash(source_df), "_slice": id_bucket(source_df)}
        )
    )
    return count_rows_by_date(
        typed_df,
        F.col("_hash"),
        F.when(F.size("bad_fields") > 0, F.col("_slice")).alias("_slice"),
    )


def _get_invalid_events(
    source_df: DataFrame, row_counts: DataFrame, source_number: int
) -> DataFrame:
    """Return the original values of events with ``bad_fields``. Ids are generated only for buckets containing them."""
    bucketed_df = source_df.withColumn("_slice", id_bucket(source_df))
    join_keys = ["date", "_slice"]
    invalid_buckets = row_counts.filter(F.col("_slice").isNotNull()).select(join_keys)
    candidates = bucketed_df.limit(0)
    if dates := collect_partition_values(invalid_buckets, "date"):
        pruned_df = bucketed_df.filter(F.col("date").cast("string").isin(dates))
        candidates = materialize(
            pruned_df.join(
                materialize(invalid_buckets.distinct()), join_keys, "left_semi"
            )
        )
    events = cast_to_log_types(
        with_event_ids(candidates.select(source_df.columns), source_number)
    )
    return events.filter("original IS NOT NULL").select("original.*", "bad_fields")


class CityFileReport(NamedTuple):
    """A city file's rejection reason, if any, and row counts. The counts are ``None`` if a column is missing."""

    refusal: str | None
    cities: int | None = None
    rejected_rows: int | None = None
    cities_without_timezone: int | None = None


def ingest_city_file(spark: SparkSession, run: MartRun) -> CityFileReport:
    """Quarantine the city file's invalid rows, publish the user mart using the valid cities, then store them.

    A file with a missing required column or no valid city is rejected, leaving the mart and city table unchanged.
    """
    counts = ()
    try:
        raw_cities = read_city_file(spark, run.city_file)
        write_rejected_cities(raw_cities, run.target)
        counts = count_cities(raw_cities)
        build_marts(spark, run, ["user_mart"])
    except InvalidCityFileError as error:
        log.error("refused: %s", error)
        return CityFileReport(str(error), *counts)
    city_table(spark, run.target).replace(clean_cities(raw_cities))
    return CityFileReport(None, *counts)
