"""Jobs that load raw events into the staged and detail layers and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, utc_day
from roamlake.jobs.lock import exclusive_run
from roamlake.operators.days import deduplicate_by_date
from roamlake.plans.quality import all_checks, find_invalid_rows
from roamlake.plans.staging import (
    EVENT_COLUMNS,
    EVENT_DEDUP_KEYS,
    EVENT_SCHEMA,
    deduplicate_events,
    flatten_valid_events,
)
from roamlake.plans.text_events import as_log_rows, parse_text_events
from roamlake.scratch import materialize
from roamlake.session import run_concurrently
from roamlake.sources.event_log import LOG_SCHEMA, read_log, read_text_log
from roamlake.sources.folders import (
    COMPRESSED_PARQUET_OPTIONS,
    list_date_partitions,
    read_date_partitions,
    read_table,
    overwrite_date_partitions,
    collect_partition_values,
)
from roamlake.sources.tables import TableSpec, CopyOnWriteTable

STAGED_LAYOUT = TableSpec(
    EVENT_SCHEMA, ["event_id"], "date", options=COMPRESSED_PARQUET_OPTIONS
)
DETAIL_LAYOUT = TableSpec(
    f"{EVENT_SCHEMA}, event_day date",
    ["event_id"],
    "event_day",
    options=COMPRESSED_PARQUET_OPTIONS,
)
QUARANTINE_SCHEMA = f"{LOG_SCHEMA}, copies bigint, reasons array<string>"


def _staged_events(
    spark: SparkSession, source: str, days: DayRange | None
) -> DataFrame:
    return deduplicate_events(
        flatten_valid_events(read_log(spark, source, days))
    ).select(EVENT_COLUMNS)


def stage_log(spark: SparkSession, source: str, lake: str) -> DataFrame:
    """Overwrite ``social_events`` with the full log, flattened and deduplicated, and return the written table."""
    _staged_events(spark, source, None).write.parquet(
        f"{lake}/social_events", "overwrite"
    )
    return read_table(spark, f"{lake}/social_events", EVENT_SCHEMA)


def quarantine_log(
    spark: SparkSession, source: str, lake: str, days: DayRange | None = None
) -> DataFrame:
    """Overwrite ``days`` (default: all) of ``faulty`` with invalid rows and their reasons; return the written rows."""
    path, days = f"{lake}/faulty", days or DayRange()
    overwrite_date_partitions(
        find_invalid_rows(read_log(spark, source, days), all_checks()),
        path,
        list_date_partitions(spark, path, days),
    )
    return read_date_partitions(spark, path, QUARANTINE_SCHEMA, days)


def staged_layer(spark: SparkSession, lake: str) -> CopyOnWriteTable:
    """Return the staged events table, partitioned by the log's ``date``."""
    return CopyOnWriteTable(spark, f"{lake}/staged", STAGED_LAYOUT)


def detail_layer(spark: SparkSession, lake: str) -> CopyOnWriteTable:
    """Return the detail events table, partitioned by the UTC date of the event timestamp."""
    return CopyOnWriteTable(spark, f"{lake}/detail", DETAIL_LAYOUT)


def load_days(spark: SparkSession, source: str, lake: str, days: DayRange) -> None:
    """Stage ``days`` of the raw log and load the events into their ``event_day`` partitions in the detail layer.

    Only missing events are appended, so late-arriving rows are added to old partitions without rewriting them,
    and a load is idempotent and can be restarted at any point.
    """
    with exclusive_run(spark, lake):
        path = staged_layer(spark, lake).path
        events = deduplicate_by_date(
            flatten_valid_events(read_log(spark, source, days)), EVENT_DEDUP_KEYS
        ).select(EVENT_COLUMNS)
        overwrite_date_partitions(
            events,
            path,
            list_date_partitions(spark, path, days),
            STAGED_LAYOUT.keys,
            gathered=True,
            **COMPRESSED_PARQUET_OPTIONS,
        )
        staged_df = read_date_partitions(spark, path, EVENT_SCHEMA, days).withColumn(
            "event_day", utc_day("event_ts")
        )
        detail_table = detail_layer(spark, lake)
        is_on_time = F.col("event_day").eqNullSafe(F.col("date"))
        detail_table.recover()
        partitions_to_scan = (
            detail_table.folders_of(staged_df) if detail_table.exists() else []
        )
        detail_table.append_missing(
            staged_df, partitions_to_scan, among=days.covers(), gathered=is_on_time
        )


def load_text_events(spark: SparkSession, source: str, lake: str) -> DataFrame:
    """Parse a text source, writing valid rows to ``text_events`` in the log schema and the rest to ``text_faulty``.

    Overwrites the date partitions present in the source. Returns all source events, flattened and typed.
    """
    parsed_df = materialize(parse_text_events(read_text_log(spark, source)))
    is_valid = F.size("bad_fields") == 0
    dates = collect_partition_values(parsed_df, "date")
    invalid_df = parsed_df.filter(~is_valid).select(
        "event_id", "event_type", "original.*", "bad_fields", "date"
    )
    run_concurrently(
        spark,
        [
            lambda: overwrite_date_partitions(
                as_log_rows(parsed_df.filter(is_valid)), f"{lake}/text_events", dates
            ),
            lambda: overwrite_date_partitions(invalid_df, f"{lake}/text_faulty", dates),
        ],
    )
    return parsed_df.drop("original")
