"""Queries that load, validate and correct the data lake layers."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, midnight_after
from roamlake.jobs.corrections import EventLogTable
from roamlake.jobs.dimensions import (
    ZONE_COLUMNS,
    load_cities,
    load_places,
    rezone,
    write_zoned_events,
    zoned_table,
)
from roamlake.jobs.erasure import REQUEST_SCHEMA, erase_users
from roamlake.jobs.layers import (
    detail_layer,
    load_days,
    load_text_events,
    quarantine_log,
    stage_log,
)
from roamlake.jobs.marts import MartRun, backfill, control_totals
from roamlake.plans import quality
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import filter_social_events
from roamlake.plans.staging import (
    EVENT_COLUMNS,
    deduplicate_events,
    flatten_valid_events,
)
from roamlake.plans.visits import is_visit_message
from roamlake.queries.marts import REPORT_RULES
from roamlake.queries.snapshot import DEPTH, RUN_DATE, Snapshot
from roamlake.scratch import materialize
from roamlake.sources.event_log import read_log
from roamlake.sources.folders import (
    COMPRESSED_PARQUET_OPTIONS,
    is_clustered_by,
    read_table,
    write_folders,
)

ZONED_EVENT_COLUMNS = ["event_id", "event_type", "user_id", "event_ts", *ZONE_COLUMNS]
PUBLISHED_DATES = (RUN_DATE, date(2022, 6, 30))


def city_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analysts' city file as a typed, validated dimension table."""
    data = Snapshot(spark, data_dir)
    return load_cities(spark, data.city_file(), data.workspace()).table


def place_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the venue file as a typed, validated dimension table."""
    data = Snapshot(spark, data_dir)
    return load_places(spark, data.path("place_lines"), data.workspace()).table


def social_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log as flattened, deduplicated events with a single user ID and timestamp and validated coordinates."""
    data = Snapshot(spark, data_dir)
    return stage_log(spark, data.log_path, data.workspace())


def events_lookback(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Return deduplicated events from the date partitions in a daily run's lookback window, including the run date."""
    raw_events = read_log(
        spark, Snapshot(spark, data_dir).log_path, DayRange.lookback(run_date, depth)
    )
    return deduplicate_events(flatten_valid_events(raw_events)).select(EVENT_COLUMNS)


def user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages, with their zones, used to derive visits and home cities for the user mart."""
    data = Snapshot(spark, data_dir)
    messages = data.zones.zoned(
        deduplicate_events(data.rows.filter(is_visit_message()))
    )
    return messages.select(
        "event_id", "user_id", "event_ts", "message_id", "lat", "lon", "zone_id"
    )


def friend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions and direct messages, with the timestamp used to locate users for friend suggestions."""
    events = deduplicate_events(filter_social_events(Snapshot(spark, data_dir).rows))
    return events.select(
        "event_id",
        "event_type",
        "user_id",
        "act_ts",
        "message_to",
        "channel_id",
        "lat",
        "lon",
    )


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid event in the raw log with the validation checks it fails."""
    data = Snapshot(spark, data_dir)
    return quality.build_validation_report(
        quarantine_log(spark, data.log_path, data.workspace())
    )


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days, duplicates, late-arriving rows and missing coordinates in the raw log by date."""
    return quality.compute_daily_log_quality(Snapshot(spark, data_dir).raw)


def events_by_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize the detail layer by day after loading the log through the run date, then the remaining days twice."""
    data = Snapshot(spark, data_dir)
    lake_dir = data.workspace()
    remaining_days = DayRange(first=run_date + timedelta(days=1))
    for days in (DayRange(last=run_date), remaining_days, remaining_days):
        load_days(spark, data.log_path, lake_dir, days)
    return quality.summarize_detail_layer(detail_layer(spark, lake_dir).read())


def text_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse events from a text source into the log's data types, reporting fields that fail to parse."""
    data = Snapshot(spark, data_dir)
    return load_text_events(spark, data.path("text_events"), data.workspace())


def event_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the stored log and return the resulting events."""
    data = Snapshot(spark, data_dir)
    log_table = EventLogTable(spark, data.workspace())
    log_table.create(data.raw)
    log_table.merge(data.updates)
    return flatten_valid_events(log_table.events.read(), "update_id").select(
        *EVENT_COLUMNS, "update_id"
    )


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its zone (the nearest city) and the distance to that city's centre."""
    data = Snapshot(spark, data_dir)
    lake_dir = data.workspace()
    write_zoned_events(spark, data.log_path, data.zones, lake_dir)
    return zoned_table(spark, lake_dir).read().select(ZONED_EVENT_COLUMNS)


def events_rezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events whose zone changes under the revised city list."""
    data = Snapshot(spark, data_dir)
    lake_dir = data.workspace()
    write_zoned_events(
        spark,
        data.log_path,
        Zones(load_cities(spark, data.city_file(), lake_dir).table),
        lake_dir,
    )
    return rezone(
        spark, data.city_file("geo_cities_revised"), lake_dir, allow_no_cities=True
    )


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = PUBLISHED_DATES,
    depth: int = DEPTH,
) -> DataFrame:
    """Compare log, detail layer and mart row counts before and after the erasures due by the last run date."""
    data = Snapshot(spark, data_dir)
    lake_dir = data.workspace()
    cities_path = data.city_file()
    source = f"{lake_dir}/raw"
    write_folders(
        data.raw,
        source,
        "date",
        ["event_id"],
        is_clustered_by(data.raw, "date"),
        **COMPRESSED_PARQUET_OPTIONS,
    )
    load_days(spark, source, lake_dir, DayRange())
    runs = backfill(
        spark, run_dates, depth, source, cities_path, lake_dir, REPORT_RULES
    )
    mart_counts = materialize(_compute_mart_totals(spark, runs).drop("control_total"))
    requests = read_table(spark, data.path("erasure_requests"), REQUEST_SCHEMA)
    scanned_counts = erase_users(
        requests,
        midnight_after(max(run_dates)),
        source,
        cities_path,
        lake_dir,
        REPORT_RULES,
    )
    before = mart_counts.union(
        scanned_counts.filter("store != 'staged'")
    ).withColumnRenamed("row_count", "rows_before")
    after = _compute_store_totals(spark, runs).withColumnRenamed(
        "row_count", "rows_after"
    )
    return before.join(after, ["store", "day"], "left").fillna(0)


def _compute_store_totals(spark: SparkSession, runs: Sequence[MartRun]) -> DataFrame:
    """Compute ``row_count`` and ``control_total`` per ``store`` and ``day`` for the given runs."""
    recipients_by_store = {
        "log": read_log(spark, runs[0].source).select("date", "event.message_to"),
        "detail": detail_layer(spark, runs[0].target)
        .read()
        .select("event_day", "message_to"),
    }
    totals = [
        df.groupBy(F.lit(store), df.columns[0]).agg(F.count("*"), F.count("message_to"))
        for store, df in recipients_by_store.items()
    ]
    return functools.reduce(DataFrame.union, totals, _compute_mart_totals(spark, runs))


def _compute_mart_totals(spark: SparkSession, runs: Sequence[MartRun]) -> DataFrame:
    return (
        control_totals(spark, runs)
        .drop("depth")
        .toDF("store", "day", "row_count", "control_total")
    )
