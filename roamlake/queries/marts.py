"""Queries that build, backfill and incrementally update the user, zone and friend marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, midnight_after
from roamlake.jobs.city_history import CityHistory
from roamlake.jobs.corrections import publish_suggestions, suggestion_table
from roamlake.jobs.history import IncrementalUserMart
from roamlake.jobs.marts import (
    MARTS,
    MartRules,
    MartRun,
    backfill,
    build_marts,
    control_totals,
    read_mart,
    run_daily,
)
from roamlake.jobs.repair import RepairedZoneMart
from roamlake.plans import zone_mart as zone_counts
from roamlake.plans.city_history import compute_daily_states
from roamlake.plans.staging import EVENT_TYPES
from roamlake.queries.snapshot import DEPTH, RUN_DATE, Snapshot
from roamlake.scratch import materialize
from roamlake.session import run_concurrently

BACKFILL_DATES = (
    date(2022, 3, 15),
    date(2022, 4, 3),
    date(2022, 5, 17),
    date(2022, 5, 18),
)
REFRESH_DATES = (date(2022, 5, 17),)
HISTORY_DATES = DayRange(date(2022, 3, 1), date(2022, 6, 30))
# Reports never overwrite a published mart, so they can accept input with no valid cities.
REPORT_RULES = MartRules(allow_no_cities=True)


def _create_mart_run(data: Snapshot, run_date: date, depth: int) -> MartRun:
    return MartRun(
        run_date, depth, data.log_path, data.city_file(), data.workspace(), REPORT_RULES
    )


def _build_and_read_mart(
    mart: str, data: Snapshot, run_date: date, depth: int
) -> DataFrame:
    run = _create_mart_run(data, run_date, depth)
    build_marts(data.spark, run, [mart], processed_at=midnight_after(run_date))
    return read_mart(data.spark, run.path(mart), mart)


def user_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Build the daily user mart: each user's current city, home city, ordered city visits and local time."""
    return _build_and_read_mart("user_mart", Snapshot(spark, data_dir), run_date, depth)


def zone_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Build the daily zone mart: event and registration counts per city by week and month."""
    return _build_and_read_mart("zone_mart", Snapshot(spark, data_dir), run_date, depth)


def friend_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Build the daily friend mart: user pairs within 1 km who share a channel and have not messaged each other."""
    return _build_and_read_mart(
        "friend_mart", Snapshot(spark, data_dir), run_date, depth
    )


def daily_marts_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Return control totals for a daily run that is stopped after its first mart and then restarted."""
    run = _create_mart_run(Snapshot(spark, data_dir), run_date, depth)
    run_daily(spark, run, midnight_after(run_date), stop_after=MARTS[0])
    run_daily(spark, run, midnight_after(run_date))
    return control_totals(spark, [run])


def marts_backfill(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = BACKFILL_DATES,
    refresh_dates: Sequence[date] = REFRESH_DATES,
    depth: int = DEPTH,
) -> DataFrame:
    """Return control totals for all marts after backfilling ``run_dates`` and rebuilding ``refresh_dates``."""
    data = Snapshot(spark, data_dir)
    backfill_args = (data.log_path, data.city_file(), data.workspace(), REPORT_RULES)
    runs = backfill(spark, run_dates, depth, *backfill_args)
    backfill(spark, refresh_dates, depth, *backfill_args)
    return control_totals(spark, runs).select(
        "run_date", "mart", "row_count", "control_total"
    )


def user_mart_incremental(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the full-history user mart in three incremental loads: before, on and after the run date."""
    data = Snapshot(spark, data_dir)
    one_day = timedelta(days=1)
    job = IncrementalUserMart(spark, data.log_path, data.zones, data.workspace())
    for days in (
        DayRange(last=run_date - one_day),
        DayRange(run_date, run_date),
        DayRange(first=run_date + one_day),
    ):
        job.load(days)
    return job.mart.read()


def user_city_history(
    spark: SparkSession,
    data_dir: str,
    run_dates: DayRange = HISTORY_DATES,
    depth: int = DEPTH,
) -> DataFrame:
    """Return each user's current and home city by validity period.

    The initial load covers all but the last run date, which is then merged incrementally.
    """
    data = Snapshot(spark, data_dir)
    is_last_run = F.col("run_date") == run_dates.last
    daily_states = materialize(
        compute_daily_states(data.rows, data.zones, run_dates, depth)
    )
    history = CityHistory(spark, data.workspace())
    history.start(daily_states.filter(~is_last_run), run_dates.last - timedelta(days=1))
    history.merge(daily_states.filter(is_last_run), run_dates.last)
    return history.read()


def zone_mart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log corrections to the full-history zone mart and return the inserted, updated and deleted rows."""
    data = Snapshot(spark, data_dir)
    mart = RepairedZoneMart(spark, data.raw, data.zones, data.workspace())
    mart.create()
    return mart.repair(data.updates)


def friend_mart_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    depth: int = DEPTH,
    days_between: int = 7,
) -> DataFrame:
    """Return the friend suggestions added, removed or moved to another zone since an earlier run."""
    data = Snapshot(spark, data_dir)
    target_table = suggestion_table(spark, data.workspace())
    _, latest_suggestions = run_concurrently(
        spark,
        [
            lambda: target_table.replace(
                data.suggestions(run_date - timedelta(days=days_between), depth)
            ),
            lambda: data.suggestions(run_date, depth),
        ],
    )
    return publish_suggestions(target_table, latest_suggestions)


def zone_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and registrations per city and week over the full history."""
    data = Snapshot(spark, data_dir)
    return zone_counts.roll_up_to_period(
        zone_counts.zone_mart(data.rows, data.zones), "week"
    )


def zone_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and registrations per city and month over the full history."""
    data = Snapshot(spark, data_dir)
    return zone_counts.roll_up_to_period(
        zone_counts.zone_mart(data.rows, data.zones), "month"
    )


def registrations_any_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations (a user's first event of any type) per city by week and month over the full history."""
    data = Snapshot(spark, data_dir)
    mart = zone_counts.zone_mart(data.rows, data.zones, registering_types=EVENT_TYPES)
    return mart.select(
        *zone_counts.ZONE_MART_KEYS, "zone_name", "week_user", "month_user"
    )
