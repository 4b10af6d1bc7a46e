"""The zone mart: messages, reactions, subscriptions and registrations per city, by week and by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.times import month_start, utc_day, week_start
from roamlake.operators.ranking import first_per_group
from roamlake.operators.timeline import EVENT_ORDER
from roamlake.plans.cities import Zones
from roamlake.plans.staging import (
    EVENT_TYPES,
    MESSAGE,
    deduplicate_events,
    is_located,
    is_type,
)

ZONE_MART_KEYS = ["month", "week", "zone_id"]
PERIODS = ("week", "month")
REGISTRATION = "user"
METRICS = (*EVENT_TYPES, REGISTRATION)
ZONE_MART_COUNTS = [f"{period}_{metric}" for period in PERIODS for metric in METRICS]
ZONE_MART_SCHEMA = (
    "month date, week date, zone_id bigint, zone_name string, "
    + ", ".join(f"{name} bigint" for name in ZONE_MART_COUNTS)
)


def get_first_events(
    events: DataFrame, columns: Sequence[str], event_types: Sequence[str] = (MESSAGE,)
) -> DataFrame:
    """Return the timestamp, id and ``columns`` of each user's registration: their first event of the given types."""
    candidates = events.filter(is_type(*event_types)).select(
        "user_id", *EVENT_ORDER, *columns
    )
    return first_per_group(candidates, ["user_id"], EVENT_ORDER)


def to_metric_entries(df: DataFrame, metric: Column, amount: int = 1) -> DataFrame:
    """Convert rows with a zone and a timestamp to entries that add ``amount`` to one of the ``METRICS``."""
    return df.select(
        "zone_id", "event_ts", metric.alias("metric"), F.lit(amount).alias("amount")
    )


def build_mart_from_entries(entries: DataFrame, zones: Zones) -> DataFrame:
    """Aggregate metric entries into one row per month, week and zone.

    Weekly counts cover the whole week and monthly counts the whole month, so a week that spans two months has two
    rows with equal weekly counts. The windows process only these aggregated rows.
    """
    day = utc_day("event_ts")
    aggregated = entries.groupBy(
        month_start(day).alias("month"), week_start(day).alias("week"), "zone_id"
    ).agg(
        *[
            F.sum(
                F.when(F.col("metric") == metric, F.col("amount")).otherwise(0)
            ).alias(metric)
            for metric in METRICS
        ]
    )
    counts = [
        F.sum(metric)
        .over(Window.partitionBy("zone_id", period))
        .alias(f"{period}_{metric}")
        for period in PERIODS
        for metric in METRICS
    ]
    enriched = zones.describe(aggregated, zone_name="city_name").repartition("zone_id")
    return enriched.select(*ZONE_MART_KEYS, "zone_name", *counts)


def zone_mart(
    events: DataFrame, zones: Zones, registering_types: Sequence[str] = (MESSAGE,)
) -> DataFrame:
    """Build the zone mart from the events that have coordinates. Ignores duplicate events."""
    located_events = events.filter(is_located())
    registrations = zones.zoned(
        get_first_events(located_events, ["lat", "lon"], registering_types)
    )
    return _build_mart_from_events(
        zones.zoned(deduplicate_events(located_events)), registrations, zones
    )


def zone_mart_of_zoned(
    zoned: DataFrame, zones: Zones, registering_types: Sequence[str] = (MESSAGE,)
) -> DataFrame:
    """Build the ``zone_mart`` from materialized events that are already deduplicated and assigned to zones."""
    return _build_mart_from_events(
        zoned, get_first_events(zoned, ["zone_id"], registering_types), zones
    )


def _build_mart_from_events(
    zoned: DataFrame, registrations: DataFrame, zones: Zones
) -> DataFrame:
    return build_mart_from_entries(
        to_metric_entries(zoned, F.col("event_type")).union(
            to_metric_entries(registrations, F.lit(REGISTRATION))
        ),
        zones,
    )


def sum_marts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add the counts of two marts. A row present in only one also gets the other's counts for its week and month."""
    combined = (
        left.withColumn("side", F.lit(0))
        .unionByName(right.withColumn("side", F.lit(1)))
        .repartition("zone_id")
    )

    def sum_metric(period: str, metric: str) -> Column:
        name = f"{period}_{metric}"
        period_window = Window.partitionBy("zone_id", period)
        left_count, right_count = (
            F.max(F.when(F.col("side") == side, F.col(name))).over(period_window)
            for side in (0, 1)
        )
        return (F.zeroifnull(left_count) + F.zeroifnull(right_count)).alias(name)

    counts = [sum_metric(period, metric) for period in PERIODS for metric in METRICS]
    return combined.select(*ZONE_MART_KEYS, "zone_name", *counts).distinct()


def drop_inactive_rows(mart: DataFrame) -> DataFrame:
    """Drop the rows that have no events left on the days shared by their week and their month.

    Each week and each month covers an interval of the zone's cumulative event count. A row has events if and only if
    its week and month intervals overlap.
    """
    starts, ends = [], []
    for period, other_period in (PERIODS, PERIODS[::-1]):
        event_count = sum(F.col(f"{period}_{event_type}") for event_type in EVENT_TYPES)
        is_first_row = (
            F.row_number().over(
                Window.partitionBy("zone_id", period).orderBy(other_period)
            )
            == 1
        )
        mart = mart.withColumn(
            f"_{period}", F.when(is_first_row, event_count).otherwise(0)
        )
        ends.append(
            F.sum(f"_{period}").over(Window.partitionBy("zone_id").orderBy(period))
        )
        starts.append(ends[-1] - event_count)
    active_rows = mart.withColumn(
        "_is_busy", F.greatest(*starts) < F.least(*ends)
    ).filter("_is_busy")
    return active_rows.select(*ZONE_MART_KEYS, "zone_name", *ZONE_MART_COUNTS)


def roll_up_to_period(mart: DataFrame, period: str) -> DataFrame:
    """Reduce the mart to one row per zone and ``week`` or ``month``, so that its counts are additive."""
    return mart.select(
        period, "zone_id", "zone_name", *[f"{period}_{metric}" for metric in METRICS]
    ).distinct()
