"""Stored HyperLogLog sketches for estimating a city's distinct users over any period."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, month_start
from roamlake.jobs.lock import exclusive_run
from roamlake.plans.cities import Zones
from roamlake.plans.sketches import AUDIENCE_SKETCH_SCHEMA, build_audience_sketches
from roamlake.plans.staging import flatten_valid_events
from roamlake.scratch import materialize, scratch_scope
from roamlake.sources.event_log import read_log
from roamlake.sources.tables import TableSpec, CopyOnWriteTable

SUMMARY_LAYOUT = TableSpec(
    f"{AUDIENCE_SKETCH_SCHEMA}, month date",
    ["zone_id", "event_day"],
    "month",
    lambda: month_start("event_day"),
)


def audience_summary_table(spark: SparkSession, lake: str) -> CopyOnWriteTable:
    return CopyOnWriteTable(spark, f"{lake}/audience", SUMMARY_LAYOUT)


def summarise_audience(
    spark: SparkSession,
    source: str,
    zones: Zones,
    lake: str,
    days: DayRange | None = None,
) -> None:
    """Merge the users from ``days`` (default: all) of the raw log into the sketch for each zone and event day.

    Sketch union is idempotent, so late-arriving rows and repeated loads need no special handling.
    """
    table = audience_summary_table(spark, lake)
    with exclusive_run(spark, lake), scratch_scope(spark):
        new_sketches = materialize(
            build_audience_sketches(
                zones.zoned(flatten_valid_events(read_log(spark, source, days)))
            )
        )
        months = table.folders_of(new_sketches)
        all_sketches = table.read_for_update(months).unionByName(new_sketches)
        merged = all_sketches.groupBy(*SUMMARY_LAYOUT.keys).agg(
            F.hll_union_agg("users_sketch").alias("users_sketch")
        )
        table.rewrite(months, merged)
