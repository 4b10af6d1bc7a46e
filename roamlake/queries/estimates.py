"""Approximate queries with stated error bounds, for results that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.jobs.summaries import audience_summary_table, summarise_audience
from roamlake.plans import sketches
from roamlake.plans.channels import find_overlapping_channels
from roamlake.plans.contacts import get_subscribers
from roamlake.queries.snapshot import Snapshot
from roamlake.scratch import materialize


def approx_zone_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per city by week, month and all time from stored daily summaries."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.workspace()
    summarise_audience(spark, snapshot.log_path, snapshot.zones, lake)
    return sketches.estimate_audiences(audience_summary_table(spark, lake).read())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event distance from each city's centre, showing how well the city list covers users."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.compute_distance_quantiles(snapshot.zones.locate(snapshot.located))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, channels and messages with more than 0.2% of the events for their entity type."""
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).events)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of channels whose audiences have a Jaccard similarity of at least 0.5."""
    return find_overlapping_channels(
        materialize(get_subscribers(Snapshot(spark, data_dir).rows))
    )


def approx_co_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other users share a channel with each user."""
    return sketches.estimate_co_subscribers(
        materialize(get_subscribers(Snapshot(spark, data_dir).rows))
    )
