"""Queries that replay a stored table through a streaming job in micro-batches and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.queries.lake import ZONED_EVENT_COLUMNS
from roamlake.queries.snapshot import Snapshot
from roamlake.streaming.alerts import NearbyAlertStream
from roamlake.streaming.counts import CorrectedCounts, SlidingCounts, ZoneMartStream
from roamlake.streaming.friends import FriendMartStream
from roamlake.streaming.ingest import ZonedIngest
from roamlake.streaming.job import StreamJob
from roamlake.streaming.reactions import ReactionMatchStream
from roamlake.streaming.replay import replay
from roamlake.streaming.users import LastLocationStream, VisitStream


def _replay_log(job: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    data = Snapshot(spark, data_dir)
    return replay(job(spark, data.zones, data.workspace()), data.log_path)


def stream_zoned_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate incoming events and assign their zones."""
    return _replay_log(ZonedIngest, spark, data_dir).select(ZONED_EVENT_COLUMNS)


def stream_zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly and monthly event and registration counts per city as events arrive."""
    return _replay_log(ZoneMartStream, spark, data_dir)


def stream_zone_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per city over a one-hour window that slides every 15 minutes."""
    return _replay_log(SlidingCounts, spark, data_dir)


def stream_last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's latest position and city as events arrive."""
    return _replay_log(LastLocationStream, spark, data_dir)


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's city visits, revising them when messages arrive out of order."""
    return _replay_log(VisitStream, spark, data_dir)


def stream_friend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain friend suggestions, retracting them when users move apart or message each other."""
    return _replay_log(FriendMartStream, spark, data_dir)


def stream_reaction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming reactions to their messages within a one-day window."""
    return _replay_log(ReactionMatchStream, spark, data_dir)


def stream_nearby_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a mutual contact is within 1 km, suppressing repeats while the pair keeps meeting."""
    return _replay_log(NearbyAlertStream, spark, data_dir)


def stream_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts per city from a stream of event corrections and deletes."""
    data = Snapshot(spark, data_dir)
    job = CorrectedCounts(spark, data.zones, data.workspace())
    job.start_from(data.raw)
    return replay(job, data.path("event_updates"))
