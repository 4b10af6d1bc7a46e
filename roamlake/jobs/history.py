"""Incremental maintenance of all-time visits and the user mart, without recomputing the full history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange
from roamlake.jobs.lock import exclusive_run
from roamlake.jobs.seen import MAX_EPOCH_DAY, SeenEvents, epoch_day
from roamlake.plans.cities import Zones
from roamlake.plans.staging import flatten_valid_events
from roamlake.plans.visits import (
    USER_MART_SCHEMA,
    VISIT_SCHEMA,
    is_visit_message,
    recompute_visits,
    get_revision_starts,
    user_mart,
)
from roamlake.scratch import materialize, scratch_scope
from roamlake.sources.event_log import read_log
from roamlake.sources.files import HadoopPath
from roamlake.sources.ledgers import MergeOnReadTable

log = logging.getLogger(__name__)


class VisitHistory:
    """A visits table updated from numbered batches of messages, which may arrive out of event-time order."""

    def __init__(self, spark: SparkSession, path: str, zones: Zones) -> None:
        self.visits = MergeOnReadTable(
            spark, f"{path}/visits", VISIT_SCHEMA, ["user_id", "visit_no"]
        )
        self._seen = SeenEvents(spark, f"{path}/messages", zones)
        self._zones = zones

    def messages_of(self, raw_df: DataFrame) -> DataFrame:
        """Extract the messages that ``absorb`` expects from a batch or streaming raw log."""
        return (
            flatten_valid_events(raw_df)
            .filter(is_visit_message() & self._zones.has_zone())
            .select(self._seen.input_columns)
        )

    def absorb(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the visits table and return the users with new messages. Idempotent."""
        new_messages = self._seen.admit(batch_id, messages)
        revision_starts = materialize(get_revision_starts(new_messages))
        affected_users = revision_starts.select("user_id")
        existing_visits = self.visits.read(before=batch_id, among=affected_users)
        revision_ranges = revision_starts.withColumns(
            {"first_day": epoch_day("revised_from"), "last_day": F.lit(MAX_EPOCH_DAY)}
        )
        prior_messages = self._seen.earlier(batch_id, revision_ranges)
        self.visits.upsert(
            batch_id,
            recompute_visits(
                existing_visits, prior_messages, new_messages, revision_starts
            ),
        )
        return affected_users


class IncrementalUserMart:
    """An all-time user mart, loaded incrementally from new log partitions. Each load upserts only affected users."""

    def __init__(
        self, spark: SparkSession, source: str, zones: Zones, target: str
    ) -> None:
        self.spark = spark
        self.source = source
        self.zones = zones
        self.target = target
        self.mart = MergeOnReadTable(
            spark, f"{target}/all_time_user_mart", USER_MART_SCHEMA, ["user_id"]
        )
        self._history = VisitHistory(spark, target, zones)
        self._started = HadoopPath(spark, f"{target}/_loads/started")
        self._finished = HadoopPath(spark, f"{target}/_loads/finished")

    def loaded(self) -> list[DayRange]:
        """Return the date ranges of the completed loads."""
        return [DayRange.parse(name) for name in self._finished.names()]

    def load(self, days: DayRange) -> None:
        """Finish any interrupted load, then load ``days`` from the raw log. Repeating a load is a no-op."""
        with exclusive_run(self.spark, self.target):
            finished = self.loaded()
            requested = dict.fromkeys(
                [*map(DayRange.parse, self._started.names()), days]
            )
            for batch_id, pending_days in enumerate(
                [day_range for day_range in requested if day_range not in finished],
                start=len(finished),
            ):
                self._apply(pending_days, batch_id)

    def _apply(self, days: DayRange, batch_id: int) -> None:
        messages = self._history.messages_of(read_log(self.spark, self.source, days))
        (self._started / str(days)).touch()
        with scratch_scope(self.spark):
            affected_users = self._history.absorb(messages, batch_id)
            self.mart.upsert(
                batch_id,
                user_mart(self._history.visits.read(among=affected_users), self.zones),
            )
        (self._finished / str(days)).touch()
        log.info("loaded %s into %s", days, self.mart.path)
