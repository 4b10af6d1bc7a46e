"""Merge late-arriving corrections into the stored event log and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.jobs.lock import exclusive_run
from roamlake.operators.pairs import PAIR_KEYS
from roamlake.plans.corrections import get_upsert_rows, get_latest_updates
from roamlake.plans.friends import SUGGESTION_SCHEMA, to_change_feed, diff_suggestions
from roamlake.plans.staging import deduplicate_events
from roamlake.scratch import materialize, scratch_scope
from roamlake.sources.event_log import LOG_SCHEMA
from roamlake.sources.tables import TableSpec, CopyOnWriteTable

LOG_LAYOUT = TableSpec(
    f"{LOG_SCHEMA}, update_id bigint", ["event_id"], "date", keeps_replaced=True
)
VERSION_LAYOUT = TableSpec.bucketed(
    "event_id bigint, update_id bigint, received_at timestamp",
    ["event_id", "update_id"],
)
SUGGESTION_LAYOUT = TableSpec.bucketed(SUGGESTION_SCHEMA, PAIR_KEYS)


def suggestion_table(spark: SparkSession, lake: str) -> CopyOnWriteTable:
    return CopyOnWriteTable(spark, f"{lake}/current_suggestions", SUGGESTION_LAYOUT)


class EventLogTable:
    """A date-partitioned log with one row per event that supports merging updates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.events = CopyOnWriteTable(spark, f"{path}/events", LOG_LAYOUT)
        # A deleted event has no row, so applied versions are tracked in a separate table.
        self._versions = CopyOnWriteTable(spark, f"{path}/versions", VERSION_LAYOUT)

    def create(self, raw: DataFrame) -> None:
        """Create or overwrite the table from raw rows of any type."""
        with exclusive_run(self.spark, self.path):
            self._versions.replace(self._versions.read(folders=()))
            self.events.replace(
                deduplicate_events(raw).withColumn(
                    "update_id", F.lit(None).cast("bigint")
                )
            )

    def merge(self, updates: DataFrame) -> None:
        """Insert, update and delete events. Batches may be replayed, split or delivered out of order.

        Only partitions holding an event's old or new row are rewritten. Versions are recorded last, so retrying
        an interrupted merge reapplies it, while retrying a completed merge is a no-op.
        """
        with exclusive_run(self.spark, self.path), scratch_scope(self.spark):
            pending_updates = materialize(
                self._newer_than_applied(materialize(get_latest_updates(updates)))
            )
            upserts = get_upsert_rows(pending_updates)
            stale_rows = self.events.read_for_update().join(
                pending_updates, "event_id", "left_semi"
            )
            affected_keys = materialize(
                stale_rows.select("event_id", "date").union(
                    upserts.select("event_id", "date")
                )
            )
            self.events.upsert(upserts, replacing=affected_keys)
            self._versions.append_missing(
                pending_updates, self._versions.folders_of(pending_updates)
            )

    def _newer_than_applied(self, updates: DataFrame) -> DataFrame:
        version = F.struct("received_at", "update_id")
        version_history = self._versions.read_for_update().join(
            updates.select("event_id"), "event_id", "left_semi"
        )
        latest_applied = version_history.groupBy("event_id").agg(
            F.max(version).alias("applied")
        )
        is_newer = F.col("applied").isNull() | (version > F.col("applied"))
        return (
            updates.join(latest_applied, "event_id", "left")
            .filter(is_newer)
            .drop("applied")
        )


def publish_suggestions(
    table: CopyOnWriteTable, new_suggestions: DataFrame
) -> DataFrame:
    """Sync the current suggestions table with a new run and return the change feed."""
    with exclusive_run(table.spark, table.path):
        changes = materialize(
            diff_suggestions(table.read_for_update(), new_suggestions)
        )
        table.apply(changes)
    return to_change_feed(changes)
