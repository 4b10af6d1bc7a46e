"""Incremental corrections to a stored zone mart, without reaggregating the full log."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.columns import is_true
from roamlake.jobs.lock import exclusive_run
from roamlake.operators.changes import diff
from roamlake.operators.skew import lookup_join
from roamlake.plans.cities import Zones
from roamlake.plans.corrections import VERSION_ORDER, get_latest_updates
from roamlake.plans.staging import (
    MESSAGE,
    flatten_valid_events,
    flat_columns,
    is_event,
    is_located,
    is_type,
)
from roamlake.plans.zone_mart import (
    REGISTRATION,
    ZONE_MART_COUNTS,
    ZONE_MART_KEYS,
    ZONE_MART_SCHEMA,
    get_first_events,
    build_mart_from_entries,
    sum_marts,
    to_metric_entries,
    drop_inactive_rows,
    zone_mart,
)
from roamlake.scratch import materialize
from roamlake.sources.ledgers import MergeOnReadTable
from roamlake.sources.tables import TableSpec, CopyOnWriteTable

# Changes mostly affect recent weeks, so the incrementally updated mart is partitioned by month.
ZONE_MART_LAYOUT = TableSpec(ZONE_MART_SCHEMA, ZONE_MART_KEYS, "month")
COUNTED_EVENT_COLUMNS = ["event_id", "event_type", "user_id", "event_ts", "lat", "lon"]
CORRECTION_SCHEMA = """
    event_id bigint, event_type string, user_id bigint, event_ts timestamp, lat double, lon double,
    received_at timestamp, update_id bigint, counts boolean
"""
CREATED = "created"


def zone_mart_table(spark: SparkSession, lake: str) -> CopyOnWriteTable:
    """Return the lake's all-time zone mart table."""
    return CopyOnWriteTable(spark, f"{lake}/all_time_zone_mart", ZONE_MART_LAYOUT)


class RepairedZoneMart:
    """A zone mart built from a raw log and incrementally updated with corrections.

    A repair subtracts the old versions of corrected events from the counts and adds the new ones. These events and
    their users' first messages come from filtered, column-pruned log scans; only they are shuffled and assigned zones.
    """

    def __init__(
        self, spark: SparkSession, raw_df: DataFrame, zones: Zones, lake: str
    ) -> None:
        self.spark = spark
        self.zones = zones
        self.mart = zone_mart_table(spark, lake)
        self._logged = flatten_valid_events(raw_df).filter(is_located())
        self._corrections = MergeOnReadTable(
            spark, f"{self.mart.path}/_corrections", CORRECTION_SCHEMA, ["event_id"]
        )

    def create(self) -> None:
        """Write the initial mart from the uncorrected log. Later calls are no-ops."""
        with exclusive_run(self.spark, self.mart.path):
            if not self.mart.is_applied(CREATED):
                self.mart.replace(zone_mart(self._logged, self.zones), CREATED)

    def repair(self, updates: DataFrame) -> DataFrame:
        """Apply a batch of updates and return the changed rows. Batches may repeat, overlap or arrive out of order."""
        with exclusive_run(self.spark, self.mart.path):
            last_batch_id = self._corrections.last_batch() or 0
            batch_id = last_batch_id + self.mart.is_applied(str(last_batch_id))
            incoming = materialize(get_latest_updates(_as_corrections(updates)))
            existing = self._corrections.read(
                before=batch_id, among=incoming.select("event_id")
            )
            new_corrections = get_latest_updates(incoming.unionByName(existing)).join(
                existing, ["event_id", "update_id"], "left_anti"
            )
            new_corrections = self._corrections.upsert(batch_id, new_corrections)
            mart_delta = build_mart_from_entries(
                self._signed_tallies(new_corrections, batch_id), self.zones
            )
            current_mart = self.mart.read_for_update()
            changes = materialize(
                diff(
                    current_mart,
                    drop_inactive_rows(sum_marts(current_mart, mart_delta)),
                    ZONE_MART_KEYS,
                )
            )
            self.mart.apply(changes, label=str(batch_id))
        return changes.select(*ZONE_MART_KEYS, "change", *ZONE_MART_COUNTS)

    def _signed_tallies(self, new_corrections: DataFrame, batch_id: int) -> DataFrame:
        prior_corrections = self._corrections.read(before=batch_id)
        changed_ids = new_corrections.select("event_id")
        counted_events = (
            self._logged.select(COUNTED_EVENT_COLUMNS)
            .join(prior_corrections, "event_id", "left_anti")
            .unionByName(_get_counted_events(prior_corrections))
        )
        old_versions = materialize(
            counted_events.join(changed_ids, "event_id", "left_semi").distinct()
        )
        new_versions = _get_counted_events(new_corrections)
        affected_users = materialize(
            old_versions.unionByName(new_versions)
            .filter(is_type(MESSAGE))
            .select("user_id")
            .distinct()
        )
        user_messages = lookup_join(
            counted_events.filter(is_type(MESSAGE)),
            affected_users,
            ["user_id"],
            "left_semi",
        )
        first_unchanged_messages = materialize(
            _get_first_messages(
                user_messages.join(changed_ids, "event_id", "left_anti")
            )
        )
        entries = []
        for events, sign in ((old_versions, -1), (new_versions, 1)):
            registrations = _get_first_messages(
                events.unionByName(first_unchanged_messages)
            ).withColumn("event_type", F.lit(REGISTRATION))
            entries.append(
                to_metric_entries(
                    self.zones.zoned(events.unionByName(registrations)),
                    F.col("event_type"),
                    sign,
                )
            )
        return functools.reduce(DataFrame.union, entries)


def _as_corrections(updates: DataFrame) -> DataFrame:
    flattened_df = updates.select(
        *flat_columns(),
        *VERSION_ORDER,
        is_true(is_event() & ~F.col("deleted")).alias("counts"),
    )
    return flattened_df.select(
        *COUNTED_EVENT_COLUMNS,
        *VERSION_ORDER,
        (F.col("counts") & is_located()).alias("counts"),
    )


def _get_counted_events(corrections: DataFrame) -> DataFrame:
    return corrections.filter("counts").select(COUNTED_EVENT_COLUMNS)


def _get_first_messages(events: DataFrame) -> DataFrame:
    return get_first_events(events, ["event_type", "lat", "lon"])
