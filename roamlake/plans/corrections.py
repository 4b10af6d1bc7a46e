"""Resolve event corrections to their latest version and apply them to the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.operators.ranking import last_per_group

VERSION_ORDER = ("received_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each event, regardless of delivery order."""
    return last_per_group(updates, ["event_id"], VERSION_ORDER)


def get_upsert_rows(latest_updates: DataFrame) -> DataFrame:
    """Return the raw rows to upsert into the log, with their ``update_id``."""
    return latest_updates.filter(~F.col("deleted")).drop("deleted", "received_at")


def apply_updates(raw_events: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the raw log; ``update_id`` is null for unchanged events."""
    unchanged = raw_events.join(
        latest_updates.select("event_id"), "event_id", "left_anti"
    )
    return unchanged.unionByName(
        get_upsert_rows(latest_updates), allowMissingColumns=True
    )
