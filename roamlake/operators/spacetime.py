"""Spatiotemporal join that finds the users near an event in both space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import AXES, unit_vector
from roamlake.functions.times import seconds_between, time_bucket
from roamlake.operators.grid import Grid
from roamlake.operators.pairs import add_other_prefix
from roamlake.operators.proximity import (
    bounding_box,
    contains_other_box,
    other_is_within,
    intersects_other_box,
)
from roamlake.operators.skew import pair_join, pair_semi_join
from roamlake.scratch import materialize

# Size of grid cells and time slots as a multiple of the join thresholds, so each event probes about three buckets.
BUCKET_FACTOR = 4


def spatiotemporal_self_join(
    events: DataFrame, radius_km: float, max_seconds: int
) -> DataFrame:
    """Return ``user_id``, ``event_ts`` and ``other_user_id`` for each event and each other user near it.

    A user is near if they have an event within ``radius_km`` at the same time or up to ``max_seconds`` later.
    The result may contain duplicates. ``events`` is a materialized table of events with coordinates.

    Events are first joined to stays, which aggregate a user's events per grid cell and time slot. An account
    that sends events from one location all day is therefore never joined to its own individual events. A
    stay's bounding box and time range resolve most candidates; the rest are checked against the stay's events
    with a semi join that stops at the first match.
    """
    grid = Grid(BUCKET_FACTOR * radius_km)
    slot_seconds = BUCKET_FACTOR * max_seconds
    keys = ["cell", "slot"]
    points = events.select("user_id", "event_ts", "lat", "lon").withColumns(
        unit_vector()
    )
    event_slot = time_bucket("event_ts", slot_seconds)
    bucketed = grid.place(points).select(
        "cell", event_slot.alias("slot"), "user_id", "event_ts", *AXES
    )
    stays = materialize(
        bucketed.groupBy(*keys, "user_id").agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *bounding_box(),
        )
    )
    probe_slots = F.explode(
        F.sequence(
            event_slot, time_bucket("event_ts", slot_seconds, shift_seconds=max_seconds)
        )
    )
    probes = grid.cover(points, radius_km).select(
        "cell", probe_slots.alias("slot"), "user_id", "event_ts", *AXES
    )

    first_delay, last_delay = (
        seconds_between("event_ts", f"other_{bound}_ts") for bound in ("first", "last")
    )
    is_certain = contains_other_box(radius_km) & (
        (first_delay >= 0) | (last_delay <= max_seconds)
    )
    candidates = materialize(
        pair_join(probes, add_other_prefix(stays, keys), keys)
        .filter(
            (F.col("user_id") != F.col("other_user_id"))
            & (last_delay >= 0)
            & (first_delay <= max_seconds)
        )
        .filter(intersects_other_box(radius_km))
        .select(*probes.columns, "other_user_id", is_certain.alias("is_certain"))
    )
    is_match = seconds_between("event_ts", "other_event_ts").between(
        0, max_seconds
    ) & other_is_within(radius_km)
    unconfirmed = candidates.filter(~F.col("is_certain"))
    confirmed = pair_semi_join(
        unconfirmed,
        add_other_prefix(bucketed, keys),
        [*keys, "other_user_id"],
        is_match,
    )
    return (
        candidates.filter("is_certain")
        .union(confirmed)
        .select("user_id", "event_ts", "other_user_id")
    )
