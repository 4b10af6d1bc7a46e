"""Deduplication state for incremental jobs, so each event counts once no matter how late its duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import EPOCH, DayRange, utc_day
from roamlake.operators.skew import lookup_join
from roamlake.plans.cities import Zones
from roamlake.plans.staging import EVENT_DEDUP_KEYS, deduplicate_events
from roamlake.sources.files import HadoopPath
from roamlake.sources.ledgers import AppendOnlyTable
from roamlake.sources.pruning import (
    PruningBox,
    compute_pruning_boxes,
    build_pruning_predicate,
    hash_slot,
)

SEEN_SCHEMA = (
    "event_id bigint, event_type string, user_id bigint, event_ts timestamp, date date"
)
# Sentinel ``last_day`` for an open-ended range.
MAX_EPOCH_DAY = 2**31 - 1


def epoch_day(ts_col: str = "event_ts") -> Column:
    """Return a timestamp's UTC date as days since the Unix epoch."""
    return F.unix_date(utc_day(ts_col))


class SeenEvents:
    """An append-only table of deduplicated events and their zones, with ``SEEN_SCHEMA`` plus ``extra_fields``.

    Each batch's date range is stored as metadata, so old batches are skipped unless a late-arriving row needs
    them. Within a batch, only the Parquet pages containing the requested days and ``key`` values are read.
    With ``by_type``, rows are sorted by event type first, so a filter on it also skips the pages of other types.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: Zones,
        *extra_fields: str,
        key: str = "user_id",
        by_type: bool = False,
    ) -> None:
        schema = ", ".join(
            [SEEN_SCHEMA, *extra_fields, "zone_id bigint, day int, slot int"]
        )
        sort_columns = ["event_type", "day", "slot"] if by_type else ["day", "slot"]
        self._ledger = AppendOnlyTable(spark, path, schema, sort_by=sort_columns)
        self._spans = HadoopPath(spark, f"{path}/_spans")
        self._zones, self._key = zones, key
        self.input_columns = list(
            dict.fromkeys([*self._ledger.columns[:-3], "lat", "lon"])
        )

    def admit(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Deduplicate events within and across batches, then record and return the new ones with their zones."""
        boxes = compute_pruning_boxes(events, self._key, epoch_day(), epoch_day())
        if boxes:
            (
                self._spans
                / f"{batch_id}_{DayRange(boxes[0].days.first, boxes[-1].days.last)}"
            ).touch()
        new_events = deduplicate_events(events).join(
            self._inside(boxes, batch_id), EVENT_DEDUP_KEYS, "left_anti"
        )
        zoned_events = self._zones.assign(new_events).withColumns(
            {"day": epoch_day(), "slot": hash_slot(self._key)}
        )
        return self._ledger.record(batch_id, zoned_events).drop("day", "slot")

    def earlier(self, batch_id: int, day_ranges: DataFrame) -> DataFrame:
        """Return the events recorded before ``batch_id`` that fall within the materialized ``day_ranges``.

        ``day_ranges`` has one row per key value, with ``first_day`` and ``last_day`` as ``epoch_day`` values.
        """
        prior_batches = self._ledger.batches(before=batch_id)
        boxes = (
            compute_pruning_boxes(
                day_ranges, self._key, F.col("first_day"), F.col("last_day")
            )
            if prior_batches
            else []
        )
        candidates = self._inside(boxes, batch_id)
        matched = lookup_join(
            candidates,
            day_ranges.select(self._key, "first_day", "last_day"),
            [self._key],
        )
        return matched.filter("day BETWEEN first_day AND last_day").select(
            self._ledger.columns[:-2]
        )

    def bordering(self, batch_id: int, days: int) -> DataFrame | None:
        """Return the batch's recorded events dated at most ``days`` days after the latest day in earlier batches.

        In a roughly ordered stream there are few such events, and only their pages are read. Returns ``None`` if no
        earlier batch has events.
        """
        if not (batch_ranges := self._spans_before(batch_id)):
            return None
        latest_date = max(day_range.last for _, day_range in batch_ranges)
        cutoff_day = (
            MAX_EPOCH_DAY
            if latest_date == date.max
            else (latest_date - EPOCH).days + days
        )
        return (
            self._ledger.read([batch_id])
            .filter(F.col("day") <= cutoff_day)
            .select(self._ledger.columns[:-2])
        )

    def _spans_before(self, batch_id: int) -> list[tuple[int, DayRange]]:
        batch_ranges = (name.split("_") for name in self._spans.names())
        return [
            (int(stored_id), DayRange.parse(day_range))
            for stored_id, day_range in batch_ranges
            if int(stored_id) < batch_id
        ]

    def _inside(self, boxes: Sequence[PruningBox], before: int) -> DataFrame:
        batch_ranges = self._spans_before(before)
        batch_ids = {
            batch_id
            for batch_id, day_range in batch_ranges
            if any(box.days.overlaps(day_range) for box in boxes)
        }
        return (
            self._ledger.read(sorted(batch_ids))
            .filter(build_pruning_predicate(boxes, by_day=True))
            .drop("batch")
        )
