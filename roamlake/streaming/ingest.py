"""Streaming validation, deduplication and zone assignment for incoming events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.jobs.dimensions import zoned_table
from roamlake.plans.cities import Zones
from roamlake.plans.quality import find_invalid_rows
from roamlake.plans.staging import (
    deduplicate_events,
    flatten_valid_events,
    fatal_checks,
)
from roamlake.session import run_concurrently
from roamlake.sources.event_log import LOG_SCHEMA
from roamlake.sources.tables import TableSpec, CopyOnWriteTable
from roamlake.streaming.job import StreamJob

QUARANTINE_SPEC = TableSpec(
    f"{LOG_SCHEMA}, reasons array<string>", ["event_id"], "date"
)


class ZonedIngest(StreamJob):
    """Appends deduplicated events to their date partitions and quarantines invalid rows.

    Duplicates share the same date, so the only state needed is the existing partitions for the batch's dates.
    """

    schema = LOG_SCHEMA

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self.events = zoned_table(spark, target)
        self.quarantine = CopyOnWriteTable(
            spark, f"{target}/quarantine", QUARANTINE_SPEC
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = self.events.folders_of(batch_df)
        run_concurrently(
            self.spark,
            [
                lambda: self.events.append_missing(
                    self.zones.locate(
                        deduplicate_events(flatten_valid_events(batch_df))
                    ),
                    dates,
                ),
                lambda: self.quarantine.append_missing(
                    find_invalid_rows(batch_df, fatal_checks()), dates
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self.events.read()
