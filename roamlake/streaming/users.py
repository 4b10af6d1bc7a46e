"""Streaming jobs that maintain the current state of each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.jobs.history import VisitHistory
from roamlake.plans.cities import Zones
from roamlake.plans.positions import LOCATION_SCHEMA, get_last_positions
from roamlake.plans.staging import flatten_valid_events
from roamlake.plans.visits import VISIT_COLUMNS
from roamlake.sources.ledgers import MergeOnReadTable
from roamlake.streaming.job import StreamJob


class LastLocationStream(StreamJob):
    """Maintains each user's latest position and zone.

    Reuses the batch aggregation as a streaming aggregation: its state is one row per user, and in update mode it
    emits only the users in each micro-batch.
    """

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self.locations = MergeOnReadTable(
            spark, f"{target}/locations", LOCATION_SCHEMA, ["user_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_last_positions(flatten_valid_events(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.locations.upsert(batch_id, self.zones.assign(batch_df))

    def read(self) -> DataFrame:
        return self.locations.read()


class VisitStream(StreamJob):
    """Maintains each user's visits, updating and renumbering them when messages arrive out of order."""

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self._history = VisitHistory(spark, target, zones)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self._history.messages_of(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.absorb(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._history.visits.read().select(VISIT_COLUMNS)
