"""Join reactions to their messages, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.jobs.seen import SeenEvents, epoch_day
from roamlake.plans.cities import Zones
from roamlake.plans.messaging import match_reactions, filter_thread_events
from roamlake.plans.staging import MESSAGE, REACTION, flatten_valid_events, is_type
from roamlake.scratch import materialize
from roamlake.sources.ledgers import AppendOnlyTable
from roamlake.streaming.job import StreamJob

MATCH_SCHEMA = """
    reaction_event_id bigint, message_event_id bigint, message_id bigint, reaction_zone_id bigint,
    message_zone_id bigint, delay_seconds bigint
"""


class ReactionMatchStream(StreamJob):
    """Appends each match exactly once, in the micro-batch where the second of its two events arrives."""

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self.matches = AppendOnlyTable(spark, f"{target}/matches", MATCH_SCHEMA)
        self._seen = SeenEvents(
            spark,
            f"{target}/seen",
            zones,
            "message_id bigint",
            key="message_id",
            by_type=True,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_thread_events(flatten_valid_events(stream_df)).select(
            self._seen.input_columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._seen.admit(batch_id, batch_df)
        is_reaction = is_type(REACTION)
        is_message = is_type(MESSAGE)
        # New events more than a day later than all previously seen events can only match each other.
        boundary_events = self._seen.bordering(batch_id, days=1)
        if boundary_events is None:
            self.matches.record(
                batch_id,
                match_reactions(
                    new_events.filter(is_reaction), new_events.filter(is_message)
                ),
            )
            return
        day_bounds = [
            (F.min(epoch_day()) - 1).alias("first_day"),
            (F.max(epoch_day()) + 1).alias("last_day"),
        ]
        lookup_ranges = materialize(
            boundary_events.groupBy("message_id").agg(*day_bounds)
        )
        prior_events = materialize(self._seen.earlier(batch_id, lookup_ranges))
        new_reaction_matches = match_reactions(
            new_events.filter(is_reaction),
            new_events.unionByName(prior_events).filter(is_message),
        )
        new_message_matches = match_reactions(
            prior_events.filter(is_reaction), boundary_events.filter(is_message)
        )
        self.matches.record(batch_id, new_reaction_matches.union(new_message_matches))

    def read(self) -> DataFrame:
        return self.matches.read().drop("batch")
