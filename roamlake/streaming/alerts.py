"""Streaming alerts that notify users of a nearby mutual contact, in the micro-batch that detects it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.jobs.seen import MAX_EPOCH_DAY, SeenEvents, epoch_day
from roamlake.operators.pairs import PAIR_KEYS, to_bidirectional_edges, user_pair
from roamlake.operators.skew import lookup_join
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import get_first_messages, get_friendship_starts
from roamlake.plans.meetings import (
    FIRST_MESSAGE_SCHEMA,
    MEETING_SCHEMA,
    get_first_message_updates,
    meetings,
    find_new_meetings,
    build_notifications,
)
from roamlake.plans.staging import flatten_valid_events, is_located
from roamlake.scratch import materialize
from roamlake.session import run_concurrently
from roamlake.sources.ledgers import MergeOnReadTable
from roamlake.streaming.job import StreamJob

FRIEND_SCHEMA = "user_id bigint, friend_id bigint, since timestamp"


class NearbyAlertStream(StreamJob):
    """Alerts both friends when one is seen within a kilometre of where the other was in the last hour.

    A pair is alerted again only after a week without meeting. Alerts are never retracted, so they reflect the data
    available when they were emitted. A late event, or a late reply that establishes an earlier friendship, can
    still trigger an alert at its event time. Each batch reads sightings only for its users and their friends,
    around the days it covers.
    """

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self.meetings = MergeOnReadTable(
            spark, f"{target}/meetings", MEETING_SCHEMA, [*PAIR_KEYS, "event_day"]
        )
        self._sightings = SeenEvents(
            spark, f"{target}/sightings", zones, "lat double", "lon double"
        )
        self._letters = MergeOnReadTable(
            spark, f"{target}/first_letters", FIRST_MESSAGE_SCHEMA, PAIR_KEYS
        )
        self._friends = MergeOnReadTable(
            spark, f"{target}/friends", FRIEND_SCHEMA, ["user_id", "friend_id"]
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return flatten_valid_events(raw_df).select(
            *self._sightings.input_columns, "message_to"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sightings_df, friendship_updates_df = run_concurrently(
            self.spark,
            [
                lambda: self._sightings.admit(batch_id, batch_df.filter(is_located())),
                lambda: self._befriend(batch_df, batch_id),
            ],
        )
        candidate_pairs_df = materialize(
            self._searches(new_sightings_df, friendship_updates_df)
        )
        day_ranges_df = (
            candidate_pairs_df.withColumn("user_id", F.explode(F.array(*PAIR_KEYS)))
            .groupBy("user_id")
            .agg(*_day_range_aggregates())
        )
        previous_sightings_df = materialize(
            self._sightings.earlier(batch_id, day_ranges_df)
        ).withColumn("is_fresh", F.lit(False))
        sightings_df = previous_sightings_df.unionByName(
            new_sightings_df.withColumn("is_fresh", F.lit(True))
        )
        meetings_df = materialize(
            meetings(
                sightings_df, candidate_pairs_df.select(*PAIR_KEYS, "since", "is_new")
            )
        )
        self.meetings.upsert(
            batch_id,
            find_new_meetings(
                meetings_df,
                self.meetings.read(
                    before=batch_id, among=meetings_df.select(*PAIR_KEYS)
                ),
            ),
        )

    def _befriend(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the friendships that this batch creates or backdates, and return them as bidirectional edges."""
        first_messages_df = materialize(get_first_messages(batch_df))
        existing_df = self._letters.read(
            before=batch_id, among=first_messages_df.select(*PAIR_KEYS)
        )
        updates_df = self._letters.upsert(
            batch_id, get_first_message_updates(first_messages_df, existing_df)
        )
        return self._friends.upsert(
            batch_id,
            to_bidirectional_edges(
                get_friendship_starts(updates_df), "user_id", "friend_id"
            ),
        )

    def _searches(
        self, new_sightings_df: DataFrame, friendship_updates_df: DataFrame
    ) -> DataFrame:
        """Return the friend pairs that may have new meetings, with the day range of sightings to search for each."""
        sighting_bounds = {"first_day": epoch_day() - 1, "last_day": epoch_day() + 1}
        active_users_df = (
            new_sightings_df.withColumns(sighting_bounds)
            .groupBy("user_id")
            .agg(*_day_range_aggregates())
        )
        friends_df = lookup_join(
            self._friends.read(among=active_users_df.select("user_id")),
            active_users_df,
            ["user_id"],
        )
        backfill_cols = {
            "first_day": epoch_day("since") - 1,
            "last_day": F.lit(MAX_EPOCH_DAY),
            "is_new": F.lit(True),
        }
        return (
            friends_df.withColumn("is_new", F.lit(False))
            .unionByName(friendship_updates_df.withColumns(backfill_cols))
            .groupBy(*user_pair("user_id", "friend_id"), "since")
            .agg(F.bool_or("is_new").alias("is_new"), *_day_range_aggregates())
        )

    def read(self) -> DataFrame:
        return build_notifications(self.meetings.read().filter("is_alert"))


def _day_range_aggregates() -> list[Column]:
    return [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]
