"""Incrementally update friend suggestions as users subscribe, change location and send messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.columns import is_true
from roamlake.operators.changes import DELETE
from roamlake.operators.grid import Grid
from roamlake.operators.pairs import PAIR_KEYS, to_bidirectional_edges, user_pair
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import (
    get_contact_pairs,
    filter_social_events,
    get_subscribers,
)
from roamlake.plans.friends import (
    NEARBY_KM,
    SUGGESTION_SCHEMA,
    find_flagged_nearby_co_subscribers,
    join_subscriber_locations,
    diff_suggestions,
)
from roamlake.plans.positions import LOCATION_SCHEMA, get_last_locations
from roamlake.plans.staging import flatten_valid_events
from roamlake.scratch import materialize
from roamlake.session import run_concurrently
from roamlake.sources.ledgers import MergeOnReadTable
from roamlake.streaming.job import StreamJob

SUBSCRIBER_SCHEMA = "user_id bigint, channel_id bigint"
CONTACT_SCHEMA = "user_left bigint, user_right bigint"
LOCATION_CHANGE_SCHEMA = f"{LOCATION_SCHEMA}, cell bigint, former_cell bigint"
USER_GRID_INDEX_SCHEMA = (
    "cell bigint, user_id bigint, lat double, lon double, zone_id bigint"
)
GRID = Grid(cell_km=2 * NEARBY_KM)


class FriendMartStream(StreamJob):
    """Maintains the current friend suggestions over the full history.

    A suggestion can only change if one of its users has a new event, so pairs are recomputed only between the batch's
    users and users in nearby grid cells. Every table is looked up by its leading key column, so suggestions are stored
    in both directions and positions both by user and by cell. A channel's full subscriber list is never read.
    """

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self._suggestions = MergeOnReadTable(
            spark, f"{target}/suggestions", SUGGESTION_SCHEMA, PAIR_KEYS
        )
        self._locations = MergeOnReadTable(
            spark, f"{target}/locations", LOCATION_CHANGE_SCHEMA, ["user_id"]
        )
        self._residents = MergeOnReadTable(
            spark, f"{target}/residents", USER_GRID_INDEX_SCHEMA, ["cell", "user_id"]
        )
        self._subscribers = MergeOnReadTable(
            spark, f"{target}/subscribers", SUBSCRIBER_SCHEMA, ["user_id", "channel_id"]
        )
        self._contacts = MergeOnReadTable(
            spark, f"{target}/contacts", CONTACT_SCHEMA, PAIR_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_social_events(flatten_valid_events(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        active_users = materialize(batch_df.select("user_id").distinct())
        neighbours, *_ = run_concurrently(
            self.spark,
            [
                lambda: self._move_and_look_around(batch_df, active_users, batch_id),
                lambda: self._contacts.upsert(batch_id, get_contact_pairs(batch_df)),
                lambda: self._subscribers.upsert(batch_id, get_subscribers(batch_df)),
            ],
        )
        existing_edges = self._suggestions.read(
            before=batch_id, among=active_users.toDF("user_left")
        )
        existing_pairs = existing_edges.select(
            *user_pair(*PAIR_KEYS), "zone_id"
        ).distinct()
        changes = diff_suggestions(existing_pairs, self._suggestions_among(neighbours))
        self._suggestions.upsert(
            batch_id,
            to_bidirectional_edges(changes, *PAIR_KEYS),
            removed=F.col("change") == DELETE,
        )

    def _move_and_look_around(
        self, batch_df: DataFrame, active_users: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert the batch's locations and return users in cells near an active user. ``acts`` flags active users."""
        event_order = F.struct("act_ts", "event_id")
        existing = self._locations.read(before=batch_id, among=active_users).select(
            "user_id", event_order.alias("known"), F.col("cell").alias("former_cell")
        )
        candidates = GRID.place(get_last_locations(batch_df, self.zones)).join(
            existing, "user_id", "left"
        )
        updates = self._locations.upsert(
            batch_id,
            candidates.filter(F.col("known").isNull() | (event_order > F.col("known"))),
        )
        tombstones = updates.filter("cell != former_cell").withColumns(
            {"cell": F.col("former_cell"), "left": F.lit(True)}
        )
        self._residents.upsert(
            batch_id,
            updates.withColumn("left", F.lit(False)).union(tombstones),
            removed=F.col("left"),
        )
        cells = materialize(
            GRID.cover(self._locations.read(among=active_users), NEARBY_KM)
            .select("cell")
            .distinct()
        )
        neighbours = self._residents.read(among=cells).join(
            active_users.withColumn("acts", F.lit(True)), "user_id", "left"
        )
        return materialize(neighbours.withColumn("acts", is_true("acts")))

    def _suggestions_among(self, neighbours: DataFrame) -> DataFrame:
        subscriptions = self._subscribers.read(among=neighbours.select("user_id"))
        pairs = find_flagged_nearby_co_subscribers(
            materialize(join_subscriber_locations(subscriptions, neighbours, "acts")),
            "acts",
        )
        return pairs.join(
            self._contacts.read(among=neighbours.select("user_id").toDF("user_left")),
            PAIR_KEYS,
            "left_anti",
        )

    def read(self) -> DataFrame:
        return self._suggestions.read().filter("user_left < user_right")
