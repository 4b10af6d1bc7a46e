"""Streaming per-city counts of events and corrections. Each micro-batch applies only its own delta."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.times import month_start, utc_day, week_start
from roamlake.jobs.repair import zone_mart_table
from roamlake.jobs.seen import SeenEvents
from roamlake.operators.changes import diff
from roamlake.operators.skew import prepare_for_skew_join
from roamlake.operators.timeline import EVENT_ORDER
from roamlake.plans.cities import Zones
from roamlake.plans.corrections import VERSION_ORDER, get_latest_updates
from roamlake.plans.staging import (
    EVENT_TYPES,
    TYPE_COUNT_COLUMNS,
    counts_by_type,
    flatten_valid_events,
    flat_columns,
    is_event,
    is_type,
    get_located_events,
)
from roamlake.plans.zone_mart import (
    REGISTRATION,
    ZONE_MART_KEYS,
    get_first_events,
    build_mart_from_entries,
    sum_marts,
    to_metric_entries,
)
from roamlake.scratch import materialize
from roamlake.sources.event_log import UPDATE_SCHEMA
from roamlake.sources.folders import create_empty_df
from roamlake.sources.ledgers import MergeOnReadTable
from roamlake.sources.tables import TableSpec, CopyOnWriteTable
from roamlake.streaming.job import StreamJob

COUNTS_SCHEMA = "messages bigint, reactions bigint, subscriptions bigint"
REGISTRATION_SCHEMA = """
    user_id bigint, event_ts timestamp, event_id bigint, zone_id bigint,
    replaced struct<event_ts: timestamp, event_id: bigint, zone_id: bigint>
"""
COUNT_KEY_TYPE = "struct<zone_id: bigint, event_day: date, event_type: string>"
VERSION_SCHEMA = f"event_id bigint, received_at timestamp, update_id bigint, cell {COUNT_KEY_TYPE}, replaced {COUNT_KEY_TYPE}"
# The initial load of the uncorrected log uses the batch ID just before the first micro-batch.
BOOTSTRAP_BATCH_ID = -1
WINDOW_COUNTS_SPEC = TableSpec(
    f"zone_id bigint, window_start timestamp, {COUNTS_SCHEMA}, week date",
    ["zone_id", "window_start"],
    "week",
    lambda: week_start(utc_day("window_start")),
)
DAILY_COUNTS_SPEC = TableSpec(
    f"zone_id bigint, event_day date, {COUNTS_SCHEMA}, month date",
    ["zone_id", "event_day"],
    "month",
    lambda: month_start("event_day"),
)


class _EventCountStream(StreamJob):
    """Base class for jobs that count each event with a zone exactly once."""

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self._seen = SeenEvents(spark, f"{target}/seen", zones)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            flatten_valid_events(stream_df)
            .filter(self.zones.has_zone())
            .select(self._seen.input_columns)
        )


class SlidingCounts(_EventCountStream):
    """Counts events per zone and type in 1-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self.windows = CopyOnWriteTable(spark, f"{target}/windows", WINDOW_COUNTS_SPEC)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._seen.admit(batch_id, batch_df)
        counts = new_events.groupBy(
            "zone_id", F.window("event_ts", "1 hour", "15 minutes")
        ).agg(*counts_by_type())
        deltas = counts.select(
            "zone_id", F.col("window.start").alias("window_start"), *TYPE_COUNT_COLUMNS
        )
        self.windows.add(deltas, label=str(batch_id))

    def read(self) -> DataFrame:
        return self.windows.read()


class ZoneMartStream(_EventCountStream):
    """Maintains the zone mart over the full history. A late-arriving first message updates the user's registration."""

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self.mart = zone_mart_table(spark, target)
        self._registrations = MergeOnReadTable(
            spark, f"{target}/registrations", REGISTRATION_SCHEMA, ["user_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._seen.admit(batch_id, batch_df)
        registrations = self._register(new_events, batch_id)
        retractions = registrations.filter(F.col("replaced").isNotNull()).select(
            "replaced.*"
        )
        entries = (
            to_metric_entries(new_events, F.col("event_type"))
            .union(to_metric_entries(registrations, F.lit(REGISTRATION)))
            .union(to_metric_entries(retractions, F.lit(REGISTRATION), amount=-1))
        )
        current_mart = self.mart.read_for_update()
        updated_mart = sum_marts(
            current_mart, build_mart_from_entries(entries, self.zones)
        )
        self.mart.apply(
            materialize(diff(current_mart, updated_mart, ZONE_MART_KEYS)),
            label=str(batch_id),
        )

    def _register(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Upsert messages that are a user's earliest so far, keeping the previous registration in ``replaced``."""
        registration = F.struct(*EVENT_ORDER, "zone_id")
        existing = self._registrations.read(
            before=batch_id,
            among=prepare_for_skew_join(new_events.select("user_id").distinct()),
        )
        candidates = get_first_events(new_events, ["zone_id"]).join(
            existing.select("user_id", registration.alias("replaced")),
            "user_id",
            "left",
        )
        is_first = F.col("replaced").isNull() | (registration < F.col("replaced"))
        return self._registrations.upsert(batch_id, candidates.filter(is_first))

    def read(self) -> DataFrame:
        return self.mart.read()


class CorrectedCounts(StreamJob):
    """Maintains daily counts per zone, bootstrapped from the log and updated by a stream of corrections and deletes.

    A state table holds each event's latest version and the aggregation key it is counted under, if any (``cell``:
    zone, day and type). A newer version decrements the count for the old key and increments it for the new one.
    """

    schema = UPDATE_SCHEMA
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, zones: Zones, target: str) -> None:
        super().__init__(spark, zones, target)
        self.counts = CopyOnWriteTable(spark, f"{target}/counts", DAILY_COUNTS_SPEC)
        self._versions = MergeOnReadTable(
            spark, f"{target}/versions", VERSION_SCHEMA, ["event_id"]
        )

    def start_from(self, raw_events: DataFrame) -> None:
        """Bootstrap the counts from the uncorrected log. Call before starting the stream; repeat calls are no-ops."""
        if self.counts.is_applied(str(BOOTSTRAP_BATCH_ID)):
            return
        initial_versions = self.zones.zoned(get_located_events(raw_events)).select(
            "event_id", _build_count_key().alias("cell")
        )
        self._move(
            create_empty_df(self.spark, VERSION_SCHEMA).unionByName(
                initial_versions, allowMissingColumns=True
            ),
            BOOTSTRAP_BATCH_ID,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        flattened = stream_df.select(
            *flat_columns(),
            *VERSION_ORDER,
            (is_event() & ~F.col("deleted")).alias("counts"),
        )
        return flattened.select(
            "event_id", *VERSION_ORDER, "event_type", "event_ts", "lat", "lon", "counts"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        count_key = F.when(
            F.col("counts") & F.col("zone_id").isNotNull(), _build_count_key()
        ).alias("cell")
        updates = materialize(
            self.zones.assign(get_latest_updates(batch_df)).select(
                "event_id", *VERSION_ORDER, count_key
            )
        )
        version = F.struct(*VERSION_ORDER)
        current_versions = self._versions.read(
            before=batch_id, among=updates.select("event_id")
        ).select("event_id", version.alias("current"), F.col("cell").alias("replaced"))
        is_newer = F.col("current").isNull() | (version > F.col("current"))
        self._move(
            updates.join(current_versions, "event_id", "left").filter(is_newer),
            batch_id,
        )

    def _move(self, versions: DataFrame, batch_id: int) -> None:
        """Upsert new versions and adjust the counts: +1 for each ``cell`` key and -1 for each ``replaced`` key."""
        delta_structs = [
            F.struct(f"{key_col}.*", F.lit(delta).alias("step"))
            for key_col, delta in (("cell", 1), ("replaced", -1))
        ]
        aggregations = [
            F.sum(F.when(is_type(event_type), F.col("step")).otherwise(0)).alias(name)
            for event_type, name in zip(EVENT_TYPES, TYPE_COUNT_COLUMNS)
        ]
        deltas = (
            self._versions.upsert(batch_id, versions)
            .select(F.inline(F.array(*delta_structs)))
            .dropna()
        )
        self.counts.add(
            deltas.groupBy("zone_id", "event_day").agg(*aggregations),
            label=str(batch_id),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def _build_count_key() -> Column:
    return F.struct("zone_id", utc_day("event_ts").alias("event_day"), "event_type")
