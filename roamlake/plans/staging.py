"""From raw log rows to events: one user, one time and checked coordinates each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.columns import is_true
from roamlake.functions.geo import is_valid_position
from roamlake.operators.days import (
    BUCKETS_PER_DATE,
    TASK_COLUMN,
    merge_duplicates_by_date,
    hash_bucket,
)

MESSAGE, REACTION, SUBSCRIPTION = EVENT_TYPES = ("message", "reaction", "subscription")
TYPE_COUNT_COLUMNS = ("messages", "reactions", "subscriptions")
EVENT_COLUMNS = [
    "event_id",
    "event_type",
    "user_id",
    "event_ts",
    "message_id",
    "message_to",
    "channel_id",
    "lat",
    "lon",
    "date",
]
EVENT_DEDUP_KEYS = ["event_id", "event_type", "date"]
EVENT_SCHEMA = """
    event_id bigint, event_type string, user_id bigint, event_ts timestamp, message_id bigint,
    message_to bigint, channel_id bigint, lat double, lon double, date date
"""
IDS_PER_DATE = 10**12
IDS_PER_SOURCE = 10**11


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def is_located() -> Column:
    """Whether a staged event has a position."""
    return F.col("lat").isNotNull()


def is_direct_message() -> Column:
    return is_type(MESSAGE) & F.col("message_to").isNotNull()


def counts_by_type() -> list[Column]:
    """The aggregates ``messages``, ``reactions`` and ``subscriptions``."""
    return [
        F.count_if(is_type(kind)).alias(name)
        for kind, name in zip(EVENT_TYPES, TYPE_COUNT_COLUMNS)
    ]


def _event_user_id() -> Column:
    return F.when(is_type(SUBSCRIPTION), F.col("event.user")).otherwise(
        F.col("event.message_from")
    )


def _event_timestamp() -> Column:
    return F.coalesce("event.datetime", "event.message_ts")


def fatal_checks() -> dict[str, Column]:
    """The checks, by name, that keep a raw row from being an event. None is ever null."""
    return {
        "bad_type": ~is_true(is_type(*EVENT_TYPES)),
        "no_user": _event_user_id().isNull(),
        "no_time": _event_timestamp().isNull(),
    }


def is_event() -> Column:
    """Whether a raw row has none of the ``fatal_faults``, in a form that Parquet scans can use."""
    return (
        is_type(*EVENT_TYPES)
        & _event_user_id().isNotNull()
        & _event_timestamp().isNotNull()
    )


def flat_columns() -> list[Column]:
    """A raw row as the columns of ``EVENT_SCHEMA``, plus ``act_ts``.

    ``act_ts`` is the time by which subscriptions and direct messages tell where a user was last seen; it is
    null for other events.
    """
    act_ts = F.when(is_type(SUBSCRIPTION), F.col("event.datetime")).when(
        is_type(MESSAGE) & F.col("event.message_to").isNotNull(),
        F.col("event.message_ts"),
    )
    placed = is_valid_position()
    return [
        F.col("event_id"),
        F.col("event_type"),
        _event_user_id().alias("user_id"),
        _event_timestamp().alias("event_ts"),
        F.col("event.message_id"),
        F.col("event.message_to"),
        F.col("event.subscription_channel").alias("channel_id"),
        F.when(placed, F.col("lat")).alias("lat"),
        F.when(placed, F.col("lon")).alias("lon"),
        F.col("date"),
        act_ts.alias("act_ts"),
    ]


def row_hash(raw: DataFrame) -> Column:
    """A hash that the copies of a row without an id share."""
    return F.xxhash64(*raw.columns)


def id_bucket(raw: DataFrame) -> Column:
    """The slice of its date in which a row without an id is numbered."""
    return hash_bucket(row_hash(raw))


def with_event_ids(
    raw: DataFrame, source_number: int = 0, tally: DataFrame | None = None
) -> DataFrame:
    """The distinct rows of a log that has no ids, with their ``copies``, numbered within their ``date`` and source.

    Unlike hashes, such ids never collide. They depend only on the rows of that date, so days can be numbered
    one by one and again. Each slice of a date has its own residue of ids and so needs nothing from the others.
    The rows, which should be stored, are shuffled once and come out gathered by date. ``tally`` is their stored
    ``day_tally`` by ``row_hash``, if there is one.
    """
    if source_number not in range(IDS_PER_DATE // IDS_PER_SOURCE):
        raise ValueError(
            f"sources are numbered from 0 to {IDS_PER_DATE // IDS_PER_SOURCE - 1}"
        )
    number = (
        F.row_number()
        .over(Window.partitionBy("date", "_part", TASK_COLUMN).orderBy(*raw.columns))
        .cast("bigint")
    )
    first_id = (
        F.unix_date("date") * F.lit(IDS_PER_DATE) + source_number * IDS_PER_SOURCE
    )

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*raw.columns, TASK_COLUMN).agg(
            F.sum("copies").alias("copies")
        )

    return (
        merge_duplicates_by_date(
            raw.withColumn("copies", F.lit(1)), row_hash(raw), counted, tally
        )
        .withColumn("_part", id_bucket(raw))
        .select(
            (first_id + number * BUCKETS_PER_DATE + F.col("_part")).alias("event_id"),
            *raw.columns,
            "copies",
        )
    )


def flatten_valid_events(raw: DataFrame, *extra: str) -> DataFrame:
    """The valid raw rows, flattened. Copies are still there, so this needs no shuffle."""
    return raw.filter(is_event()).select(*flat_columns(), *extra)


def deduplicate_events(rows: DataFrame) -> DataFrame:
    """Each event once. Copies collapse in the map tasks, however many there are.

    Rows with one ``event_id`` are equal, so the further keys change no result: they let filters on type and
    date pass through to the scan, and keep text out of the aggregation buffer so that it is hashed, not sorted.
    """
    return rows.dropDuplicates(EVENT_DEDUP_KEYS)


def get_located_events(raw: DataFrame) -> DataFrame:
    """The distinct events of raw rows that have a position; the others are dropped before the shuffle."""
    return deduplicate_events(flatten_valid_events(raw).filter(is_located()))
