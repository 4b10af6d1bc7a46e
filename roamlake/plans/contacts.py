"""Base tables for the social analyses: direct message contacts and channel subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.columns import is_true
from roamlake.operators.pairs import PAIR_KEYS, user_pair
from roamlake.plans.staging import (
    SUBSCRIPTION,
    deduplicate_events,
    is_direct_message,
    is_type,
)


def filter_social_events(events: DataFrame) -> DataFrame:
    """Return subscriptions and direct messages, the only events that friend suggestions depend on."""
    return events.filter(is_type(SUBSCRIPTION) | is_direct_message())


def filter_direct_messages(events: DataFrame) -> DataFrame:
    """Return direct messages whose recipient is not the sender."""
    return events.filter(
        is_direct_message() & (F.col("message_to") != F.col("user_id"))
    )


def build_contacts(events: DataFrame) -> DataFrame:
    """Aggregate direct messages in both directions for each user pair. Unaffected by duplicate events."""
    from_left = F.col("user_id") < F.col("message_to")
    return (
        deduplicate_events(filter_direct_messages(events))
        .groupBy(*user_pair("user_id", "message_to"))
        .agg(
            F.count_if(from_left).alias("left_sent"),
            F.count_if(~from_left).alias("right_sent"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .withColumn("mutual", (F.col("left_sent") > 0) & (F.col("right_sent") > 0))
    )


def get_contact_pairs(events: DataFrame) -> DataFrame:
    """Return the same user pairs as ``build_contacts``, without the aggregates. Unaffected by duplicate events."""
    return (
        filter_direct_messages(events)
        .select(*user_pair("user_id", "message_to"))
        .distinct()
    )


def get_first_messages(events: DataFrame) -> DataFrame:
    """Return when each user first messaged the other (``left_ts``, ``right_ts``). Unaffected by duplicate events."""
    from_left = F.col("user_id") < F.col("message_to")
    ts = F.col("event_ts")
    pairs = filter_direct_messages(events).groupBy(*user_pair("user_id", "message_to"))
    return pairs.agg(
        F.min(F.when(from_left, ts)).alias("left_ts"),
        F.min(F.when(~from_left, ts)).alias("right_ts"),
    )


def get_friendship_starts(first_messages: DataFrame) -> DataFrame:
    """Return the mutual contacts from ``get_first_messages``; ``since`` is when the contact became mutual."""
    return first_messages.dropna().select(
        *PAIR_KEYS, F.greatest("left_ts", "right_ts").alias("since")
    )


def get_friendships(events: DataFrame) -> DataFrame:
    """Return the pairs of users who have both messaged each other. Unaffected by duplicate events."""
    return get_friendship_starts(get_first_messages(events)).select(*PAIR_KEYS)


def with_contact_flag(
    pairs: DataFrame, contact_pairs: DataFrame, name: str = "in_contact"
) -> DataFrame:
    """Add a boolean column marking the pairs found in ``contact_pairs``, which must be deduplicated."""
    return pairs.join(
        contact_pairs.withColumn(name, F.lit(True)), PAIR_KEYS, "left"
    ).withColumn(name, is_true(name))


def filter_channel_subscriptions(events: DataFrame) -> DataFrame:
    """Return subscription events with a non-null ``channel_id``."""
    return events.filter(is_type(SUBSCRIPTION) & F.col("channel_id").isNotNull())


def get_subscribers(events: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``user_id`` and ``channel_id``. Unaffected by duplicate events."""
    return (
        filter_channel_subscriptions(events).select("user_id", "channel_id").distinct()
    )
