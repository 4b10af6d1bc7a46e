"""Predict whether a suggested pair of users will start messaging each other."""

from __future__ import annotations

import functools
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange
from roamlake.models.classifier import fit_logistic_regression
from roamlake.operators.pairs import PAIR_KEYS, to_bidirectional_edges
from roamlake.operators.sets import find_common_items
from roamlake.operators.skew import prepare_for_skew_join
from roamlake.plans.cities import Zones
from roamlake.plans.contacts import (
    get_contact_pairs,
    get_subscribers,
    with_contact_flag,
)
from roamlake.plans.friends import suggestions
from roamlake.scratch import materialize, materialize_all
from roamlake.session import run_concurrently

FEATURES = (
    "distance_km",
    "channel_affinity",
    "has_common_contact",
    "contact_affinity",
    "wrote_before",
)
# A common contact who exchanges messages with over 100 users carries no signal about any two of them.
MIN_PERSONAL_WEIGHT = 1 / 100


def _affinities(
    pairs: DataFrame, subscriptions: DataFrame, contact_pairs: DataFrame
) -> DataFrame:
    """Score each pair's common channels and contacts, weighting each by the inverse of its user count."""
    channels = subscriptions.toDF("user_id", "tie").withColumn(
        "is_channel", F.lit(True)
    )
    contacts = to_bidirectional_edges(contact_pairs, "user_id", "tie").withColumn(
        "is_channel", F.lit(False)
    )
    edges = materialize(channels.union(contacts))
    join_keys = ["tie", "is_channel"]
    weight = 1 / F.col("count")
    return (
        find_common_items(pairs.select(*PAIR_KEYS), PAIR_KEYS, edges, "user_id")
        .join(prepare_for_skew_join(edges.groupBy(*join_keys).count()), join_keys)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum(F.when(F.col("is_channel"), weight)).alias("channels"),
            F.sum(F.when(~F.col("is_channel"), weight)).alias("contacts"),
        )
    )


def _build_examples(
    events: DataFrame, zones: Zones, as_of: date, depth: int
) -> DataFrame:
    """Return the suggestions for ``as_of`` with ``FEATURES`` from events ingested by then and a ``converted`` label."""
    history = events.filter(DayRange(last=as_of).covers())
    pairs, contacts = materialize_all(
        suggestions(events.filter(DayRange.lookback(as_of, depth).covers()), zones),
        get_contact_pairs(history),
    )
    enriched = with_contact_flag(
        pairs.join(_affinities(pairs, get_subscribers(history), contacts), PAIR_KEYS),
        contacts,
    )
    future_contacts = get_contact_pairs(
        events.filter(DayRange.following(as_of, depth).covers())
    )
    contact_weight = F.zeroifnull("contacts")
    return materialize(
        with_contact_flag(enriched, future_contacts, "converted").select(
            *PAIR_KEYS,
            "converted",
            "distance_km",
            F.log("channels").alias("channel_affinity"),
            (contact_weight > MIN_PERSONAL_WEIGHT)
            .cast("int")
            .alias("has_common_contact"),
            F.sqrt(contact_weight).alias("contact_affinity"),
            F.col("in_contact").cast("int").alias("wrote_before"),
        )
    )


def acceptance_scores(
    events: DataFrame, zones: Zones, run_date: date, depth: int
) -> DataFrame:
    """Predict the probability of a direct message in the next ``depth`` days for each pair suggested on the run date.

    The model is trained on the run ``depth`` days earlier, whose labels were known by the run date. Later
    events are only used to populate ``converted``. Duplicate events are ignored.
    """
    as_of_dates = (run_date - timedelta(days=depth), run_date)
    train_df, scoring_df = run_concurrently(
        events.sparkSession,
        [
            functools.partial(_build_examples, events, zones, as_of, depth)
            for as_of in as_of_dates
        ],
    )
    return scoring_df.select(
        *PAIR_KEYS,
        "converted",
        fit_logistic_regression(train_df, FEATURES, "converted").alias("probability"),
    )
