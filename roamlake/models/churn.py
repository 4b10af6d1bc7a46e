"""Predict which active users will churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import DayRange, utc_day
from roamlake.models.classifier import fit_logistic_regression
from roamlake.plans.cities import Zones
from roamlake.plans.positions import observation_struct
from roamlake.plans.staging import deduplicate_events, is_located
from roamlake.scratch import materialize

TRAINING_OFFSETS = (0, 10, 20)


def _features(is_observed: Column, depth: int) -> dict[str, Column]:
    """Build feature aggregates over a user's daily activity; ``is_observed`` selects the rows known by ``as_of``."""
    age_days = F.when(
        is_observed, F.greatest(F.datediff("as_of", "last_day"), F.lit(0))
    )
    days_inactive = F.least(F.min(age_days), F.lit(depth))
    lookbacks = {"days_in_week": 7, "days_in_fortnight": 14, "days_in_window": depth}
    return {
        "silence": days_inactive,
        "log_silence": F.log1p(days_inactive),
        "events": F.log(F.sum(F.when(is_observed, F.col("count")))),
        **{
            name: F.log1p(F.count_if(age_days < days))
            for name, days in lookbacks.items()
        },
    }


def churn_scores(
    events: DataFrame,
    zones: Zones,
    run_date: date,
    depth: int,
    training_offsets: Sequence[int] = TRAINING_OFFSETS,
) -> DataFrame:
    """Predict churn (no events in the next ``depth`` days) for users active in the ``depth`` days up to the run date.

    The model is trained on snapshots of all users taken ``training_offsets`` days before the last date whose labels
    were known by the run date. Later events are only used to populate ``churned``, for evaluating ``probability``.
    Duplicate events are ignored.
    """
    as_of_dates = [
        run_date,
        *[run_date - timedelta(days=depth + offset) for offset in training_offsets],
    ]
    date_range = DayRange(
        DayRange.lookback(min(as_of_dates), depth).first,
        DayRange.following(run_date, depth).last,
    )
    days_after = F.datediff("date", "as_of")
    is_observed = days_after <= 0
    features = _features(is_observed, depth)
    examples = materialize(
        deduplicate_events(events.filter(date_range.covers()))
        .groupBy("user_id", "date")
        .agg(F.count("*").alias("count"), utc_day(F.max("event_ts")).alias("last_day"))
        .withColumn("as_of", F.explode(F.array(*map(F.lit, as_of_dates))))
        .filter(days_after.between(1 - depth, depth))
        .groupBy("user_id", "as_of")
        .agg(
            *[feature.alias(name) for name, feature in features.items()],
            F.bool_or(is_observed).alias("was_active"),
            F.bool_and(is_observed).alias("churned"),
        )
        .filter("was_active")
    )
    probability = fit_logistic_regression(
        examples.filter(F.col("as_of") < run_date), list(features), "churned"
    )
    recent_events = events.filter(DayRange.lookback(run_date, depth).covers())
    last_seen = recent_events.groupBy("user_id").agg(
        F.max(observation_struct(is_located())).alias("last")
    )
    scoring_df = examples.filter(F.col("as_of") == run_date).join(last_seen, "user_id")
    predictions = scoring_df.select(
        "user_id", "last.*", "churned", probability.alias("probability")
    )
    return zones.assign(predictions).select(
        "user_id", "zone_id", "churned", "probability"
    )
