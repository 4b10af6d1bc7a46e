"""Detect accounts whose locations appear spoofed or automated."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.times import HOUR_SECONDS, time_bucket, utc_hour, to_local_time
from roamlake.plans.cities import Zones
from roamlake.plans.mobility import is_impossible_step, with_steps
from roamlake.scratch import materialize

SUSPICIOUS_SCORE_THRESHOLD = 6.0
# Fraction of users assumed to be genuine when estimating a signal's baseline spread.
NORMAL_SHARE = 0.95
MIN_RATE = 1e-4


def _spoofing_signals() -> dict[str, tuple[Column, Column]]:
    """Map each spoofing signal to two predicates: whether an event is eligible, and whether it triggers the signal."""
    has_previous = F.col("previous_event_id").isNotNull()
    local_hour = utc_hour(to_local_time("event_ts"))
    seconds_into_hour = F.unix_seconds("event_ts") - HOUR_SECONDS * time_bucket(
        "event_ts", HOUR_SECONDS
    )
    is_first_in_hour = ~has_previous | (F.col("gap_seconds") > seconds_into_hour)
    return {
        "impossible_jumps": (has_previous, is_impossible_step()),
        "frozen_position": (has_previous, F.col("distance_km") == 0),
        "zero_position": (F.lit(True), (F.col("lat") == 0) & (F.col("lon") == 0)),
        "night_hours": (
            is_first_in_hour & local_hour.isNotNull(),
            local_hour.between(1, 4),
        ),
    }


def _deviance_residual(signal: str, baseline_rate: float) -> Column:
    """Return the binomial deviance residual of a user's signal count, or 0 if it is at or below the baseline rate."""
    rate = min(max(baseline_rate, MIN_RATE), 1 - MIN_RATE)
    hits = F.col(signal)
    trials = F.col(f"{signal}_chances")

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    deviance = 2 * (
        deviance_term(hits, trials * rate)
        + deviance_term(trials - hits, trials * (1 - rate))
    )
    return F.when(
        hits > trials * rate, F.sqrt(F.greatest(deviance, F.lit(0)))
    ).otherwise(0)


def spoof_scores(located_events: DataFrame, zones: Zones) -> DataFrame:
    """Compute an anomaly score against the population baseline for every user with location data.

    The signals are impossible travel, repeated coordinates with no GPS jitter, the default position (0, 0), and
    active hours between 01:00 and 05:00 local time. Each signal's baseline rate and spread are estimated with
    equal weight per user, so a high-volume bot cannot skew the baseline. ``score`` is the strongest signal in
    standard deviations, ``reason`` names it for ``suspicious`` users, and the counts are included as evidence.
    """
    signals = _spoofing_signals()
    steps = zones.describe(
        zones.assign(with_steps(located_events)), timezone="timezone"
    )
    user_counts = materialize(
        steps.groupBy("user_id").agg(
            F.count("*").alias("events"),
            *[
                F.count_if(is_eligible & is_hit).alias(signal)
                for signal, (is_eligible, is_hit) in signals.items()
            ],
            *[
                F.count_if(is_eligible).alias(f"{signal}_chances")
                for signal, (is_eligible, _) in signals.items()
            ],
        )
    )
    rates = user_counts.agg(
        *[
            F.zeroifnull(F.avg(F.try_divide(signal, f"{signal}_chances")))
            for signal in signals
        ]
    ).first()
    residuals = [
        _deviance_residual(signal, rate) for signal, rate in zip(signals, rates)
    ]
    z_critical = NormalDist().inv_cdf(NORMAL_SHARE)
    spreads = user_counts.agg(
        *[
            F.greatest(
                F.percentile_approx(residual, NORMAL_SHARE) / z_critical, F.lit(1.0)
            )
            for residual in residuals
        ]
    ).first()
    strongest_signal = F.greatest(
        *[
            F.struct((residual / spread).alias("score"), F.lit(signal).alias("sign"))
            for signal, residual, spread in zip(signals, residuals, spreads)
        ]
    )
    is_suspicious = F.col("strongest.score") >= SUSPICIOUS_SCORE_THRESHOLD
    return user_counts.withColumn("strongest", strongest_signal).select(
        "user_id",
        "strongest.score",
        is_suspicious.alias("suspicious"),
        F.when(is_suspicious, F.col("strongest.sign")).alias("reason"),
        "events",
        *signals,
    )
