"""ML model queries. Predictive models train on data up to a run date and return predictions with actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roamlake.functions.times import DayRange
from roamlake.models import recommendations, segments
from roamlake.models.acceptance import acceptance_scores
from roamlake.models.churn import churn_scores
from roamlake.models.forecast import activity_forecast
from roamlake.models.next_city import next_city_predictions
from roamlake.models.spoofing import spoof_scores
from roamlake.plans.mobility import compute_user_mobility
from roamlake.queries.snapshot import DEPTH, RUN_DATE, Snapshot
from roamlake.scratch import materialize


def next_city_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the predicted and actual destination of each move after the run date."""
    data = Snapshot(spark, data_dir)
    return next_city_predictions(data.visits, data.zones, run_date)


def channel_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Recommend ten channels per subscriber, training on subscriptions from partitions through the run date."""
    return recommendations.channel_recommendations(
        Snapshot(spark, data_dir).rows_in(DayRange(last=run_date))
    )


def friend_acceptance_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Return the probability that each suggested pair starts messaging, with the actual outcome."""
    data = Snapshot(spark, data_dir)
    return acceptance_scores(data.rows, data.zones, run_date, depth)


def user_churn_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, depth: int = DEPTH
) -> DataFrame:
    """Return each active user's churn probability for the following month, with the actual outcome."""
    data = Snapshot(spark, data_dir)
    return churn_scores(data.rows, data.zones, run_date, depth)


def traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a mobility segment, from 0 (least mobile) to 4 (most mobile)."""
    data = Snapshot(spark, data_dir)
    return segments.traveller_segments(
        materialize(compute_user_mobility(data.tracks, data.zones))
    )


def zone_activity_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return forecast and actual event counts per city for the 14 days after the run date."""
    return activity_forecast(Snapshot(spark, data_dir).zoned, run_date)


def location_spoof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for spoofed or automated locations, with the reasons for the score."""
    data = Snapshot(spark, data_dir)
    return spoof_scores(data.located, data.zones)
