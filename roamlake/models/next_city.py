"""Predict the next city that a traveller will visit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.times import midnight_after
from roamlake.models.classifier import fit_logistic_regression
from roamlake.operators.ranking import first_per_group
from roamlake.operators.skew import lookup_join
from roamlake.operators.timeline import Timeline, with_lags, with_running_sum
from roamlake.plans.cities import Zones
from roamlake.scratch import materialize

# Smoothing term that gives unseen origin-destination pairs a non-zero share.
UNSEEN_SHARE = 0.01


def _features() -> dict[str, Column]:
    is_return = F.col("came_from").eqNullSafe(F.col("candidate")).cast("int")
    log_origin_visits = F.log("visits_here")
    log_candidate_visits = F.log1p("visits_there")
    return {
        "popularity": F.log(F.zeroifnull("share") + UNSEEN_SHARE),
        "goes_back": is_return,
        "goes_back_from_base": is_return * log_origin_visits,
        "times_there": log_candidate_visits,
        "times_there_from_base": log_candidate_visits * log_origin_visits,
        "habit": F.log1p("same_moves"),
    }


def _build_candidates(
    transitions: DataFrame, top_destinations: DataFrame, zones: Zones
) -> DataFrame:
    """Return one row per transition and ``candidate``, with counts over all of the user's earlier visits.

    Once a user has visited a city, it has a row at every later visit, so a running sum of ``chosen`` counts its visits.
    """
    candidate = F.col("candidate")
    chosen = F.col("chosen").cast("int")
    first_visits = transitions.groupBy(
        "user_id", F.col("zone_id").alias("candidate")
    ).agg(F.min("visit_no").alias("first_no"))
    visited = lookup_join(transitions, first_visits, ["user_id"]).filter(
        "first_no <= visit_no"
    )
    # At least one of two cities differs from the origin, so a transition with no history still has a candidate.
    fallbacks = [
        F.lit(city.city_id) for city in zones.cities.orderBy("city_id").take(2)
    ]
    default_candidates = lookup_join(
        transitions, top_destinations, ["from_zone"], "left"
    ).select(
        *transitions.columns,
        F.explode(F.array("usual", *fallbacks)).alias("candidate"),
        F.lit(True).alias("is_offered"),
    )
    df = (
        default_candidates.filter(candidate.isNotNull())
        .union(
            visited.select(
                *transitions.columns, candidate, F.expr("first_no < visit_no")
            )
        )
        .groupBy(*transitions.columns, candidate)
        .agg(F.bool_or("is_offered").alias("is_offered"))
        .withColumn("chosen", candidate == F.col("zone_id"))
    )
    for name, keys in (
        ("visits_there", ["candidate"]),
        ("same_moves", ["from_zone", "candidate"]),
    ):
        timeline = Timeline.of_positions("visit_no", ["user_id", *keys])
        df = with_running_sum(df, timeline, chosen, name).withColumn(
            name, F.col(name) - chosen
        )
    is_origin = candidate == F.col("from_zone")
    origin_visits = F.max(F.when(is_origin, F.col("visits_there"))).over(
        Window.partitionBy("user_id", "visit_no")
    )
    return df.withColumn("visits_here", origin_visits).filter(
        F.col("is_offered") & ~is_origin
    )


def next_city_predictions(visits: DataFrame, zones: Zones, run_date: date) -> DataFrame:
    """Predict each destination after the run date from the transitions up to it and all the user's earlier visits.

    Candidates include the user's previously visited cities and the most common destination from the origin. A logistic
    regression scores them on return trips, route frequency and popularity, and the most likely one is the prediction.
    """
    is_train = F.col("start_ts") < F.lit(midnight_after(run_date))
    lagged = with_lags(
        visits.select("user_id", "visit_no", "zone_id", "start_ts"),
        "visit_no",
        "zone_id",
        2,
    )
    transitions = materialize(
        lagged.withColumnsRenamed({"zone_id_1": "from_zone", "zone_id_2": "came_from"})
    )
    transition_probs = materialize(
        transitions.filter(is_train & (F.col("visit_no") > 1))
        .groupBy("from_zone", F.col("zone_id").alias("candidate"))
        .agg(
            (
                F.count("*") / F.sum(F.count("*")).over(Window.partitionBy("from_zone"))
            ).alias("share")
        )
    )
    top_destinations = first_per_group(
        transition_probs, ["from_zone"], [-F.col("share"), "candidate"]
    )
    candidates = _build_candidates(
        transitions,
        top_destinations.select("from_zone", F.col("candidate").alias("usual")),
        zones,
    )
    features = _features()
    enriched = lookup_join(
        materialize(candidates), transition_probs, ["from_zone", "candidate"], "left"
    )
    examples = materialize(enriched.withColumns(features))
    probability = fit_logistic_regression(
        examples.filter(is_train), list(features), "chosen"
    )
    scored = examples.filter(~is_train).select(
        "user_id",
        "visit_no",
        "from_zone",
        F.col("zone_id").alias("actual_zone"),
        F.col("candidate").alias("predicted_zone"),
        probability.alias("probability"),
    )
    predictions = first_per_group(
        scored, ["user_id", "visit_no"], [-F.col("probability"), "predicted_zone"]
    )
    return predictions.drop("probability")
