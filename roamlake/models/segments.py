"""Segment users by their mobility patterns."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.session import run_concurrently

RESTARTS = 4
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def _standardised_features(mobility: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance across all users."""
    features = [
        F.log("zones"),
        F.log1p("total_km"),
        F.log1p("reach_km"),
        F.col("zone_entropy"),
    ]
    stats = mobility.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    )
    return [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(features, stats.first())
        if has_variance
    ]


def traveller_segments(mobility: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster the materialized output of ``compute_user_mobility`` with k-means, keeping the best of several restarts.

    Segments are numbered from the least mobile users (0) to the most mobile.
    """
    features = _standardised_features(mobility)
    if not features:
        return mobility.select("user_id", F.lit(0).alias("segment"))
    users = mobility.select(
        "user_id", array_to_vector(F.array(*features)).alias("features")
    )
    estimators = [
        KMeans(k=n_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        for seed in range(RESTARTS)
    ]
    models = run_concurrently(
        users.sparkSession,
        [functools.partial(estimator.fit, users) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_mobility = np.sum(best_model.clusterCenters(), axis=1)
    segment_by_cluster = F.lit(cluster_mobility.argsort().argsort().tolist())
    return best_model.transform(users).select(
        "user_id", segment_by_cluster[F.col("prediction")].alias("segment")
    )
