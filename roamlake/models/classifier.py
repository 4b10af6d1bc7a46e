"""Probabilistic binary classification on numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 regularization strength as an equivalent number of examples, so its effect shrinks as the training set grows.
PRIOR_EXAMPLES = 2.0
MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on materialized examples and return the predicted probability as a column expression.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    n_total, n_positive = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in feature_cols])
    )
    model = LogisticRegression(
        regParam=PRIOR_EXAMPLES / n_total, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(
        train_df.select(
            vector.alias("features"), F.col(label_col).cast("double").alias("label")
        )
    )
    terms = [
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
