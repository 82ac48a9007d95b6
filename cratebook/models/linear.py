"""Fit linear models with MLlib and return them as column expressions.

Scoring with these expressions needs no feature vectors and runs in Spark's generated code.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.workspace import materialize_measured, scratch_scope

# Log odds are clamped to this magnitude, so that no probability is exactly 0 or 1.
MAX_LOG_ODDS = 30.0


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. Null maps to ``lower``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    weight: Column | float = 1.0,
) -> tuple[Column | None, float, float]:
    """Fit the estimator and return its linear predictor and the weighted label count and sum.

    The predictor is None if there are fewer than two distinct labels.
    """
    with scratch_scope(train_df.sparkSession):
        examples, label_stats = materialize_measured(
            train_df.select(
                label.cast("double").alias("label"),
                F.lit(weight).alias("weight"),
                F.array(*(feature.cast("double") for feature in features)).alias(
                    "features"
                ),
            ),
            count=F.zeroifnull(F.sum("weight")),
            sum=F.zeroifnull(F.sum(F.col("label") * F.col("weight"))),
            vary=F.min("label") < F.max("label"),
        )
        predictor = None
        if label_stats["vary"]:
            model = estimator.fit(
                examples.withColumn("features", array_to_vector("features"))
            )
            terms = zip(features, model.coefficients.toArray().tolist())
            predictor = (
                sum(x.cast("double") * coef for x, coef in terms) + model.intercept
            )
        return predictor, label_stats["count"], label_stats["sum"]


def fit_regression(
    train_df: DataFrame, label: Column, features: Sequence[Column], reg_param: float
) -> Column:
    """Fit a ridge regression and return its prediction as a column.

    Features must be non-null. Predicts 0 if there are no training rows.
    """
    estimator = LinearRegression(regParam=reg_param, solver="normal")
    predictor, count, label_sum = _fit(estimator, train_df, label, features)
    return F.lit(label_sum / max(count, 1)) if predictor is None else predictor


def fit_probability(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    reg_param: float,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a logistic regression and return the positive-class probability as a column.

    The probability is strictly between 0 and 1. ``weight`` is the number of examples each row
    represents. Falls back to the smoothed positive rate if the labels are constant.
    """
    estimator = LogisticRegression(regParam=reg_param, weightCol="weight")
    log_odds, count, positives = _fit(estimator, train_df, label, features, weight)
    if log_odds is None:
        log_odds = F.lit(math.log((positives + 1e-3) / (count - positives + 1e-3)))
    return 1 / (1 + F.exp(-clamp(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))
