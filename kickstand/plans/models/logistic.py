"""Logistic regression for the fine models, chosen because it is calibrated and insensitive to partitioning."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.sources.scratch import materialize

log = logging.getLogger(__name__)

PENALTY = 0.001
MAX_ITERATIONS = 200


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[Column],
    label: str,
    output: str,
) -> DataFrame:
    """Fit the boolean `label` on `train_df` and add its probability to `df`. Defaults to 0.5 without training data."""
    if train_df.isEmpty():
        log.warning(
            "there are no examples to learn %s from, so every %s is 0.5", label, output
        )
        return df.withColumn(output, F.lit(0.5))
    feature_array = F.array(*(feature.cast("double") for feature in features))
    # Collapse duplicate examples into one weighted row so they do not add to the cost of each solver iteration.
    weighted = train_df.groupBy(
        feature_array.alias("values"), F.col(label).cast("double").alias("label")
    ).count()
    assembled = materialize(weighted).withColumn(
        "features", array_to_vector(F.col("values"))
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=PENALTY, tol=1e-5
    )
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(assembled)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "the model of %s had not converged after %d iterations",
            label,
            MAX_ITERATIONS,
        )
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        weight * feature.cast("double")
        for weight, feature in zip(weights, features, strict=True)
    )
    return df.withColumn(output, 1 / (1 + F.exp(-(margin + model.intercept))))
