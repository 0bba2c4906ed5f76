"""Logistic regression helpers shared by the classifiers."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.sources.folders import materialize

Features = Mapping[str, Column]


def fit_logistic(
    df: DataFrame, features: Features, label: Column
) -> LogisticRegressionModel:
    """Fit a lightly regularized logistic regression on a boolean label.

    One all-zero example is added per class, so single-class or empty training data still yields
    finite probabilities.
    """
    examples_df = df.select(F.array(*features.values()), label.cast("double"))
    dummy_examples_df = df.sparkSession.range(0, 2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)), F.col("id").cast("double")
    )
    # The estimator scans its input twice, so materialize it to avoid recomputing the feature joins.
    training_df = materialize(
        examples_df.union(dummy_examples_df).toDF("features", "label"),
        "training-examples",
    )
    estimator = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4)
    return estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )


def probability(model: LogisticRegressionModel, features: Features) -> Column:
    """Return the predicted probability as a column expression.

    Unlike `transform`, this avoids building a feature vector per row.
    """
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
