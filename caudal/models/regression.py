"""Fit a logistic regression and convert it to column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit


def fit_linear_scores(
    estimator: LogisticRegression, train_df: DataFrame, features: Sequence[Column]
) -> list[Column]:
    """Fit to the ``label`` column and return the linear scores: one if binomial, otherwise one per class.

    The scores run in generated code on any DataFrame with the feature columns. The fitted model is not sent to
    the executors: a binary model keeps a reference to the Spark session, which can't always be serialized.
    """
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    class_params = zip(
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
        strict=True,
    )
    return [
        sum(
            (
                feature * weight
                for feature, weight in zip(features, weights, strict=True)
            ),
            lit(intercept),
        )
        for weights, intercept in class_params
    ]
