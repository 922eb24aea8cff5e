"""Fitted linear models as column expressions, which score rows inside generated code."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

LinearModel = LinearRegressionModel | LogisticRegressionModel


def linear_score(model: LinearModel, features: Column) -> Column:
    """The model's intercept plus its weighted sum of an array of features."""
    terms = (
        weight * features[i]
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept))
