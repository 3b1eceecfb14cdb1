"""Fit linear models with MLlib and apply them as native column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit on the SQL expressions ``features`` and ``label``, and return the linear predictor."""
    feature_vector = array_to_vector(expr(f"array({', '.join(features)})"))
    model = estimator.fit(
        train_df.withColumns({"features": feature_vector, "label": expr(label)})
    )
    terms = [
        f"({feature}) * {weight}D"
        for feature, weight in zip(features, model.coefficients)
    ]
    return expr(" + ".join([f"{model.intercept}D", *terms]))
