"""Linear models trained on scalar feature columns and applied as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clip(value: str, low: float, high: float) -> str:
    """Return SQL that clips a value to a range, so one mistyped price cannot skew a model."""
    return f"least(greatest({value}, {low!r}D), {high!r}D)"


def fit_formula(
    estimator: Estimator, training_df: DataFrame, features: Sequence[str]
) -> str:
    """Fit on ``training_df`` and return the linear predictor as SQL over the SQL ``features``."""
    feature_vector = array_to_vector(F.array(*map(F.expr, features)))
    model = estimator.fit(training_df.withColumn("features", feature_vector))
    terms = (
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(model.coefficients, features)
    )
    return " + ".join([f"{model.intercept!r}D", *terms])
