"""Shared helpers for training linear models.

A fitted model is an `SQLTransformer` whose statement contains the feature expressions and their
coefficients. It is saved and loaded like any Spark ML model, is human-readable, and scores rows
with a plain projection, so it also works on streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Minimal regularisation to keep the fit well-defined with constant features or perfect separation.
_REG_PARAM = 1e-4
_MAX_ITERATIONS = 30


def fit_classifier(
    examples: DataFrame,
    features: Mapping[str, str],
    label_col: str,
    prediction_col: str,
) -> SQLTransformer:
    """Fit a logistic regression on named SQL expressions to predict the probability of a boolean label."""
    estimator = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
    )
    log_odds = _fit_linear_sql(estimator, examples, features, label_col)
    return _build_sql_model([f"1 / (1 + exp(-({log_odds}))) AS {prediction_col}"])


def fit_regressions(
    examples: DataFrame, features: Mapping[str, str], prediction_cols: Mapping[str, str]
) -> SQLTransformer:
    """Fit linear regressions on named SQL expressions. `prediction_cols` maps labels to output columns."""
    estimator = LinearRegression(regParam=_REG_PARAM)
    return _build_sql_model(
        [
            f"{_fit_linear_sql(estimator, examples, features, label_col)} AS {prediction_col}"
            for label_col, prediction_col in prediction_cols.items()
        ]
    )


def _fit_linear_sql(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Mapping[str, str],
    label_col: str,
) -> str:
    """Fit the estimator and return its linear predictor as a SQL expression."""
    feature_exprs = [f"double({feature})" for feature in features.values()]
    training_data = examples.selectExpr(
        f"array({', '.join(feature_exprs)}) AS features",
        f"double({label_col}) AS label",
    )
    # Add a prior of two all-zero examples, labelled 0 and 1, so that fitting succeeds on empty input.
    prior = examples.sparkSession.range(2, numPartitions=1)
    training_data = training_data.union(
        prior.selectExpr(f"array_repeat(0D, {len(feature_exprs)})", "id")
    )
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector(col("features")))
    )
    # Round the coefficients, as further digits only reflect the order in which Spark sums partitions.
    weighted_terms = (
        f"{weight:.6e} * {expr}"
        for weight, expr in zip(model.coefficients, feature_exprs)
    )
    return " + ".join([f"{model.intercept:.6e}", *weighted_terms])


def _build_sql_model(prediction_exprs: list[str]) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(prediction_exprs)} FROM __THIS__"
    )
