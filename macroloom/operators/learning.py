"""Train one model on all economies with Spark ML, and apply it as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from macroloom.functions.numbers import clamp

# Log odds are clamped to this magnitude, so that a probability is never exactly 0 or 1.
MAX_LOG_ODDS = 30.0


def linear_prediction(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column | None:
    """Fit a linear regression and return its prediction, or ``None`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    model = LinearRegression(labelCol=label_col).fit(
        _assemble_features(train_df, feature_cols)
    )
    return _linear_term(model, feature_cols)


def logistic_probability(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column | None:
    """Fit a logistic regression and return its probability, or ``None`` if a class is missing."""
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return None
    model = LogisticRegression(labelCol=label_col).fit(
        _assemble_features(train_df, feature_cols)
    )
    return 1 / (
        1 + exp(-clamp(_linear_term(model, feature_cols), -MAX_LOG_ODDS, MAX_LOG_ODDS))
    )


def with_prediction(
    df: DataFrame, output_col: str, prediction: Column | None
) -> DataFrame:
    """Add a prediction column. Without a model, return no rows rather than placeholder values."""
    if prediction is None:
        return df.withColumn(output_col, lit(None).cast("double")).limit(0)
    return df.withColumn(output_col, prediction)


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _linear_term(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * col(name) for name, weight in zip(feature_cols, weights, strict=True)
    )
    return sum(terms, lit(model.intercept))
