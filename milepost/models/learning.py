"""Fit linear models with MLlib and hand them back as plain column expressions.

Linear models need a few passes of partial sums however large the data is, and their result does
not depend on how it is partitioned. As expressions they score rows inside generated code.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.rules import HOUR_S

# Models learn from the reports before this second of a run, and predict the rest.
TRAINING_END_S = 2 * HOUR_S

# Just enough to keep a fit well defined when features are collinear or classes separable.
_RIDGE_PENALTY = 1e-4


def fit_linear_regression(
    training: DataFrame, features: Sequence[Column], label: str, default: Column
) -> Column:
    """A least-squares prediction of ``label``; ``default`` if there is nothing to learn from."""
    examples = _prepare_training_data(training, features, label)
    if not _has_multiple_labels(examples):
        return default
    return _fit_linear_score(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), examples, features
    )


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], label: str, default: Column
) -> Column:
    """The chance that the boolean ``label`` is true; ``default`` unless both outcomes occur."""
    examples = _prepare_training_data(training, features, label)
    if not _has_multiple_labels(examples):
        return default
    log_odds = _fit_linear_score(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), examples, features
    )
    return 1 / (1 + F.exp(-log_odds))


def to_feature_vector(features: Sequence[Column]) -> Column:
    """The features as the vector column that MLlib reads."""
    return array_to_vector(F.array(*[term.cast("double") for term in features])).alias(
        "features"
    )


def _prepare_training_data(
    training: DataFrame, features: Sequence[Column], label: str
) -> DataFrame:
    return training.select(
        to_feature_vector(features), F.col(label).cast("double").alias("label")
    )


def _has_multiple_labels(examples: DataFrame) -> bool:
    return bool(examples.agg(F.min("label") < F.max("label")).first()[0])


def _fit_linear_score(
    estimator: Estimator, examples: DataFrame, features: Sequence[Column]
) -> Column:
    model = estimator.fit(examples)
    terms = [float(weight) * term for weight, term in zip(model.coefficients, features)]
    return sum(terms, F.lit(model.intercept))
