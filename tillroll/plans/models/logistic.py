"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE_PENALTY = 1e-3
# Round the coefficients so scores are reproducible regardless of the order in which tasks sum their gradients.
_WEIGHT_DECIMALS = 5


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a boolean ``label_col`` on numeric features and return the predicted probability as a column expression.

    Falls back to the Laplace-smoothed positive rate if the training data does not contain both classes.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    examples = train_df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(examples)
    intercept, *weights = (
        round(float(value), _WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
