"""Fit predictive models with MLlib and evaluate them on held-out rows.

Fitted models are returned as SQL expressions, so scoring is a plain projection. Labels and
features are numeric expressions that must not be null in the training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.functions.columns import literal
from hearthline.operators.inequality import concentration_indices
from hearthline.operators.regression import linear_score

# A small L2 penalty keeps the solution unique when features are collinear.
_RIDGE_PENALTY = 1e-3


def fit_logistic_regression(
    train_df: DataFrame, label: str, features: Sequence[str]
) -> str:
    """The chance that a 0/1 label is 1, by logistic regression; one half if there is nothing to learn from."""
    positive_rate = train_df.selectExpr(f"avg({label})").first()[0]
    if positive_rate in (None, 0, 1):
        return literal(0.5 if positive_rate is None else positive_rate)
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(
        _prepare_training_data(train_df, label, features)
    )
    return f"1 / (1 + exp(-{linear_score([*features, '1'], [*model.coefficients, model.intercept])}))"


def fit_linear_regression(
    train_df: DataFrame, label: str, features: Sequence[str], tail_share: float = 0.0
) -> str:
    """The expected value of the column ``label``, by linear regression; 0 if there is nothing to learn from.

    A few huge amounts can steer the fit, so the outer ``tail_share`` on each side is pulled in first.
    """
    if not 0 <= tail_share < 0.5:
        raise ValueError("The share of each tail must be from 0 to under one half")
    if train_df.isEmpty():
        return "0D"
    if tail_share:
        low, high = train_df.approxQuantile(
            label, [tail_share, 1 - tail_share], tail_share / 10
        )
        label = f"least(greatest({label}, {literal(low)}), {literal(high)})"
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
        _prepare_training_data(train_df, label, features)
    )
    return linear_score([*features, "1"], [*model.coefficients, model.intercept])


def evaluate_classifier(
    predictions: DataFrame, probability: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``n_rows``, ``mean_label``, ``mean_probability``, ``brier`` score and exact ``auc``.

    ROC AUC is derived from the label's concentration index when ranked by prediction, which avoids
    pairwise comparisons. Ties count as 0.5. AUC is null unless both classes are present.
    """
    amounts = {
        "label": label,
        "probability": probability,
        "error": f"pow(({probability}) - ({label}), 2)",
    }
    return concentration_indices(predictions, probability, "1", amounts, by).selectExpr(
        *by,
        "n_rows",
        "mean_label",
        "mean_probability",
        "mean_error AS brier",
        "0.5D + try_divide(concentration_label, 2 * mean_label * (1 - mean_label)) AS auc",
    )


def _prepare_training_data(
    train_df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    feature_array = expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    return train_df.select(
        expr(f"double({label}) AS label"),
        array_to_vector(feature_array).alias("features"),
    )
