"""Survey-weighted least squares.

Spark computes the cross-product matrix in one scan. Only that small system is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hearthline.functions.columns import literal, alias_expressions

# A scaled cross-product matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_THRESHOLD = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. ``coefficients`` is None if there is no unique solution, as with collinear predictors."""

    n_rows: int
    cross_products: np.ndarray
    coefficients: np.ndarray | None


def fit_least_squares(
    df: DataFrame, response: str, predictors: Sequence[str], weight: str
) -> LinearFit:
    """Fit a weighted least-squares model. Values must be non-null; pass the predictor ``1`` for an intercept."""
    n_rows, products = _cross_products(df, [*predictors, response], weight)
    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    scale = np.sqrt(np.diag(gram))
    if not scale.all():
        return LinearFit(n_rows, gram, None)
    scaled_gram = gram / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled_gram)[0] < _SINGULARITY_THRESHOLD:
        return LinearFit(n_rows, gram, None)
    return LinearFit(
        n_rows, gram, np.linalg.solve(scaled_gram, moments / scale) / scale
    )


def sandwich_standard_errors(
    df: DataFrame, response: str, predictors: Sequence[str], weight: str, fit: LinearFit
) -> np.ndarray | None:
    """Compute design-based standard errors in one extra scan, treating each row as its own sampling unit."""
    if fit.coefficients is None or fit.n_rows < 2:
        return None
    residual = f"{response} - {linear_score(predictors, fit.coefficients)}"
    _, meat = _cross_products(df, predictors, f"pow(({weight}) * ({residual}), 2)")
    bread = np.linalg.inv(fit.cross_products)
    return np.sqrt(
        np.maximum(np.diag(bread @ meat @ bread), 0) * fit.n_rows / (fit.n_rows - 1)
    )


def linear_score(predictors: Sequence[str], coefficients: Sequence[float]) -> str:
    """Build a SQL expression for the dot product of the predictors and their coefficients."""
    return (
        "("
        + " + ".join(
            f"{literal(float(b))} * ({x})" for x, b in zip(predictors, coefficients)
        )
        + ")"
    )


def _cross_products(
    df: DataFrame, terms: Sequence[str], weight: str
) -> tuple[int, np.ndarray]:
    term_exprs = {f"x{index}": f"double({term})" for index, term in enumerate(terms)}
    upper_indices = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"coalesce(sum(w * x{i} * x{j}), 0D)" for i, j in zip(*upper_indices)
    )
    terms_df = df.selectExpr(
        *alias_expressions(term_exprs | {"w": f"double({weight})"})
    )
    n_rows, totals = terms_df.selectExpr(
        "count(*)", f"array({sums_sql}) AS totals"
    ).first()
    products = np.zeros((len(terms), len(terms)))
    products[upper_indices] = products.T[upper_indices] = totals
    return n_rows, products
