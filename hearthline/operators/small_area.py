"""Small area estimation of rates for domains whose samples are too small for reliable direct estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.functions.aggregates import weighted_mean
from hearthline.functions.columns import literal
from hearthline.functions.student import NORMAL_95


def shrink_rates(
    domains_df: DataFrame, period: str, place: str, kind: str
) -> DataFrame:
    """Estimate empirical Bayes rates for domains classified by three factors (Rao and Molina, 2015, section 9.5).

    ``domains_df`` has one row per domain with its ``direct`` rate and its effective sample size
    ``effective_n``. The result adds:

    ``synthetic``
        The rate predicted from ``period``, ``kind`` and ``place`` by a multiplicative odds model. The effects of
        ``kind`` and ``place`` are pooled over all periods.
    ``direct_weight``
        The weight given to the direct rate. It increases with the sample size, and with the residual
        variance in excess of sampling variance among domains of the same ``kind``.
    ``estimate``, ``rmse``, ``ci_low``, ``ci_high``
        The composite of both rates, its root mean squared error and a 95% confidence interval.
    """
    predicted_df = domains_df.selectExpr(
        "*", f"{_pooled_rate_expr('direct', period)} AS synthetic"
    )
    for factor in (kind, place):
        odds_ratio = f"{_odds_expr(_pooled_rate_expr('direct', factor))} / {_odds_expr(_pooled_rate_expr('synthetic', factor))}"
        predicted_df = predicted_df.selectExpr(
            "* EXCEPT (synthetic)", f"{_odds_expr('synthetic')} * {odds_ratio} AS odds"
        )
        predicted_df = predicted_df.selectExpr(
            "* EXCEPT (odds)", "odds / (1 + odds) AS synthetic"
        )

    # Estimate the between-domain share of household variance by the method of moments. Floor it at
    # its own standard error, so that sampling noise cannot drive the between-domain variance to zero.
    kind_window = f"OVER (PARTITION BY {kind})"
    squared_pearson_residual = (
        "effective_n * pow(direct - synthetic, 2) / (synthetic * (1 - synthetic))"
    )
    excess_dispersion = f"greatest(sum({squared_pearson_residual} - 1) {kind_window}, sqrt(2 * count(*) {kind_window}))"
    prediction_error = " + ".join(
        f"1 / sum(effective_n) OVER (PARTITION BY {name})"
        for name in (period, place, kind)
    )
    shrinkage_df = predicted_df.selectExpr(
        "*",
        f"least({excess_dispersion} / greatest(sum(effective_n - 1) {kind_window}, 1D), 0.5D) AS between",
        f"{prediction_error} AS prediction_error",
    ).selectExpr(
        "*",
        "effective_n * between / (1 + (effective_n - 1) * between) AS direct_weight",
    )

    relative_mse = (
        "(1 - direct_weight) * between + pow(1 - direct_weight, 2) * prediction_error"
    )
    composite_df = shrinkage_df.selectExpr(
        *domains_df.columns,
        "synthetic",
        "direct_weight",
        "direct_weight * direct + (1 - direct_weight) * synthetic AS estimate",
        f"sqrt(synthetic * (1 - synthetic) * ({relative_mse})) AS rmse",
    )
    margin_of_error = f"{literal(NORMAL_95)} * rmse"
    return composite_df.selectExpr(
        "*",
        f"greatest(estimate - {margin_of_error}, 0D) AS ci_low",
        f"least(estimate + {margin_of_error}, 1D) AS ci_high",
    )


def direct_rate_aggregates(outcome: str, weight: str) -> dict[str, str]:
    """Build the aggregates ``shrink_rates`` needs from a 0/1 outcome: the rate and Kish's effective sample size."""
    return {
        "effective_n": f"pow(sum({weight}), 2) / sum(pow({weight}, 2))",
        "direct": weighted_mean(outcome, weight),
    }


def _pooled_rate_expr(rate: str, factor: str) -> str:
    """Build an expression for the pooled rate per factor level. A continuity correction of 0.5 avoids 0 and 1."""
    window = f"OVER (PARTITION BY {factor})"
    return f"((sum(effective_n * {rate}) {window} + 0.5D) / (sum(effective_n) {window} + 1))"


def _odds_expr(rate: str) -> str:
    return f"({rate} / (1 - {rate}))"
