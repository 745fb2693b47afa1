"""Standard errors of non-linear indicators using influence functions (Deville, 1999; Osier, 2009).

These account for the same sources of error as replication methods, in a few scans that run entirely in the JVM.
Both estimators return one row per group, with ``estimate`` and ``se``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions.aggregates import weighted_share
from hearthline.functions.columns import columns, literal
from hearthline.operators.design import SurveyDesign
from hearthline.operators.linking import join_group_statistics
from hearthline.operators.poverty import SHARE_OF_MEDIAN
from hearthline.operators.quantiles import weighted_quantiles, weighted_values
from hearthline.operators.ranking import running_totals


def poverty_rate_standard_error(
    design: SurveyDesign, income: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the poverty rate and its standard error, accounting for a line estimated from the same sample.

    A unit below the median lowers the poverty line, and the income densities at the median and at the
    line determine how much that reduces the rate. The kernel density bandwidth is proportional to the
    interquartile range, so the standard error is null when that range is 0.
    """
    income = f"({income})"
    share_of_median = literal(SHARE_OF_MEDIAN)
    density_params = weighted_quantiles(
        design.units, income, design.weight, [0.25, 0.5, 0.75], by
    ).selectExpr(
        *by,
        "quantiles[1] AS median",
        f"{share_of_median} * quantiles[1] AS line",
        # Silverman's (1986) rule of thumb for a Gaussian kernel, using the IQR for robustness to heavy tails.
        "0.79D * (quantiles[2] - quantiles[0]) * pow(n_rows, -0.2D) AS bandwidth",
    )

    def density_expr(point: str) -> str:
        return f"sum(weight * exp(-pow(try_divide(value - {point}, bandwidth), 2) / 2))"

    joined = join_group_statistics(
        weighted_values(design.units, income, design.weight, by), density_params, by
    )
    line_adjustment = {
        "pull": f"{share_of_median} * {density_expr('line')} / {density_expr('median')}"
    }
    return design.means(
        {"influence": f"int({income} < line) - pull * int({income} <= median)"},
        by,
        where=f"{income} IS NOT NULL",
        given=joined.groupBy(*by, "median", "line").agg(*columns(line_adjustment)),
        centres={},
        estimate=weighted_share(f"{income} < line", design.weight),
    ).selectExpr(*by, "estimate", "se_influence AS se")


def gini_standard_error(
    design: SurveyDesign, income: str, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the Gini index and its standard error. ``row_id`` must be a numeric column, unique within each group.

    A unit's influence is its mean absolute difference from all other units, minus the index times its
    contribution to the totals. The difference is computed from running totals and is independent of tie order.
    """
    weighted_df = weighted_values(design.units, income, design.weight, [*by, row_id])
    ranked = running_totals(
        weighted_df,
        {"weight": "weight", "income": "weight * value"},
        "value",
        row_id,
        by,
    )
    scale = "try_divide(weight, total_weight * total_income)"
    influence_terms = ranked.selectExpr(
        *by,
        "value",
        f"{scale} * (value * (2 * cum_weight - total_weight) + total_income - 2 * cum_income) AS distance",
        f"{scale} * (total_income + total_weight * value) AS size",
    )
    # Return exactly 0 when all incomes are equal, regardless of floating-point error.
    has_variation = "int(min(value) < max(value))"
    gini_expr = f"({has_variation} * sum(distance) / 2 + 0D)"
    sum_of_squares = f"sum(distance * distance) - 2 * {gini_expr} * sum(distance * size) + pow({gini_expr}, 2) * sum(size * size)"
    se_expr = (
        f"sqrt({literal(design.correction)} * {has_variation} * abs({sum_of_squares}))"
    )
    return influence_terms.groupBy(*by).agg(
        *columns({"estimate": gini_expr, "se": se_expr})
    )
