"""Relative poverty lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions.columns import literal, alias_expressions
from hearthline.functions.income import poverty_terms
from hearthline.operators.linking import join_group_statistics
from hearthline.operators.quantiles import QuantileRule, weighted_median

# The at-risk-of-poverty line, as a share of the median income.
SHARE_OF_MEDIAN = 0.6


def poverty_lines(
    df: DataFrame,
    income: str,
    weight: str,
    by: Sequence[str] = (),
    rule: QuantileRule = QuantileRule.STEP,
    share_of_median: float = SHARE_OF_MEDIAN,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute each group's weighted median income ``inc_med`` and poverty line ``pov_line``."""
    return lines_from_medians(
        weighted_median(df, income, weight, by, rule, rank_error), share_of_median
    )


def lines_from_medians(
    medians: DataFrame, share_of_median: float = SHARE_OF_MEDIAN
) -> DataFrame:
    """Derive ``poverty_lines`` from each group's precomputed ``median``."""
    line_expr = f"{literal(share_of_median)} * median"
    return medians.selectExpr(
        "* EXCEPT (median)", "median AS inc_med", f"{line_expr} AS pov_line"
    )


def with_poverty_terms(
    df: DataFrame, income: str, lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each group's ``poverty_lines`` onto its rows and add row-level ``pov``, ``pov_gap`` and ``pov_gap_sq``."""
    return join_group_statistics(df, lines, by).selectExpr(
        "*", *alias_expressions(poverty_terms(income, "pov_line"))
    )
