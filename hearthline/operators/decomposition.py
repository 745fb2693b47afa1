"""Decompose a difference in rates into composition effects and within-group effects.

Rows are aggregated by group first, so the cost of later steps depends only on the cardinality of the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from hearthline.functions.aggregates import share_of_total, weighted_mean
from hearthline.functions.columns import columns
from hearthline.functions.recodes import translate
from hearthline.operators.linking import outer_join_deduplicated, materialize_statistics
from hearthline.sources.tables import collect_metadata_rows


def decompose_shift_share(
    df: DataFrame, outcome: str, weight: str, period: str, group: str
) -> DataFrame:
    """Compute each group's contribution to the change in a weighted rate since ``prev_period``.

    Follows Ravallion and Huppi (1991). ``within_effect`` comes from the change in the group's ``rate``.
    ``shift_effect`` comes from the change in its ``share`` of the weight, and is positive when a group
    with a high rate grows. Both are evaluated at the mean of the two periods, so they sum to the total
    change across groups. A group present in only one period is assumed to have an unchanged rate.
    """
    agg_exprs = {"size": f"sum({weight})", "rate": weighted_mean(outcome, weight)}
    group_stats = df.groupBy(period, group).agg(*columns(agg_exprs))
    group_stats = materialize_statistics(
        group_stats.selectExpr(
            period, group, f"{share_of_total('size', [period])} AS share", "rate"
        )
    )
    periods = sorted(
        row[period]
        for row in collect_metadata_rows(
            group_stats.select(period).distinct(), "periods"
        )
    )
    next_periods = dict(pairwise(periods))
    prev_periods = dict(pairwise(reversed(periods)))
    prev_stats = group_stats.toDF("prev_period", group, "prev_share", "prev_rate")
    join_inputs = [
        group_stats.selectExpr(
            "*", f"{translate(period, prev_periods)} AS prev_period"
        ),
        prev_stats.selectExpr(
            "*", f"{translate('prev_period', next_periods)} AS {period}"
        ),
    ]
    joined = outer_join_deduplicated(
        join_inputs, [period, group, "prev_period"]
    ).dropna(subset=[period, "prev_period"])
    mean_share = "(share + prev_share) / 2"
    mean_rate = "coalesce((rate + prev_rate) / 2, rate, prev_rate)"
    overall_rate = f"sum({mean_share} * {mean_rate}) OVER (PARTITION BY {period})"
    return joined.fillna(0, ["share", "prev_share"]).selectExpr(
        "*",
        f"coalesce({mean_share} * (rate - prev_rate), 0D) AS within_effect",
        f"({mean_rate} - {overall_rate}) * (share - prev_share) AS shift_effect",
    )


def decompose_matched_gap(
    df: DataFrame,
    outcome: str,
    weight: str,
    focus_condition: str,
    covariates: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Decompose the ``gap`` between rows meeting ``focus_condition`` and the rest by exact matching (Ñopo, 2008).

    ``unexplained`` is the gap between rows with the same covariates, and ``explained`` comes from the
    two sides' different covariate distributions. ``unmatched`` comes from covariate combinations found
    on only one side. The three sum to the gap, and are null if there is no common support.
    ``matched_share`` is the fraction of the focus side's weight that has a match.
    """
    side_conditions = {"focus": focus_condition, "others": f"NOT ({focus_condition})"}
    agg_exprs = {}
    for side, condition in side_conditions.items():
        side_weight = f"IF({condition}, {weight}, NULL)"
        agg_exprs |= {
            side: f"sum({side_weight})",
            f"{side}_rate": weighted_mean(outcome, side_weight),
        }
    cells = (
        df.filter(f"({focus_condition}) IS NOT NULL")
        .groupBy(*by, *covariates)
        .agg(*columns(agg_exprs))
    )

    matched_weights = {
        side: f"IF(focus > 0 AND others > 0, {side}, 0D)" for side in side_conditions
    }
    rates = {
        f"rate_{side}": weighted_mean(f"{side}_rate", side) for side in side_conditions
    }
    focus_matched, others_matched = (
        weighted_mean(f"{side}_rate", matched_weights[side]) for side in side_conditions
    )
    counterfactual_rate = weighted_mean("others_rate", matched_weights["focus"])
    components = {
        "matched_share": f"sum({matched_weights['focus']}) / sum(focus)",
        "gap": " - ".join(rates.values()),
        "explained": f"{counterfactual_rate} - {others_matched}",
        "unexplained": f"{focus_matched} - {counterfactual_rate}",
    }
    return (
        cells.groupBy(*by)
        .agg(*columns(rates | components))
        .selectExpr("*", "gap - explained - unexplained AS unmatched")
    )
