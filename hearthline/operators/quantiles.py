"""Exact weighted quantiles by selection: the rows are scanned, but neither sorted nor shuffled.

The first scan sums the weight in each cell of a logarithmic grid, which brackets every quantile in
one cell. A bracket with too many rows is split into slices and refined by another scan; each such
scan adds twelve bits of precision, so four resolve any double. A final scan ranks the few remaining
values. Ties are aggregated before every shuffle, so large groups and frequent values cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame

from hearthline.functions.columns import (
    columns,
    double_array_literal,
    literal,
    alias_expressions,
    partition_by,
)
from hearthline.operators.linking import join_group_statistics, materialize_statistics

# Relative tolerance for comparing a cumulative weight with its target. Without it, floating-point
# summation order would determine whether ten weights of 0.1 add up to 1.
TARGET_TOLERANCE_FACTOR = 1 - 1e-12

MAX_BRACKET_ROWS = 200_000

_CELLS_PER_LOG_UNIT = 256
_NUM_SLICES = 4096
# The logarithm of a finite double lies within 750 of zero, so the cell index is monotonic in the value, even across 0.
_CELL_EXPR = f"IF(value = 0, 0, int(signum(value) * floor((least(ln(abs(value)), 750) + 750) * {_CELLS_PER_LOG_UNIT})))"
_RANGE_AGGREGATES = {
    "n_inside": "count(*)",
    "inside": "sum(weight)",
    "lowest": "min(value)",
    "highest": "max(value)",
}
_IS_UNRESOLVED = "lowest < highest"


class QuantileRule(Enum):
    """Quantile estimation method. ``S(t)`` is the smallest value whose cumulative weight reaches ``t``.

    STEP returns ``S(p * W)``, which is always an observed value and is invariant to weight scaling.
    FREQUENCY treats weights as counts and interpolates at position ``1 + (W - 1) * p``; with unit
    weights it is the ordinary sample quantile.
    """

    STEP = "step"
    FREQUENCY = "frequency"


def weighted_quantiles(
    df: DataFrame,
    value: str,
    weight: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    rule: QuantileRule = QuantileRule.STEP,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return one row per group with ``n_rows``, ``total_weight`` and a ``quantiles`` array in the requested order.

    Rows without a value or a positive weight are ignored. A ``rank_error`` above 0 accepts any value
    within that fraction of the total weight from the exact quantile, which usually avoids the second scan.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Probabilities must lie between 0 and 1")
    probs_expr = double_array_literal(probabilities)
    if rule is QuantileRule.STEP:
        target_expr = "IF(point = 1, double('inf'), point * total_weight)"
        values_df = values_at_cumulative_weights(
            df, value, weight, probs_expr, target_expr, by, rank_error=rank_error
        )
        return values_df.withColumnRenamed("found", "quantiles")

    # Look up each probability twice: at the integer position below it, then at the one above.
    num_probs = len(probabilities)
    position = "(1 + (total_weight - 1) * point)"
    lower_position = f"floor({position} + 1e-9)"
    target_expr = f"{lower_position} + int(slot >= {num_probs})"
    values_df = values_at_cumulative_weights(
        df,
        value,
        weight,
        f"concat({probs_expr}, {probs_expr})",
        target_expr,
        by,
        rank_error=rank_error,
    )
    # Round to nine decimal places to remove the error that summation order introduces into the total weight.
    fraction = f"greatest(round({position} - {lower_position}, 9), 0D)"
    # This form returns exactly the lower value when both are equal, so tied rows compare equal to their quantile.
    quantiles_expr = f"transform({probs_expr}, (point, i) -> found[i] + {fraction} * (found[i + {num_probs}] - found[i]))"
    return values_df.selectExpr("* EXCEPT (found)", f"{quantiles_expr} AS quantiles")


def weighted_median(
    df: DataFrame,
    value: str,
    weight: str = "1",
    by: Sequence[str] = (),
    rule: QuantileRule = QuantileRule.FREQUENCY,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return each group's ``median``, unweighted when no weight is given."""
    quantiles_df = weighted_quantiles(df, value, weight, [0.5], by, rule, rank_error)
    return quantiles_df.selectExpr(*by, "quantiles[0] AS median")


def values_at_cumulative_weights(
    df: DataFrame,
    value: str,
    weight: str,
    points_expr: str,
    target_expr: str,
    by: Sequence[str] = (),
    parameters: DataFrame | None = None,
    rank_error: float = 0.0,
) -> DataFrame:
    """For each group and point, find the smallest value whose cumulative weight reaches the target, else the maximum.

    ``points_expr`` is an array expression, and ``target_expr`` a non-null expression of each ``point``, its
    index ``slot`` and the group's ``total_weight``. Both may reference the columns of ``parameters``,
    which has one row per group. The result has ``n_rows``, ``total_weight`` and the array ``found``.
    """
    binned_df = assign_grid_cells(df, value, weight, by)
    total_exprs = {
        "n_rows": f"sum(n_inside) OVER ({partition_by(by)})",
        "total_weight": f"sum(inside) OVER ({partition_by(by)})",
    }
    cells_df = binned_df.groupBy(*by, "cell").agg(*columns(_RANGE_AGGREGATES))
    cells_df = cells_df.selectExpr(
        "*", *alias_expressions(total_exprs | _cumulative_weight_bounds(by, start="0D"))
    )
    if parameters is not None:
        cells_df = join_group_statistics(cells_df, parameters, by)
    cells_df = cells_df.selectExpr("*", f"posexplode({points_expr}) AS (slot, point)")
    cells_df = cells_df.selectExpr(
        "*", f"({target_expr}) * {literal(TARGET_TOLERANCE_FACTOR)} AS target"
    )

    brackets_df = materialize_statistics(
        _select_target_ranges(cells_df, by, rank_error)
    )
    while not brackets_df.filter(
        f"{_IS_UNRESOLVED} AND n_inside > {MAX_BRACKET_ROWS}"
    ).isEmpty():
        brackets_df = materialize_statistics(
            _refine_brackets(brackets_df, binned_df, by, rank_error)
        )
    if not brackets_df.filter(_IS_UNRESOLVED).isEmpty():
        brackets_df = _refine_brackets(brackets_df, binned_df, by, rank_error)
    ordered_values_expr = "sort_array(collect_list(struct(slot, lowest))).lowest"
    return brackets_df.groupBy(*by, "n_rows", "total_weight").agg(
        *columns({"found": ordered_values_expr})
    )


def weighted_values(
    df: DataFrame, value: str, weight: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, ``value`` and ``weight`` from the rows that are valid for a weighted statistic."""
    # Adding zero normalizes negative zero, which would otherwise sort below positive zero.
    projected_df = df.selectExpr(
        *keep_cols, f"double({value}) + 0D AS value", f"double({weight}) AS weight"
    )
    return projected_df.filter(
        "value IS NOT NULL AND weight > 0 AND NOT isnan(value * weight)"
    )


def assign_grid_cells(
    df: DataFrame, value: str, weight: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``weighted_values`` with each row's grid ``cell``. Values in one cell differ by less than 0.4%."""
    return weighted_values(df, value, weight, keep_cols).selectExpr(
        "*", f"{_CELL_EXPR} AS cell"
    )


def _refine_brackets(
    brackets_df: DataFrame, binned_df: DataFrame, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Split each unresolved bracket into distinct values (slices if too large) and keep the one containing the target."""
    subrange_expr = f"IF(n_inside > {MAX_BRACKET_ROWS}, floor((value - lowest) / (highest - lowest) * {_NUM_SLICES}), value)"
    subranges_df = (
        join_group_statistics(binned_df, brackets_df, [*by, "cell"], "inner")
        .filter("value BETWEEN lowest AND highest")
        .selectExpr("*", "before AS start", f"{subrange_expr} AS piece")
        .groupBy(
            *by, "n_rows", "total_weight", "slot", "target", "cell", "start", "piece"
        )
        .agg(*columns(_RANGE_AGGREGATES))
    )
    cumulative_df = subranges_df.selectExpr(
        "*", *alias_expressions(_cumulative_weight_bounds([*by, "slot"], "start"))
    )
    return brackets_df.filter(f"NOT {_IS_UNRESOLVED}").unionByName(
        _select_target_ranges(cumulative_df, by, rank_error)
    )


def _cumulative_weight_bounds(
    partition_cols: Sequence[str], start: str
) -> dict[str, str]:
    """Build window expressions for each range's cumulative weight bounds; the first and last ranges are open-ended."""
    window_spec = f"{partition_by(partition_cols)} ORDER BY lowest"
    preceding_weight = f"sum(inside) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return {
        "before": f"{start} + coalesce({preceding_weight}, 0D)",
        "through": f"{start} + sum(inside) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        "is_first": f"{preceding_weight} IS NULL",
        "is_last": f"lead(lowest) OVER ({window_spec}) IS NULL",
    }


def _select_target_ranges(
    ranges_df: DataFrame, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Select the range containing each target, collapsing it to an endpoint if one is within ``rank_error``.

    A single-value range is resolved. Its cell is set to null so that later joins match no rows to it.
    """
    matched_df = ranges_df.filter(
        "(is_first OR before < target) AND (is_last OR target <= through)"
    )
    if rank_error:
        tolerance = f"{literal(float(rank_error))} * total_weight"
        low_in_tolerance = f"target - before <= {tolerance}"
        high_in_tolerance = f"through - target <= {tolerance}"
        matched_df = matched_df.selectExpr(
            "* EXCEPT (lowest, highest)",
            f"IF({high_in_tolerance} AND NOT {low_in_tolerance}, highest, lowest) AS lowest",
            f"IF({low_in_tolerance}, lowest, highest) AS highest",
        )
    output_cols = [
        "n_rows",
        "total_weight",
        "slot",
        "target",
        "before",
        "n_inside",
        "lowest",
        "highest",
    ]
    return matched_df.selectExpr(
        *by, *output_cols, f"IF({_IS_UNRESOLVED}, cell, NULL) AS cell"
    )
