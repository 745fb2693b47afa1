"""Weighted inequality measures. Only rows with a non-null value and a positive weight are included.

These operators scan their input more than once, so pass a stored or staged table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline.functions.aggregates import share_of_total, weighted_mean
from hearthline.functions.columns import (
    columns,
    literal,
    alias_expressions,
    partition_by,
    explode_rows,
)
from hearthline.functions.income import quantile_group
from hearthline.operators.linking import join_group_statistics, materialize_statistics
from hearthline.operators.quantiles import (
    QuantileRule,
    assign_grid_cells,
    weighted_quantiles,
    weighted_values,
)
from hearthline.operators.ranking import BlockBoundaries, running_totals

DECILE_PROBABILITIES = [i / 10 for i in range(11)]

_RANGE_AGGREGATES = {
    "weight": "sum(weight)",
    "income": "sum(weight * value)",
    "lowest": "min(value)",
    "highest": "max(value)",
}


def gini(
    df: DataFrame,
    value: str,
    weight: str,
    by: Sequence[str] = (),
    boundaries: BlockBoundaries | None = None,
) -> DataFrame:
    """Compute each group's ``n_rows`` and exact ``gini``: half the mean absolute difference, divided by the mean.

    No small-sample correction is applied. Negative values are included, so the index can exceed 1; it is
    null when the mean is 0. Rows are shuffled once, with no pairwise comparisons.
    """
    weighted_df = weighted_values(df, value, weight, by).selectExpr("*", "1L AS n_rows")
    window_spec = (
        f"{partition_by([*by, 'block'])} ORDER BY value ROWS UNBOUNDED PRECEDING"
    )
    ranked = _assign_blocks(weighted_df, by, boundaries).selectExpr(
        "*", f"sum(weight) OVER ({window_spec}) - weight / 2 AS midpoint"
    )
    block_aggs = _RANGE_AGGREGATES | {
        "n_rows": "sum(n_rows)",
        "ranked_income": "sum(weight * value * midpoint)",
    }
    return gini_from_blocks(ranked.groupBy(*by, "block").agg(*columns(block_aggs)), by)


def concentration_indices(
    df: DataFrame,
    value: str,
    weight: str,
    amounts: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and each amount's ``mean_<name>`` and ``concentration_<name>`` per group.

    ``concentration_<name>`` is twice the amount's covariance with the rank of ``value``, where ties share
    a rank. Dividing it by the mean gives the concentration index, which equals the Gini index when the
    amount is the value itself. Amounts must not be null.
    """
    weighted_amounts = {
        name: f"({weight}) * double({amount})" for name, amount in amounts.items()
    }
    weighted_df = weighted_values(
        df, value, weight, [*by, *alias_expressions(weighted_amounts), "1L AS n_rows"]
    )
    window_prefix = f"{partition_by([*by, 'block'])} ORDER BY value RANGE"
    midpoint = f"sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING) - sum(weight) OVER ({window_prefix} CURRENT ROW) / 2"
    ranked = _assign_blocks(weighted_df, by).selectExpr("*", f"{midpoint} AS midpoint")
    block_aggs = {name: f"sum({name})" for name in ("n_rows", "weight", *amounts)}
    block_aggs |= {f"ranked_{name}": f"sum({name} * midpoint)" for name in amounts}
    blocks = (
        ranked.groupBy(*by, "block")
        .agg(*columns(block_aggs))
        .selectExpr("*", f"{preceding_block_weight_expr(by)} AS before")
    )
    group_aggs = {"n_rows": "sum(n_rows)"}
    for name in amounts:
        ranked_total = f"sum(ranked_{name} + before * {name}) / sum(weight)"
        group_aggs[f"mean_{name}"] = f"sum({name}) / sum(weight)"
        group_aggs[f"concentration_{name}"] = (
            f"(2 * {ranked_total} - sum({name})) / sum(weight)"
        )
    return blocks.groupBy(*by).agg(*columns(group_aggs))


def gini_from_blocks(
    blocks: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Combine partial aggregates of consecutive value blocks into each group's ``n_rows`` and ``gini``.

    Each input row holds the ``block`` number, ``n_rows``, ``weight``, ``income``, the ``lowest`` and ``highest``
    values, and ``ranked_income``: the sum of each row's income times its midpoint rank within the block.
    Uses the covariance formula of Lerman and Yitzhaki (1989). ``extra_aggs`` are additional aggregates.
    """
    with_offsets = blocks.selectExpr(
        "*", f"{preceding_block_weight_expr(by)} AS before"
    )
    gini_expr = """
        CASE WHEN sum(income) = 0 THEN NULL
             WHEN min(lowest) = max(highest) THEN 0D
             ELSE 2 * sum(ranked_income + before * income) / sum(weight) / sum(income) - 1 END"""
    return with_offsets.groupBy(*by).agg(
        *columns({"n_rows": "sum(n_rows)", "gini": gini_expr} | extra_aggs)
    )


def ranked_gini_expr(
    value: str, weight: str, cum_weight: str, condition: str = "true"
) -> str:
    """Build a Gini aggregate over rows with cumulative weights. ``condition`` may restrict it to a lower tail."""
    value = f"IF({condition}, {value}, NULL)"
    total_income = f"sum({weight} * {value})"
    total_weight = f"sum(IF({condition}, {weight}, NULL))"
    return f"""
        CASE WHEN {total_income} = 0 THEN NULL
             WHEN min({value}) = max({value}) THEN 0D
             ELSE 2 * sum({weight} * {value} * ({cum_weight} - {weight} / 2)) / {total_weight} / {total_income} - 1 END"""


def preceding_block_weight_expr(by: Sequence[str]) -> str:
    """Build a window expression summing the ``weight`` of a group's preceding blocks. Expects one row per block."""
    window_spec = f"{partition_by(by)} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum(weight) OVER ({window_spec}), 0D)"


def approximate_gini(
    df: DataFrame, value: str, weight: str, by: Sequence[str], max_error: float
) -> DataFrame:
    """Approximate ``gini`` to within ``max_error``, using one scan that shuffles only a histogram.

    Treating the values in a cell as equal adds an error of at most a quarter of the cell's width times
    its squared weight. This is negligible unless positive and negative values nearly cancel. Groups
    whose error bound exceeds ``max_error`` fall back to the exact computation.
    """
    cell_aggs = _RANGE_AGGREGATES | {
        "n_rows": "count(*)",
        "ranked_income": "sum(weight * value) * sum(weight) / 2",
    }
    histogram = (
        assign_grid_cells(df, value, weight, by)
        .groupBy(*by, col("cell").alias("block"))
        .agg(*columns(cell_aggs))
    )
    error_bound = "sum(weight * weight * (highest - lowest)) / 4"
    within_tolerance = (
        f"{error_bound} <= {literal(max_error)} * sum(weight) * abs(sum(income))"
    )
    estimates = materialize_statistics(
        gini_from_blocks(histogram, by, sure=within_tolerance)
    )
    fallback_groups = estimates.filter("NOT sure")
    if fallback_groups.isEmpty():
        return estimates.drop("sure")
    exact = gini(
        join_group_statistics(df, fallback_groups, by, "left_semi"), value, weight, by
    )
    return estimates.filter("sure").drop("sure").unionByName(exact)


def lorenz_points(
    df: DataFrame, value: str, weight: str, tie_break: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each row's point on its group's Lorenz curve, ranking by ``value`` and then the id column ``tie_break``.

    ``pop_share`` is the row's midpoint rank. ``inc_share`` includes the row's own income, and is
    null when the group's total income is 0.
    """
    weighted_df = weighted_values(df, value, weight, [*by, tie_break])
    return lorenz_points_from_ranked(
        rank_values(weighted_df, tie_break, by), tie_break, by
    )


def rank_values(
    weighted_df: DataFrame,
    tie_break: str,
    by: Sequence[str],
    boundaries: BlockBoundaries | None = None,
) -> DataFrame:
    """Add ``running_totals`` of ``weight`` and ``income`` to the output of ``weighted_values``."""
    return running_totals(
        weighted_df,
        {"weight": "weight", "income": "weight * value"},
        "value",
        tie_break,
        by,
        boundaries,
    )


def lorenz_points_from_ranked(
    ranked: DataFrame, tie_break: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``lorenz_points`` from the output of ``rank_values``."""
    return ranked.selectExpr(
        *by,
        tie_break,
        "value",
        "cum_weight",
        "(cum_weight - weight / 2) / total_weight AS pop_share",
        "try_divide(cum_income, total_income) AS inc_share",
    )


def lorenz_ordinates(
    df: DataFrame,
    value: str,
    weight: str,
    shares: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``inc_share`` held by the poorest ``pop_share`` of each group, and the group's ``total_income``.

    The boundary row is split proportionally: cumulative income is what the poorest would hold at the
    boundary income, minus their shortfall from it. This needs only quantiles and avoids a sort.
    """
    boundaries = weighted_quantiles(df, value, weight, shares, by).select(
        *by, "quantiles"
    )
    cum_income_aggs = {
        f"held_{i}": f"sum(weight * ({literal(share)} * quantiles[{i}] + least(value - quantiles[{i}], 0)))"
        for i, share in enumerate(shares)
    }
    joined = join_group_statistics(
        weighted_values(df, value, weight, by), boundaries, by
    )
    totals = joined.groupBy(*by).agg(
        *columns(cum_income_aggs | {"total_income": "sum(weight * value)"})
    )
    points = [
        {"pop_share": literal(share), "inc_share": f"try_divide({name}, total_income)"}
        for share, name in zip(shares, cum_income_aggs)
    ]
    return totals.selectExpr(*by, "total_income", explode_rows(*points))


def decile_limits(
    df: DataFrame, value: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's eleven decile boundaries as the array ``limits``, using the frequency rule."""
    quantiles = weighted_quantiles(
        df, value, weight, DECILE_PROBABILITIES, by, QuantileRule.FREQUENCY
    )
    return quantiles.selectExpr(*by, "quantiles AS limits")


def with_deciles(
    df: DataFrame, value: str, limits: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``decile`` and ``quintile`` using the given ``decile_limits``."""
    decile_expr = quantile_group(
        value, [f"limits[{i}]" for i in range(len(DECILE_PROBABILITIES))]
    )
    deciles = (
        join_group_statistics(df, limits, by)
        .selectExpr("*", f"{decile_expr} AS decile")
        .drop("limits")
    )
    return deciles.selectExpr("*", "int((decile + 1) DIV 2) AS quintile")


def quantile_group_means(
    deciles: DataFrame, value: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``with_deciles`` output into ``n_rows``, ``weight`` and ``mean`` per ``group_kind`` and ``group_no``."""
    weighted_df = weighted_values(
        deciles, value, weight, [*by, "decile", "quintile"]
    ).filter("decile IS NOT NULL")
    totals = weighted_df.groupBy(*by, "decile", "quintile").agg(
        *columns(
            {
                "n_rows": "count(*)",
                "weight": "sum(weight)",
                "income": "sum(weight * value)",
            }
        )
    )
    unpivoted = totals.unpivot(
        [*by, "n_rows", "weight", "income"],
        ["decile", "quintile"],
        "group_kind",
        "group_no",
    )
    return unpivoted.groupBy(*by, "group_kind", "group_no").agg(
        *columns(
            {
                "n_rows": "sum(n_rows)",
                "weight": "sum(weight)",
                "mean": "sum(income) / sum(weight)",
            }
        )
    )


def top_to_bottom_ratios(group_means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``s80_s20`` and ``palma`` from ``quantile_group_means``; null if a required quantile group is empty.

    Both ratios use group means, not income shares: ``s80_s20`` divides the top quintile by the bottom
    quintile, and ``palma`` divides the top decile by the sum of the bottom four.
    """

    def group_mean_expr(group_kind: str, group_no: int) -> str:
        return f"max(IF(group_kind = '{group_kind}' AND group_no = {group_no}, mean, NULL))"

    bottom_four = " + ".join(
        group_mean_expr("decile", decile) for decile in range(1, 5)
    )
    ratios = {
        "s80_s20": f"try_divide({group_mean_expr('quintile', 5)}, {group_mean_expr('quintile', 1)})",
        "palma": f"try_divide({group_mean_expr('decile', 10)}, {bottom_four})",
    }
    return group_means.groupBy(*by).agg(*columns(ratios))


def theil_decomposition(
    df: DataFrame, value: str, weight: str, subgroup: str, by: Sequence[str] = ()
) -> DataFrame:
    """Decompose each group's Theil index of positive values into within- and between-subgroup terms.

    Returns one row per subgroup; ``within_part`` and ``between_part`` sum to the index of the whole group.
    """
    positive_df = weighted_values(df, value, weight, [*by, subgroup]).filter(
        "value > 0"
    )
    totals = positive_df.groupBy(*by, subgroup).agg(
        *columns(_RANGE_AGGREGATES | {"entropy": "sum(weight * value * ln(value))"})
    )
    shares = totals.selectExpr(
        *by,
        subgroup,
        f"{share_of_total('weight', by)} AS pop_share",
        f"{share_of_total('income', by)} AS inc_share",
        "IF(lowest = highest, 0D, greatest(entropy / income - ln(income / weight), 0D)) AS theil",
    )
    return shares.selectExpr(
        "*",
        "inc_share * theil AS within_part",
        "inc_share * ln(inc_share / pop_share) AS between_part",
    )


def social_welfare(
    df: DataFrame, value: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``mean`` of each group's positive values and four inequality-adjusted welfare measures.

    ``sen_welfare`` is ``mean * (1 - gini)``. The others are Atkinson's equally distributed
    equivalents for inequality aversion parameters of 0.5, 1 and 2.
    """
    positive_df = weighted_values(df, value, weight, by).filter("value > 0")
    mean_aggs = {
        "mean": weighted_mean("value", "weight"),
        "ede_half": f"pow({weighted_mean('sqrt(value)', 'weight')}, 2)",
        "ede_one": f"exp({weighted_mean('ln(value)', 'weight')})",
        "ede_two": f"1 / {weighted_mean('1 / value', 'weight')}",
    }
    joined = join_group_statistics(
        positive_df.groupBy(*by).agg(*columns(mean_aggs)),
        gini(positive_df, "value", "weight", by),
        by,
    )
    return joined.selectExpr(
        *by,
        "mean",
        "mean * (1 - gini) AS sen_welfare",
        "ede_half",
        "ede_one",
        "ede_two",
    )


def _assign_blocks(
    df: DataFrame, by: Sequence[str], boundaries: BlockBoundaries | None = None
) -> DataFrame:
    """Add ``block``, pre-aggregating very frequent values. Columns other than ``by`` and ``value`` must be additive."""
    value_boundaries = (
        BlockBoundaries("value", boundaries.value_cuts)
        if boundaries
        else BlockBoundaries.fit(df, "value")
    )
    if value_boundaries.common_values:
        is_common = col("value").isin(value_boundaries.common_values)
        sum_aggs = columns(
            {name: f"sum({name})" for name in df.drop(*by, "value").columns}
        )
        df = df.filter(~is_common).unionByName(
            df.filter(is_common).groupBy(*by, "value").agg(*sum_aggs)
        )
    return value_boundaries.assign(df)
