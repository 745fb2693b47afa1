"""Raking: iterative proportional fitting of weights to margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.columns import alias_expressions
from hearthline.operators.linking import join_group_statistics


def rake_to_pooled_margins(
    df: DataFrame,
    weight: str,
    margins: Sequence[str],
    by: Sequence[str],
    n_iterations: int,
) -> DataFrame:
    """Add ``raked_weight``: ``weight`` adjusted so that each group matches the pooled marginal distributions.

    A margin is a categorical column, with null as its own category. A category's target in a group is
    proportional to its pooled weight, among the categories present in that group. Each iteration scales
    the weights to match each margin in turn. Group totals are preserved.

    Rows with the same categories get the same adjustment factor, so the iterations run on a
    contingency table whose size depends on the code lists rather than the number of rows.
    """
    cell_keys = [*by, *margins]
    pooled_exprs = {
        f"pooled_{margin}": f"sum(total) OVER (PARTITION BY {margin})"
        for margin in margins
    }
    cells_df = (
        df.groupBy(*cell_keys)
        .agg(F.sum(weight).alias("total"))
        .selectExpr("*", *alias_expressions(pooled_exprs))
    )

    def fit_raking_factors(table: pa.Table) -> pa.Table:
        initial_totals = table["total"].to_numpy()
        margin_targets = [
            _compute_margin_targets(
                table[margin], table[name].to_numpy(), initial_totals.sum()
            )
            for margin, name in zip(margins, pooled_exprs)
        ]
        totals = initial_totals
        for categories, targets in margin_targets * n_iterations:
            totals = totals * (targets / np.bincount(categories, totals))[categories]
        return table.select(cell_keys).append_column(
            "factor", pa.array(totals / initial_totals)
        )

    factors_df = cells_df.groupBy(*by).applyInArrow(
        fit_raking_factors,
        cells_df.selectExpr(*cell_keys, "double(total) AS factor").schema,
    )
    return join_group_statistics(df, factors_df, cell_keys).selectExpr(
        *df.columns, f"{weight} * factor AS raked_weight"
    )


def _compute_margin_targets(
    margin: pa.ChunkedArray, pooled_weights: np.ndarray, group_total: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the category index of each cell and the target weight of each category."""
    categories = pc.index_in(margin, pc.unique(margin)).to_numpy()
    targets = np.zeros(categories.max() + 1)
    targets[categories] = pooled_weights
    return categories, targets * group_total / targets.sum()
