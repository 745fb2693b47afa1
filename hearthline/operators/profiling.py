"""Compute exact descriptive statistics for many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions.aggregates import weighted_mean
from hearthline.functions.columns import columns, identifier, literal
from hearthline.operators.linking import join_group_statistics
from hearthline.sources.scratch import stage

_DECIMALS = 6


def profile_columns(
    df: DataFrame, column_names: Sequence[str], weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_filled``, ``n_null``, ``n_distinct`` and numeric summary statistics per group and ``variable``.

    Numbers are rounded to six decimals for the distinct count. The mean and standard deviation use only rows
    with a positive weight. The input is scanned once, and equal values are aggregated before the shuffle.
    """
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    numeric_exprs = ", ".join(
        f"double({'NULL' if name in string_cols else identifier(name)})"
        for name in column_names
    )
    string_exprs = ", ".join(
        f"IF(place = {i}, {identifier(name)}, NULL)"
        for i, name in enumerate(column_names)
        if name in string_cols
    )
    unpivoted = df.selectExpr(
        "*", f"posexplode(array({numeric_exprs})) AS (place, number)"
    ).selectExpr(
        *by,
        "place",
        "number",
        f"string(coalesce({string_exprs or 'NULL'})) AS text",
        f"IF({weight} > 0, {weight}, NULL) AS weight",
    )
    group_cols = [*by, "place"]
    value_counts = stage(
        unpivoted.groupBy(*group_cols, "number", "text").agg(
            *columns({"n": "count(*)", "weight": "sum(weight)"})
        )
    )

    min_expr, max_expr = (
        f"{agg_func}(IF(weight > 0, number, NULL))" for agg_func in ("min", "max")
    )
    mean_expr = (
        f"IF({min_expr} = {max_expr}, {min_expr}, {weighted_mean('number', 'weight')})"
    )
    is_null = "number IS NULL AND text IS NULL"
    agg_exprs = {
        "n_filled": f"sum(IF({is_null}, 0, n))",
        "n_null": f"sum(IF({is_null}, n, 0))",
        "n_distinct": f"count(DISTINCT coalesce(text, string(round(number, {_DECIMALS}))))",
        "min_value": "min(number)",
        "max_value": "max(number)",
        "mean_value": "max(mean)",
        "sd_value": f"sqrt({weighted_mean('pow(number - mean, 2)', 'weight')})",
    }
    with_means = join_group_statistics(
        value_counts,
        value_counts.groupBy(*group_cols).agg(*columns({"mean": mean_expr})),
        group_cols,
    )
    variable_expr = f"array({', '.join(map(literal, column_names))})[place] AS variable"
    return (
        with_means.groupBy(*group_cols)
        .agg(*columns(agg_exprs))
        .selectExpr(*by, variable_expr, *agg_exprs)
    )
