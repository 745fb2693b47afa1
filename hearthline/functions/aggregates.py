"""Survey-weighted aggregates and aggregates with explicit null handling."""

from __future__ import annotations

from collections.abc import Sequence

from hearthline.functions.columns import partition_by


def strict(function: str, value: str, where: str = "true") -> str:
    """Aggregate ``value`` with ``function`` over rows matching ``where``; null if any of those values is null."""
    filtered_value = f"IF({where}, {value}, NULL)"
    return f"IF(count({filtered_value}) = count_if({where}), {function}({filtered_value}), NULL)"


def lenient(function: str, value: str, where: str = "true") -> str:
    """Aggregate ``value`` with ``function`` over rows matching ``where``, ignoring nulls."""
    return f"{function}(IF({where}, {value}, NULL))"


def weighted_mean(value: str, weight: str) -> str:
    """Compute the weighted mean over rows with a non-null value and weight; null if their weights sum to 0."""
    return f"try_divide(sum(({weight}) * ({value})), sum(IF(({value}) IS NULL, NULL, {weight})))"


def weighted_share(condition: str, weight: str) -> str:
    """Compute the weighted share of rows matching ``condition``, excluding rows where it is null."""
    return weighted_mean(f"int({condition})", weight)


def share_of_total(amount: str, group_keys: Sequence[str]) -> str:
    """Compute each row's share of its group total; null if the total is 0. Intended for pre-aggregated rows."""
    return f"try_divide({amount}, sum({amount}) OVER ({partition_by(group_keys)}))"


def count_non_null_values(column_names: Sequence[str]) -> str:
    """Count the non-null values across the given columns."""
    return "(" + " + ".join(f"count({name})" for name in column_names) + ")"


def count_null_values(column_names: Sequence[str]) -> str:
    """Count the null values across the given columns."""
    return f"(count(*) * {len(column_names)} - {count_non_null_values(column_names)})"
