"""Deduplication and reconciliation of record versions. Aggregating before the shuffle prevents hot-key skew.

Nearly every key in a record table has one version. ``reconcile`` and ``deduplicate_by_key`` therefore
count rows per key first, which shuffles only the keys, and stage those that need resolving. Spark then knows
the size of that key table. If it can be broadcast, all other rows avoid a shuffle and keep their
order; otherwise they are shuffled, and adaptive query execution splits the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthline.functions.columns import columns, literal
from hearthline.operators.linking import null_safe_join
from hearthline.sources.scratch import stage


class ReconciliationResult(NamedTuple):
    """``accepted`` has one row per valid key; ``rejected`` has the rows of all other keys with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def has_complete_key(key: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in key)


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the latest row per key by ``order``, preserving nulls. ``extra_aggs`` aggregate over all the key's rows."""
    value_cols = [
        name for name in df.columns if name not in (*key, *order, *extra_aggs)
    ]
    latest_df = df.groupBy(*key).agg(
        *columns(
            {"_last": f"max(struct({', '.join([*order, *value_cols])}))"} | extra_aggs
        )
    )
    return latest_df.select(*key, "_last.*", *extra_aggs)


def get_conflict_free_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per complete key in a single pass, dropping keys whose rows are not all identical."""
    values_struct = (
        f"struct({', '.join(name for name in df.columns if name not in key)})"
    )
    min_max_df = df.groupBy(*key).agg(
        *columns(
            {"_least": f"min({values_struct})", "_greatest": f"max({values_struct})"}
        )
    )
    # A single condition prevents predicate pushdown of the key check below the aggregate, which would
    # make Spark evaluate the key expression (such as parsing a line) several times.
    return min_max_df.filter(
        f"IF({has_complete_key(key)}, _least, NULL) = _greatest"
    ).select(*key, "_least.*")


def reconcile(
    stored_df: DataFrame, key: Sequence[str], provenance: Sequence[str] = ()
) -> ReconciliationResult:
    """Split a stored table into deduplicated, conflict-free records and rows with incomplete keys or conflicts.

    The ``provenance`` columns identify a row's source. They are not compared and are kept only on rejected rows.
    """
    flagged_keys_df = stage(
        stored_df.groupBy(*key)
        .count()
        .filter(f"count > 1 OR NOT ({has_complete_key(key)})")
        .select(*key)
    )
    flagged_rows_df = stage(
        null_safe_join(stored_df, flagged_keys_df, key, "left_semi")
    )
    resolved_df = stage(
        get_conflict_free_records(flagged_rows_df.drop(*provenance), key)
    )
    reason_expr = f"IF({has_complete_key(key)}, 'conflicting', 'keyless') AS reason"
    return ReconciliationResult(
        accepted=null_safe_join(stored_df, flagged_keys_df, key, "left_anti")
        .drop(*provenance)
        .unionByName(resolved_df),
        rejected=null_safe_join(
            flagged_rows_df, resolved_df.select(*key), key, "left_anti"
        ).selectExpr("*", reason_expr),
    )


def find_duplicate_keys(stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return stored_df.groupBy(*key).count().filter("count > 1").select(*key)


def deduplicate_by_key(stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per complete key of a stored table. Rows that share a key must be identical."""
    stored_df = stored_df.filter(has_complete_key(key))
    duplicate_keys_df = stage(find_duplicate_keys(stored_df, key))
    # Rebalance to give distinct() its own shuffle; otherwise it would prevent the join from splitting hot keys.
    deduplicated_df = (
        stored_df.join(duplicate_keys_df, list(key), "left_semi")
        .hint("rebalance")
        .distinct()
    )
    return stored_df.join(duplicate_keys_df, list(key), "left_anti").unionByName(
        deduplicated_df
    )


def differences(
    before: DataFrame, after: DataFrame, key: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the new or changed keys in ``after``, with both row versions as ``before`` and ``after`` structs.

    ``changed`` lists the differing columns sorted by name, and is null for a new key. The comparison
    is null-safe, and numbers within ``tolerance`` are treated as equal.
    """
    column_types = dict(sorted(after.drop(*key).dtypes))

    def build_changed_name_expr(name: str) -> str:
        is_close = (
            "false"
            if column_types[name] == "string"
            else f"abs(double(after.{name}) - before.{name}) <= {tolerance}D"
        )
        return (
            f"IF(after.{name} <=> before.{name} OR {is_close}, NULL, {literal(name)})"
        )

    snapshots = {"after": after, "before": before}
    new_df, old_df = (
        df.selectExpr(*key, f"struct({', '.join(column_types)}) AS {alias}")
        for alias, df in snapshots.items()
    )
    changed_expr = f"IF(before IS NULL, NULL, array_compact(array({', '.join(map(build_changed_name_expr, column_types))})))"
    return (
        new_df.join(old_df, list(key), "left")
        .selectExpr("*", f"{changed_expr} AS changed")
        .filter("NOT array_size(changed) <=> 0")
    )
