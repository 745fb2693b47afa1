"""Skew-resistant helpers for deduplicating rows and joining record types and group statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hearthline.functions.columns import columns, identifier
from hearthline.sources.scratch import is_staged, stage, unstage

# Maximum row count for broadcasting group statistics or join keys.
MAX_BROADCAST_ROWS = 100_000
# Statistics of inputs up to this size are collected directly. For larger inputs they are staged and counted first.
SMALL_INPUT_BYTES = 16 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge duplicates into one row per key, assuming their non-null values agree.

    Partial aggregation merges duplicates before the shuffle, so even a hot key shuffles only one row per task.
    """
    agg_exprs = {
        name: f"max({identifier(name)})" for name in df.columns if name not in key
    }
    return df.groupBy(*key).agg(*columns(agg_exprs)) if agg_exprs else df.distinct()


def outer_join_deduplicated(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that may contain duplicates, returning one row per key.

    A single aggregation deduplicates and joins any number of inputs, with one shuffle and no
    sort. Spark uses hash aggregation as long as the non-key columns are numeric or boolean.
    For a left or inner join, add an always-true marker column to an input and filter on it.
    """
    return merge_duplicates(union_by_name(dfs), key)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a match in ``keys``, a table of exceptions that grows with the data and is cheap to scan.

    A small key table is broadcast, which filters the rows without a shuffle. Otherwise both sides are
    shuffled, and adaptive query execution splits the skewed partitions.
    """
    return df.join(
        broadcast(keys) if _is_broadcastable(keys) else keys, keys.columns, "left_semi"
    )


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``: the complement of ``semi_join``."""
    return df.join(
        broadcast(keys) if _is_broadcastable(keys) else keys, keys.columns, "left_anti"
    )


def semi_join_deduplicated(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``semi_join``, but return one row per key. Duplicates on either side are merged before the shuffle."""
    if _is_broadcastable(keys):
        return merge_duplicates(
            df.join(broadcast(keys), keys.columns, "left_semi"), keys.columns
        )
    joined = outer_join_deduplicated(
        [df.selectExpr("*", "true AS _found"), keys.selectExpr("*", "true AS _wanted")],
        keys.columns,
    )
    return joined.filter("_found AND _wanted").drop("_found", "_wanted")


def materialize_statistics(statistics: DataFrame) -> DataFrame:
    """Compute group statistics once, returning a local table if they are small and a staged table otherwise."""
    if statistics.isLocal():
        return statistics
    source = (
        stage(statistics)
        if estimate_input_bytes(statistics) > SMALL_INPUT_BYTES
        else statistics
    )
    if is_staged(source) and not _is_broadcastable(source):
        return source
    arrow_table = source.toArrow()
    if source is not statistics:
        unstage(source)
    local_df = statistics.sparkSession.createDataFrame(arrow_table, statistics.schema)
    return local_df if arrow_table.num_rows <= MAX_BROADCAST_ROWS else stage(local_df)


def join_group_statistics(
    df: DataFrame, statistics: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each group's statistics onto its rows, using null-safe key equality.

    The statistics are broadcast if ``materialize_statistics`` returns a local table. Otherwise both sides
    are shuffled, and adaptive query execution splits the skewed partitions.
    """
    materialized = materialize_statistics(statistics)
    return null_safe_join(
        df, broadcast(materialized) if materialized.isLocal() else materialized, by, how
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left, inner, semi or anti join on the ``by`` columns, treating null keys as equal."""
    right_aliases = {name: f"_group_{i}" for i, name in enumerate(by)}
    join_condition = (
        " AND ".join(f"{identifier(name)} <=> {right_aliases[name]}" for name in by)
        or "true"
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from the query plan without running it. Spark reports unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS
