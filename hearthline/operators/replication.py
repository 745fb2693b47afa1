"""Poverty rate and Gini index under many sets of replicate weights, without duplicating rows.

Each group is range-partitioned into blocks by income. A task derives a block's replicate weight matrix
from the row ids and reduces it to a few totals per replicate, which Spark combines.
This yields each replicate's Gini index and the block containing its median. Only the blocks containing a
median, and then those containing a poverty line, are read again. All results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthline.functions.columns import columns, literal, partition_by
from hearthline.operators.inequality import (
    gini_from_blocks,
    preceding_block_weight_expr,
)
from hearthline.operators.linking import join_group_statistics, materialize_statistics
from hearthline.operators.poverty import SHARE_OF_MEDIAN
from hearthline.operators.quantiles import TARGET_TOLERANCE_FACTOR, weighted_values
from hearthline.operators.ranking import BlockBoundaries
from hearthline.sources.scratch import stage

FULL_SAMPLE_REPLICATE = 0

_MAX_MATRIX_CELLS = 1 << 17
_BLOCK_TOTALS_SCHEMA = (
    "replicate int, n_rows bigint, weight double, income double, ranked_income double"
)

# A random 64-bit word yields four 16-bit integers, each of which maps to a Poisson(1) count.
_DRAWS_PER_WORD = 4
_POISSON_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class ReplicationScheme(Protocol):
    """A method for generating replicate weights. Replicates are numbered from 1."""

    n_replicates: int

    def counts(self, ids: np.ndarray, replicates: np.ndarray) -> np.ndarray:
        """Return the resampling counts, with one row per replicate and one column per id."""


@dataclass(frozen=True)
class GroupJackknife:
    """Delete-a-group jackknife: replicate ``r`` drops the rows whose id is ``r - 1`` modulo ``n_replicates``."""

    n_replicates: int

    def counts(self, ids: np.ndarray, replicates: np.ndarray) -> np.ndarray:
        return (ids % self.n_replicates != replicates[:, None] - 1).view(np.uint8)


@dataclass(frozen=True)
class PoissonBootstrap:
    """Resampling with replacement, in which every row is drawn a Poisson(1) number of times.

    Conditional on the replicate size, this is the ordinary bootstrap. A draw depends only on the seed,
    the id and the replicate, so it is deterministic regardless of partitioning or task retries.
    """

    n_replicates: int
    seed: int = 0

    def counts(self, ids: np.ndarray, replicates: np.ndarray) -> np.ndarray:
        words, word_indices = np.unique(
            replicates // _DRAWS_PER_WORD, return_inverse=True
        )
        streams = _splitmix64_mix(
            words.astype(np.uint64) + np.uint64((self.seed << 32) + 1)
        )
        draws = (
            _splitmix64_mix(ids.view(np.uint64) ^ streams[:, None])
            .view("<u2")
            .reshape(len(words), len(ids), -1)
        )
        return _POISSON_COUNTS.take(
            draws[word_indices, :, replicates % _DRAWS_PER_WORD]
        )


def replicate_indicators(
    df: DataFrame,
    value: str,
    weight: str,
    row_id: str,
    scheme: ReplicationScheme,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` sampled, ``gini`` and ``pov`` per group and ``replicate``, each with its own poverty line.

    Replicate 0 is the full sample. Empty replicates are omitted. ``row_id`` must be a bigint that
    is unique within a group.
    """
    values_df = weighted_values(df, value, weight, [*by, f"{row_id} AS row_id"])
    values_df = BlockBoundaries.fit(values_df, "value", "row_id").assign(values_df)
    block_keys = [*by, "block"]
    replicate_keys = [*by, "replicate"]

    schema = _build_keyed_schema(
        values_df, block_keys, f"{_BLOCK_TOTALS_SCHEMA}, lowest double, highest double"
    )
    totals_df = values_df.groupBy(*block_keys).applyInArrow(
        lambda table: _compute_block_totals(table, block_keys, scheme), schema
    )
    totals_df = stage(totals_df.filter("n_rows > 0"))
    half_weight = f"sum(weight) OVER ({partition_by(replicate_keys)}) / 2 * {literal(TARGET_TOLERANCE_FACTOR)}"
    cumulative_df = totals_df.selectExpr(
        "*",
        f"{preceding_block_weight_expr(replicate_keys)} AS before",
        f"{half_weight} AS half",
    )

    def query_last_block(
        blocks_df: DataFrame, argument: str, query_fn: Callable
    ) -> DataFrame:
        """Evaluate ``query_fn`` on the rows of each replicate's last block in ``blocks_df``."""
        last_block_df = blocks_df.groupBy(*replicate_keys).agg(
            *columns({"last": f"max(struct(block, before, {argument} AS argument))"})
        )
        queries_df = materialize_statistics(
            last_block_df.select(*replicate_keys, "last.*")
        )
        matched_df = join_group_statistics(
            values_df, queries_df, block_keys, "left_semi"
        )
        cogrouped = matched_df.groupBy(*block_keys).cogroup(
            queries_df.groupBy(*block_keys)
        )
        return cogrouped.applyInArrow(
            lambda table, queries: _evaluate_replicate_queries(
                table, queries, replicate_keys, scheme, query_fn
            ),
            _build_keyed_schema(queries_df, replicate_keys, "answer double"),
        )

    medians_df = query_last_block(
        cumulative_df.filter("before < half"), "half", _value_at_cumulative_weight
    )
    poverty_lines_df = medians_df.selectExpr(
        *replicate_keys, f"{literal(SHARE_OF_MEDIAN)} * answer AS line"
    )
    weight_below_df = query_last_block(
        join_group_statistics(cumulative_df, poverty_lines_df, replicate_keys).filter(
            "lowest < line"
        ),
        "line",
        _weight_below,
    )
    indicators_df = join_group_statistics(
        gini_from_blocks(totals_df, replicate_keys, total="sum(weight)"),
        weight_below_df,
        replicate_keys,
    )
    return indicators_df.selectExpr(
        *replicate_keys, "n_rows", "gini", "coalesce(answer, 0D) / total AS pov"
    )


def _build_keyed_schema(
    df: DataFrame, keys: Sequence[str], fields_ddl: str
) -> StructType:
    return StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(fields_ddl)]
    ).toNullable()


def _splitmix64_mix(state: np.ndarray) -> np.ndarray:
    """Apply the mixing step of the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def _iter_replicate_batches(
    table: pa.Table, replicates: np.ndarray, scheme: ReplicationScheme
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the slice, sorted values, resampling counts and cumulative weights for each batch of replicates."""
    sorted_table = table.sort_by([("value", "ascending"), ("row_id", "ascending")])
    values, weights, ids = (
        sorted_table[name].to_numpy() for name in ("value", "weight", "row_id")
    )
    batch_size = _DRAWS_PER_WORD * math.ceil(
        _MAX_MATRIX_CELLS / _DRAWS_PER_WORD / len(values)
    )
    for start in range(0, len(replicates), batch_size):
        batch = slice(start, start + batch_size)
        counts = scheme.counts(ids, replicates[batch])
        counts[replicates[batch] == FULL_SAMPLE_REPLICATE] = 1
        yield batch, values, counts, (counts * weights).cumsum(axis=1)


def _compute_block_totals(
    table: pa.Table, keys: Sequence[str], scheme: ReplicationScheme
) -> pa.Table:
    replicates = np.arange(scheme.n_replicates + 1, dtype=np.int32)
    batch_totals = []
    for _, values, counts, cumulative in _iter_replicate_batches(
        table, replicates, scheme
    ):
        # With summation by parts, both income totals need only the cumulative weights and successive value differences.
        is_sampled, value_diffs = counts > 0, -np.diff(values, append=0)
        batch_totals.append(
            {
                "n_rows": [np.count_nonzero(row) for row in is_sampled],
                "weight": cumulative[:, -1].copy(),
                "income": cumulative @ value_diffs,
                "ranked_income": np.square(cumulative, out=cumulative)
                @ value_diffs
                / 2,
                "lowest": values[is_sampled.argmax(axis=1)],
                "highest": values[-1 - is_sampled[:, ::-1].argmax(axis=1)],
            }
        )
    key_arrays = {key: pa.repeat(table[key][0], len(replicates)) for key in keys}
    totals = {
        name: np.concatenate([batch[name] for batch in batch_totals])
        for name in batch_totals[0]
    }
    return pa.table(key_arrays | {"replicate": replicates} | totals)


def _evaluate_replicate_queries(
    table: pa.Table,
    queries: pa.Table,
    keys: Sequence[str],
    scheme: ReplicationScheme,
    query_fn: Callable,
) -> pa.Table:
    replicates, weight_offsets, arguments = (
        queries[name].to_numpy() for name in ("replicate", "before", "argument")
    )
    results = [
        query_fn(values, weight_offsets[batch, None] + cumulative, arguments[batch])
        for batch, values, _, cumulative in _iter_replicate_batches(
            table, replicates, scheme
        )
    ]
    return queries.select(keys).append_column(
        "answer", pa.array(np.concatenate(results))
    )


def _value_at_cumulative_weight(
    values: np.ndarray, cumulative: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return values[
        (cumulative >= np.minimum(targets, cumulative[:, -1])[:, None]).argmax(axis=1)
    ]


def _weight_below(
    values: np.ndarray, cumulative: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    return cumulative[np.arange(len(lines)), np.searchsorted(values, lines) - 1]
