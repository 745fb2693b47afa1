"""Running totals in value order for groups of any size.

A window over a whole survey wave would run in a single task. Instead, rows are range-partitioned into blocks
of roughly equal size. Each block is sorted independently and offset by the totals of the preceding blocks.
As in Spark's own range partitioning, the boundaries come from a small sample. They affect only
load balancing; the result is always computed from every row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hearthline.functions.columns import columns, alias_expressions, partition_by
from hearthline.operators.linking import materialize_statistics, union_by_name

ROWS_PER_BLOCK = 1_000_000

_BLOCKS_PER_CORE = 2
# Above two million samples in total, each block gets fewer. At eight, the largest block is about five times the mean size.
_DRAWS_PER_BLOCK = 100
_FEWEST_DRAWS_PER_BLOCK = 8
_AMPLE_DRAWS = 2_000_000


@dataclass(frozen=True)
class BlockBoundaries:
    """Range boundaries that split rows into blocks by ``value``, and split skewed values further by ``tie_break``."""

    value: str
    value_cuts: list[float]
    tie_break: str | None = None
    tie_cuts: Sequence[float] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, value: str, tie_break: str | None = None
    ) -> BlockBoundaries:
        """Estimate block boundaries from a sample of ``df``. Both columns must be numeric and non-null."""
        n_rows = df.count()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(_BLOCKS_PER_CORE * n_cores, math.ceil(n_rows / ROWS_PER_BLOCK))
        sample_size = max(
            min(_DRAWS_PER_BLOCK * n_blocks, _AMPLE_DRAWS),
            _FEWEST_DRAWS_PER_BLOCK * n_blocks,
        )
        keys_df = df.select(value, tie_break) if tie_break else df.select(value)
        sample = keys_df.sample(
            min(1.0, sample_size / max(n_rows, 1)), seed=0
        ).toArrow()
        cut_indices = (
            [block * len(sample) // n_blocks for block in range(1, n_blocks)]
            if len(sample)
            else []
        )
        value_cuts, *tie_cuts = (
            np.sort(column)[cut_indices].astype(float).tolist()
            for column in sample.columns
        )
        return cls(value, value_cuts, tie_break, *tie_cuts)

    @property
    def common_values(self) -> list[float]:
        """Skewed values that each fill more than one block."""
        return [value for value, count in Counter(self.value_cuts).items() if count > 1]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` index that is non-decreasing when rows are ordered by value, then tie-break."""
        skewed_values = self.common_values
        upper_bounds = [math.nextafter(value, math.inf) for value in skewed_values]
        bucketed_df = _bucketize(
            df, self.value, [*self.value_cuts, *upper_bounds], "block"
        )
        if not (skewed_values and self.tie_break):
            return bucketed_df
        sub_block = when(
            col(self.value).isin(skewed_values), col("tie_block")
        ).otherwise(0)
        bucketed_df = _bucketize(
            bucketed_df, self.tie_break, self.tie_cuts, "tie_block"
        )
        return bucketed_df.withColumn(
            "block", col("block") * (len(self.tie_cuts) + 2) + sub_block
        ).drop("tie_block")


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, str],
    value: str,
    tie_break: str,
    by: Sequence[str] = (),
    boundaries: BlockBoundaries | None = None,
) -> DataFrame:
    """Add the inclusive running total ``cum_<name>`` and the group total ``total_<name>`` for each named amount.

    Rows are ordered by the columns ``value`` and ``tie_break``, which together must be unique within
    a group. An offset row holding the totals of the other blocks is prepended to each block, so the
    data needs one shuffle and no join. Passing pre-fitted ``boundaries`` saves two passes.
    """
    bucketed_df = (boundaries or BlockBoundaries.fit(df, value, tie_break)).assign(df)
    block_window_prefix = (
        f"{partition_by(by)} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    running_window = f"{partition_by([*by, 'block'])} ORDER BY {value} NULLS FIRST, {tie_break} ROWS UNBOUNDED PRECEDING"
    sum_exprs, offset_exprs, result_exprs = {}, {}, {}
    for name, amount in amounts.items():
        sum_exprs[f"sum_{name}"] = f"sum({amount})"
        offset_exprs[f"before_{name}"] = (
            f"sum(sum_{name}) OVER ({block_window_prefix} 1 PRECEDING)"
        )
        offset_exprs[f"all_{name}"] = (
            f"sum(sum_{name}) OVER ({block_window_prefix} UNBOUNDED FOLLOWING)"
        )
        result_exprs[f"cum_{name}"] = (
            f"sum(IF({value} IS NULL, before_{name}, {amount})) OVER ({running_window})"
        )
        result_exprs[f"total_{name}"] = f"max(all_{name}) OVER ({running_window})"
    offsets_df = materialize_statistics(
        bucketed_df.groupBy(*by, "block")
        .agg(*columns(sum_exprs))
        .selectExpr(*by, "block", *alias_expressions(offset_exprs))
    )
    return (
        union_by_name([bucketed_df, offsets_df])
        .selectExpr(*df.columns, *alias_expressions(result_exprs))
        .filter(f"{value} IS NOT NULL")
    )


def _bucketize(
    df: DataFrame, input_col: str, cuts: Sequence[float], output_col: str
) -> DataFrame:
    # Bucketizer requires at least one cut point, but an empty DataFrame yields none.
    splits = sorted({-math.inf, *(cuts or [0.0]), math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed_df.withColumn(output_col, col(output_col).cast("long"))
