"""Execution helpers for sizing shuffles, staging intermediate results and passing Arrow batches to NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from hearthline.operators.linking import estimate_input_bytes
from hearthline.session import default_settings
from hearthline.sources.scratch import stage

# Kernels need tens of bytes of working memory per byte of text, so their input is sliced to this size.
SLICE_BYTES = 1 << 20

_MIN_SPLIT_BYTES = 4 << 20
_BULK_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A reader buffers up to a whole row group, and a single row can be several megabytes.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a split, since processing costs far more than the scan."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if estimate_input_bytes(documents) < cores * _MIN_SPLIT_BYTES
        else documents
    )


def bulk_write_mode(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tables are written compactly and shuffle files are cleaned up after each write."""
    return default_settings(spark, _BULK_WRITE_CONF)


def stage_bulk(df: DataFrame) -> DataFrame:
    """Stage a corpus-sized intermediate result using the bulk write settings."""
    with bulk_write_mode(df.sparkSession):
        return stage(df)


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on a potentially skewed key.

    Adaptive query execution only splits a skewed partition if each side of the join has its own shuffle.
    """
    return df.join(agg_df.hint("rebalance"), join_key, how)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into slices of about ``target_size``. Rows are never split, so a slice may exceed it by one row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length
        if isinstance(values, (pa.ListArray, pa.LargeListArray))
        else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each, counting ``row_bytes`` of overhead per row."""
    for batch in batches:
        for row_slice in slice_by_size(
            lengths(batch["text"]) + row_bytes, target_bytes
        ):
            yield batch[row_slice]


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream groups of consecutive rows with the same integer ``key``, without holding a whole group in memory."""

    def split_batches_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = (np.flatnonzero(np.diff(batch[key].to_numpy())) + 1).tolist()
            yield from (
                batch[start:end]
                for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
            )

    return groupby(split_batches_by_key(), lambda batch: batch[key][0].as_py())


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *inputs: Column
) -> Column:
    """Apply ``kernel`` to ``inputs`` as an Arrow UDF, slicing each batch by the size of the first input."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_size(lengths(arrays[0]), SLICE_BYTES):
                yield kernel(*(array[row_slice] for array in arrays))

    # Kernels are deterministic, but the UDF is marked nondeterministic so a filter on its result doesn't run it twice.
    kernel_udf = arrow_udf(evaluate, result_type).asNondeterministic()
    return kernel_udf(
        struct(*(column.alias(f"input_{index}") for index, column in enumerate(inputs)))
    )
