"""Partition documents into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Only built-in Spark functions are used. Probing scans a table of keys and sizes; the documents are shuffled only once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    row_number,
    substring,
    xxhash64,
)

from hearthline.llm.execution import get_shuffle_partitions
from hearthline.llm.expressions import (
    array_literal,
    bucket_index,
    text_or_empty,
    unused_prefix,
)
from hearthline.sources.scratch import stage

# Keys are hexadecimal. Each pass extends the prefix by this many digits, giving 256 probes per unresolved range.
_PROBE_DIGITS = 2
_ORDER_DIGITS, _KEY_DIGITS = 16, 32
# Sorts after every hexadecimal digit.
_MAX_KEY_SENTINEL = "G"


class Splitter(NamedTuple):
    """A key boundary, with the exact byte and row counts below it."""

    key: str
    bytes_below: int
    rows_below: int


class _PrefixRange(NamedTuple):
    """The range of keys with the prefix ``low.key``."""

    low: Splitter
    high: Splitter


def document_bytes() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the separator that follows it in a file."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_by_bytes(
    documents: DataFrame,
    n_shards: int,
    tolerance: float = 0.002,
    order: Column | None = None,
) -> DataFrame:
    """Add ``size`` (see ``document_bytes``), ``shard`` and ``slot``, the zero-based row index within the shard.

    Shards are contiguous ranges of ``order``, an integer column that defaults to a hash of the text. Nulls sort as the
    minimum value, and ties are broken by ``doc_id``. Each shard's size is within ``tolerance`` of the mean, or within
    the largest document's size if that is greater. Rows with equal ``order``, such as duplicate texts, share a shard
    unless that bound forces a split. Rows that also share an id always stay in one shard, but get distinct slots.

    Each shard is sorted in several partitions, with slot offsets from the histograms, so no task holds a whole shard.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance can't be negative"
        )
    key = concat(
        _to_sortable_hex(xxhash64(text_or_empty()) if order is None else order),
        _to_sortable_hex(col("doc_id")),
    )
    keys_df = stage(documents.select(key.alias("key"), document_bytes().alias("size")))
    partitions_per_shard = -(
        -get_shuffle_partitions(documents.sparkSession) // n_shards
    )
    shard_splitters, partition_splitters = _find_splitters(
        keys_df, n_shards, partitions_per_shard, tolerance
    )

    starts = sorted({Splitter("", 0, 0), *shard_splitters, *partition_splitters})
    shard_ids = [bisect_right(shard_splitters, start) for start in starts]
    shard_starts = [0, *(splitter.rows_below for splitter in shard_splitters)]
    slot_offsets = [
        start.rows_below - shard_starts[shard]
        for start, shard in zip(starts, shard_ids)
    ]

    prefix = unused_prefix(documents)
    sort_col = f"{prefix}key"
    partition_col = f"{prefix}piece"
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(sort_col)) - 1
    )
    return (
        documents.withColumn(sort_col, key)
        .withColumn(
            partition_col,
            bucket_index(col(sort_col), [start.key for start in starts[1:]], "string"),
        )
        .repartitionById(len(starts), col(partition_col))
        .withColumn("size", document_bytes())
        .withColumn("shard", array_literal(shard_ids, "int")[col(partition_col)])
        .withColumn(
            "slot",
            array_literal(slot_offsets, "bigint")[col(partition_col)] + row_index,
        )
        .drop(sort_col, partition_col)
    )


def _to_sortable_hex(number: Column) -> Column:
    """Encode an integer as 16 hexadecimal digits whose lexicographic order matches the numeric order."""
    min_long = lit(-(1 << 63))
    return lpad(
        F.hex(coalesce(number.cast("long"), min_long).bitwiseXOR(min_long)),
        _ORDER_DIGITS,
        "0",
    )


def _find_splitters(
    keys_df: DataFrame, n_shards: int, partitions_per_shard: int, tolerance: float
) -> tuple[list[Splitter], list[Splitter]]:
    """Return the sorted shard boundaries and the less precise partition boundaries within each shard."""
    n_rows, total_bytes, max_bytes = keys_df.agg(
        count("*"), F.sum("size"), F.max("size")
    ).first()
    if not n_rows:
        return [], []
    full_range = _PrefixRange(
        Splitter("", 0, 0), Splitter(_MAX_KEY_SENTINEL, total_bytes, n_rows)
    )
    targets = {
        i: total_bytes * i // (n_shards * partitions_per_shard)
        for i in range(1, n_shards * partitions_per_shard)
    }
    pending_ranges = dict.fromkeys(targets, full_range)
    splitters: dict[int, Splitter] = {}
    while pending_ranges:
        buckets = _refine_prefix_ranges(keys_df, sorted({*pending_ranges.values()}))
        for i in list(pending_ranges):
            bucket = buckets[
                bisect_right(
                    buckets, targets[i], key=lambda bucket: bucket.low.bytes_below
                )
                - 1
            ]
            error, nearest = min(
                (abs(bound.bytes_below - targets[i]), bound) for bound in bucket
            )
            max_error = (
                total_bytes
                / n_shards
                * (
                    0.25 / partitions_per_shard
                    if i % partitions_per_shard
                    else tolerance / 2
                )
            )
            if len(bucket.low.key) == _ORDER_DIGITS:
                max_error = max(max_error, max_bytes / 2)
            is_indivisible = (
                bucket.high.rows_below - bucket.low.rows_below == 1
                or len(bucket.low.key) == _KEY_DIGITS
            )
            if error <= max_error or is_indivisible:
                splitters[i] = nearest
                del pending_ranges[i]
            else:
                pending_ranges[i] = bucket
    return sorted(splitters[i] for i in targets if not i % partitions_per_shard), [
        splitters[i] for i in targets if i % partitions_per_shard
    ]


def _refine_prefix_ranges(
    keys_df: DataFrame, ranges: Sequence[_PrefixRange]
) -> list[_PrefixRange]:
    """Split sorted ranges of equal prefix length into their non-empty histogram buckets, in one scan."""
    prefix_len = len(ranges[0].low.key)
    lower_bounds = {key_range.low.key: key_range.low for key_range in ranges}
    histogram = (
        keys_df.filter(substring("key", 1, prefix_len).isin(*lower_bounds))
        .groupBy(substring("key", 1, prefix_len + _PROBE_DIGITS))
        .agg(F.sum("size"), count("*"))
    )
    buckets = []
    for prefix, n_bytes, n_rows in sorted(histogram.collect()):
        low = lower_bounds[prefix[:prefix_len]]._replace(key=prefix)
        high = lower_bounds[prefix[:prefix_len]] = Splitter(
            prefix + _MAX_KEY_SENTINEL,
            low.bytes_below + n_bytes,
            low.rows_below + n_rows,
        )
        buckets.append(_PrefixRange(low, high))
    return buckets
