"""Shuffle large numbers of small records, one per corpus token, as compressed blocks instead of rows.

Records are stored as a matrix of 64-bit integers with one row per field. The first field is a non-negative key.
Storing each record as a DataFrame row would take about five times as many bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.llm.arrays import mix64
from hearthline.llm.execution import iter_key_groups, get_shuffle_partitions

Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

# Cap the fan-out of each partitioning pass so blocks stay large. More keys require additional shuffles.
FAN_OUT = 2048
_MERGED_RECORDS = 1 << 19


def emit_blocks(df: DataFrame, producer: Producer, n_keys: int) -> DataFrame:
    """Run ``producer`` on ``df`` and pack its records by key into rows of ``route`` and ``block``."""
    n_buckets = FAN_OUT
    while n_buckets < n_keys:
        df = rebalance_by_key(_partition_into_blocks(df, producer, n_buckets))
        producer = _iter_records
        n_buckets = n_buckets * FAN_OUT
    return _partition_into_blocks(df, producer, None)


def repartition_by_key(blocks: DataFrame, n_keys: int) -> DataFrame:
    """Colocate each key's blocks in one partition. Keys must be below ``n_keys`` and roughly uniformly distributed."""
    n_partitions = min(n_keys, get_shuffle_partitions(blocks.sparkSession))
    return blocks.repartitionById(
        n_partitions, expr(f"int(route % {n_partitions})")
    ).sortWithinPartitions("route")


def rebalance_by_key(blocks: DataFrame) -> DataFrame:
    """Partition blocks by key, allowing adaptive query execution to split skewed keys across tasks."""
    return blocks.hint("rebalance", "route").sortWithinPartitions("route")


def read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each key and its records in bounded chunks, in a task after ``repartition_by_key`` or ``rebalance_by_key``."""
    for key, key_batches in iter_key_groups(batches, "route"):
        yield key, merge(
            block.as_py() for batch in key_batches for block in batch["block"]
        )


def merge(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    buffer = []
    n_buffered = 0
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks:
        buffer.append(decode_block(block, decompressor))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _MERGED_RECORDS:
            merged = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if buffer:
        yield np.hstack(buffer)


def merge_partial_counts(
    chunks: Iterable[np.ndarray], combine: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Concatenate partial counts. To bound memory, ``combine`` aggregates duplicates whenever the buffer doubles."""
    buffer, limit = [], 4 * _MERGED_RECORDS
    for chunk in chunks:
        buffer.append(chunk)
        if sum(records.shape[1] for records in buffer) > limit:
            buffer = [combine(np.hstack(buffer))]
            limit = max(limit, 2 * buffer[0].shape[1])
    return np.hstack(buffer)


def encode_block(
    records: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Encode each field as offsets from its minimum (frame of reference), split into byte planes and compressed."""
    min_values = records.min(axis=1)
    offsets = (records - min_values[:, None]).astype("<u8", order="C")
    widths = [
        (int(max_offset).bit_length() + 7) // 8 for max_offset in offsets.max(axis=1)
    ]
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj()
    parts = [
        stream.compress(
            np.array([*records.shape, *min_values, *widths], "<i8").tobytes()
        )
    ]
    for field, width in zip(offsets, widths):
        for byte in range(width):
            parts += [
                stream.compress(field.view(np.uint8)[byte::8].copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def decode_block(
    block: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> np.ndarray:
    data = (
        (decompressor or zstandard.ZstdDecompressor()).decompressobj().decompress(block)
    )
    n_fields, n_records = np.frombuffer(data, "<i8", 2).tolist()
    min_values, widths = np.frombuffer(data, "<i8", 2 * n_fields, 16).reshape(2, -1)
    planes = iter(
        np.frombuffer(data, np.uint8, offset=16 + 16 * n_fields).reshape(-1, n_records)
    )
    records = np.zeros((n_fields, n_records), "<i8")
    for field, width in zip(records, widths):
        for byte in range(width):
            field.view(np.uint8)[byte::8] = next(planes)
    records += min_values[:, None]
    return records


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (records for _, chunks in read_blocks(batches) for records in chunks)


def _partition_into_blocks(
    df: DataFrame, producer: Producer, n_buckets: int | None
) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for records in filter(np.size, producer(batches)):
            bucket_ids = (
                (mix64(records[0].view(np.uint64)) % np.uint64(n_buckets)).view(
                    np.int64
                )
                if n_buckets
                else records[0]
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
            )
            groups = np.split(order, np.flatnonzero(np.diff(bucket_ids[order])) + 1)
            blocks = pa.array(
                (
                    encode_block(records.take(group, axis=1), compressor)
                    for group in groups
                ),
                pa.binary(),
            )
            yield pa.record_batch(
                {"route": bucket_ids[[group[0] for group in groups]], "block": blocks}
            )

    return df.mapInArrow(build_blocks, "route bigint, block binary")
