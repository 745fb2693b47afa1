"""Write and read shards of token sequences in training order.

The output folder contains:

* ``shard-<n>.bin``: little-endian token ids in fixed-size slots, so a slot's offset is a multiple of the stride;
* ``index/``: Parquet tables with each slot's location, checksum and document ids (see ``read_index``);
* ``layout.json``: the ``ShardLayout``. It is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from hearthline.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    segment_positions,
)
from hearthline.llm.byte_bpe import ByteBpe
from hearthline.llm.execution import (
    bulk_write_mode,
    iter_key_groups,
    stage_bulk,
    get_shuffle_partitions,
    rebatch_by_text_size,
)
from hearthline.llm.expressions import array_literal, text_or_empty
from hearthline.llm.feistel import FeistelPermutation
from hearthline.llm.shared_files import create_file, open_file
from hearthline.sources.files import Folder
from hearthline.sources.scratch import unstage

INDEX_SCHEMA = "slot bigint, shard int, byte_offset bigint, n_tokens int, crc32 bigint, doc_ids array<bigint>"
_SEQUENCE_SCHEMA = "part int, place bigint, n_tokens int, crc32 bigint, doc_ids array<bigint>, tokens binary"

# Documents are packed in groups of about this many. Only a group's last sequence is padded.
_GROUP_DOCUMENTS = 512
# Bytes of text per encoding batch. Larger batches have a higher proportion of repeated words.
_ENCODE_BYTES = 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate a slot. ``content`` is a digest of the vocabulary and the sequences."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str
    content: str

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    documents: DataFrame,
    out: str,
    key: str = "",
    tokenizer: ByteBpe | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    passes: int = 4,
) -> DataFrame:
    """Tokenise, pack, permute by ``key`` and write all documents to ``out``; return the index.

    Each row's tokens are followed by the end id, so a null or empty text takes one token. The end id is also used for
    padding, which ``n_tokens`` excludes. Duplicate rows are all written, and null ids are listed as null. The bytes
    written depend on the rows and parameters, but not on row order, partitioning or ``passes``.

    Shards are written in ``passes`` ranges, so only that fraction of the tokens is shuffled at once. An interrupted run
    can be resumed and skips completed ranges. Raises ``FileExistsError`` if the folder holds output for different
    documents or parameters.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError("Lengths and counts must be positive")
    spark = documents.sparkSession
    tokenizer = tokenizer or ByteBpe()
    packed = stage_bulk(_pack_sequences(documents, tokenizer, sequence_length))
    sequences = _with_global_index(packed)
    n_sequences, checksum = sequences.agg(
        count("*"), bit_xor(xxhash64("index", "crc32", "doc_ids"))
    ).first()
    content_hash = hashlib.sha256(
        tokenizer.rank_file + str(checksum).encode()
    ).hexdigest()
    layout = ShardLayout(
        n_sequences,
        sequence_length,
        sequences_per_shard,
        tokenizer.dtype.str,
        tokenizer.end_id,
        key,
        content_hash,
    )

    folder = Folder(spark, out)
    _write_or_verify_metadata(folder, "_plan.json", asdict(layout) | {"passes": passes})
    shards_per_pass = max(-(-layout.n_shards // passes), 1)
    for first_shard in range(0, max(layout.n_shards, 1), shards_per_pass):
        commit_marker = f"_ranges/from-{first_shard:08d}"
        index_path = f"index/{uuid.uuid4().hex}"
        if not folder.exists(commit_marker):
            index = _write_range(
                sequences,
                layout,
                range(first_shard, first_shard + shards_per_pass),
                folder.uri,
            )
            with bulk_write_mode(spark):
                index.write.parquet(f"{folder.path}/{index_path}")
            folder.create_text(commit_marker, index_path)
    _write_or_verify_metadata(folder, "layout.json", asdict(layout))
    unstage(packed)
    return read_index(spark, out)


def read_index(spark: SparkSession, out: str) -> DataFrame:
    """Read the index, with one row per committed slot."""
    folder = Folder(spark, out)
    index_paths = [
        f"{folder.path}/{folder.read_text(commit_marker)}"
        for commit_marker in folder.matching("_ranges/from-*")
    ]
    return spark.read.schema(INDEX_SCHEMA).parquet(*index_paths)


def read_sequences(out: str, start: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from slot ``start`` onwards. A trainer can read without Spark and resume with a single seek."""
    with open_file(f"{out}/layout.json") as file:
        layout = ShardLayout(**json.loads(file.read()))
    first_shard, n_skipped = divmod(
        min(start, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with open_file(_shard_path(out, shard)) as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def _shard_path(out: str, shard: int) -> str:
    return f"{out}/shard-{shard:08d}.bin"


def _write_or_verify_metadata(folder: Folder, name: str, metadata: dict) -> None:
    if not folder.exists(name):
        folder.create_text(name, json.dumps(metadata, indent=2))
    elif json.loads(folder.read_text(name)) != metadata:
        raise FileExistsError(
            f"{folder.path} holds shards of other documents or parameters"
        )


def _pack_sequences(
    documents: DataFrame, tokenizer: ByteBpe, sequence_length: int
) -> DataFrame:
    """Pack documents into sequences, each with its partition (``part``) and position within it (``place``).

    Partitions are consecutive ranges of groups, so the partition count does not affect the sequence order.
    """
    n_groups = documents.count() // _GROUP_DOCUMENTS + 1
    n_partitions = min(n_groups, get_shuffle_partitions(documents.sparkSession))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in iter_key_groups(batches, "part"):
            offset = 0
            for _, group in iter_key_groups(partition_batches, "group"):
                for columns in _split_into_sequences(group, tokenizer, sequence_length):
                    n = len(columns["tokens"])
                    yield pa.record_batch(
                        {
                            "part": np.full(n, partition_id, np.int32),
                            "place": np.arange(offset, offset + n),
                            **columns,
                        }
                    )
                    offset += n

    return (
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumn("draw", xxhash64("doc_id", "text"))
        .withColumn("group", pmod("draw", lit(n_groups)))
        .withColumn("part", expr(f"int(`group` * {n_partitions} DIV {n_groups})"))
        .repartitionById(n_partitions, col("part"))
        .sortWithinPartitions("group", "draw", "doc_id")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def _split_into_sequences(
    group: Iterable[pa.RecordBatch], tokenizer: ByteBpe, sequence_length: int
) -> Iterator[dict[str, pa.Array]]:
    tokens, doc_ends, doc_ids = (
        np.zeros(0, tokenizer.dtype),
        np.zeros(0, np.int64),
        pa.array([], pa.int64()),
    )

    def build_sequences(n_tokens: int) -> dict[str, pa.Array]:
        starts = np.arange(0, n_tokens, sequence_length)
        stops = np.minimum(starts + sequence_length, n_tokens)
        first_doc = np.searchsorted(doc_ends, starts, "right")
        n_documents = np.searchsorted(doc_ends, stops) - first_doc + 1
        padded = np.pad(
            tokens[:n_tokens],
            (0, -n_tokens % sequence_length),
            constant_values=tokenizer.end_id,
        )
        return {
            "n_tokens": pa.array(stops - starts, pa.int32()),
            "crc32": pa.array(
                map(zlib.crc32, padded.reshape(-1, sequence_length)), pa.int64()
            ),
            "doc_ids": to_list_array(
                doc_ids.take(
                    np.repeat(first_doc, n_documents) + segment_positions(n_documents)
                ),
                counts_to_offsets(n_documents),
            ),
            "tokens": to_binary_array(
                padded, np.arange(len(starts) + 1) * sequence_length * padded.itemsize
            ).cast(pa.binary()),
        }

    for batch in rebatch_by_text_size(group, _ENCODE_BYTES):
        new_tokens, new_doc_ends = tokenizer.encode(batch["text"])
        doc_ends, tokens = np.concatenate(
            (doc_ends, new_doc_ends + len(tokens))
        ), np.concatenate((tokens, new_tokens))
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        n_packed_tokens = len(tokens) - len(tokens) % sequence_length
        yield build_sequences(n_packed_tokens)
        n_packed_docs = np.searchsorted(doc_ends, n_packed_tokens, "right")
        tokens, doc_ends, doc_ids = (
            tokens[n_packed_tokens:],
            doc_ends[n_packed_docs:] - n_packed_tokens,
            doc_ids[n_packed_docs:],
        )
    yield build_sequences(len(tokens))


def _with_global_index(packed: DataFrame) -> DataFrame:
    """Add a contiguous global ``index``, computed from per-partition row counts."""
    counts = dict(packed.groupBy("part").count().collect())
    offsets = counts_to_offsets(
        [counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))]
    ).tolist()
    return packed.withColumn(
        "index", array_literal(offsets, "bigint")[col("part")] + col("place")
    )


def _write_range(
    sequences: DataFrame, layout: ShardLayout, shards: range, uri: str
) -> DataFrame:
    """Return the index of ``shards``. Evaluating it writes them as a side effect; task retries are idempotent."""
    permutation = FeistelPermutation(layout.n_sequences, layout.key)
    slot_udf = arrow_udf(
        lambda indices: pa.array(permutation.slots(indices.to_numpy())), "bigint"
    ).asNondeterministic()
    n_partitions = min(len(shards), get_shuffle_partitions(sequences.sparkSession))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_key_groups(batches, "shard"):
            with create_file(_shard_path(uri, shard)) as file:
                for batch in shard_batches:
                    file.write(to_byte_buffer(batch["tokens"])[0])
                    yield batch.drop_columns("tokens")

    return (
        sequences.withColumn("slot", slot_udf("index"))
        .selectExpr(
            "slot",
            f"int(slot DIV {layout.sequences_per_shard}) AS shard",
            f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
            "n_tokens",
            "crc32",
            "doc_ids",
            "tokens",
        )
        .filter(col("shard").between(shards[0], shards[-1]))
        .repartitionById(
            n_partitions,
            expr(
                f"int(bigint(shard - {shards[0]}) * {n_partitions} DIV {len(shards)})"
            ),
        )
        .sortWithinPartitions("slot")
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )
