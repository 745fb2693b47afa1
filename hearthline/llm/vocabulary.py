"""Build a corpus vocabulary of any size, with exact word counts and ids assigned by descending frequency.

The vocabulary is hash-partitioned into shards of bounded size and is never broadcast. A corpus is split into chunks,
and each looks up only its distinct words. Words are keyed by a 64-bit hash of their bytes after ASCII lower-casing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hearthline.llm.arrays import (
    StringHasher,
    to_list_array,
    counts_to_offsets,
    segment_positions,
    split_words,
)
from hearthline.llm.execution import stage_bulk, rebatch_by_text_size
from hearthline.llm.expressions import text_or_empty
from hearthline.llm.record_blocks import (
    merge_partial_counts,
    repartition_by_key,
    merge,
    encode_block,
    read_blocks,
    emit_blocks,
    decode_block,
)
from hearthline.llm.shared_files import mmap_arrays, save_arrays
from hearthline.sources.scratch import unstage

# Hash of the end-of-text token. No word is known to collide with it.
_END_HASH = 0
_CHUNK_BYTES = 6 << 20
# Approximate number of partial counts aggregated into each vocabulary shard.
_SHARD_RECORDS = 1 << 19
_TEXT_METADATA_SCHEMA = (
    "doc_id array<bigint>, is_training array<boolean>, n_tokens array<bigint>"
)


@dataclass(frozen=True)
class EncodedCorpus:
    """Texts encoded as word ids. Each row is a ``chunk`` with packed ``tokens`` and one entry per text in the arrays
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` and ``unigram_score``.
    """

    chunks: DataFrame
    n_chunks: int


@dataclass(frozen=True)
class Vocabulary:
    """The shard location and run-length encoded word counts: the run of ids from ``first_ids[k]`` has ``counts[k]``.

    N tokens give at most sqrt(2N) distinct counts, so these arrays stay small. All unknown words share the last id.
    """

    uri: str
    n_shards: int
    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @property
    def n_words(self) -> int:
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing over all words, including the unknown word."""
        return (self.count(ids) + 1) / (self.n_tokens + self.n_words + 1)


def build_vocabulary_and_corpus(
    documents: DataFrame, is_training: Column, uri: str
) -> tuple[Vocabulary, EncodedCorpus]:
    """Build a vocabulary from the training documents, store it under ``uri`` and encode all documents with it."""
    chunks = _split_into_chunks(documents, is_training)
    n_shards = (chunks.agg(F.sum("n_distinct")).first()[0] or 0) // _SHARD_RECORDS + 1

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            yield np.stack(
                (chunk["hashes"] % n_shards, chunk["hashes"], chunk["counts"])
            )[:, chunk["counts"] > 0]

    def write_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, blocks in read_blocks(batches):
            hashes, counts = _sum_by_word(
                merge_partial_counts((records[1:] for records in blocks), _sum_by_word)
            )
            save_arrays(f"{uri}/words-{shard}", {"hashes": hashes, "counts": counts})
            frequencies, n_words = np.unique(counts, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": np.full(len(frequencies), shard),
                    "count": frequencies,
                    "n_words": n_words,
                }
            )

    partial_counts = repartition_by_key(
        emit_blocks(chunks.select("hashes", "counts"), emit_partial_counts, n_shards),
        n_shards,
    )
    histogram = stage_bulk(
        partial_counts.mapInArrow(
            write_shard_counts, "shard bigint, count bigint, n_words bigint"
        )
    )
    first_ids, counts = _assign_word_ids(histogram, n_shards, uri)
    (end_id,) = _lookup_word_ids(
        uri, _END_HASH % n_shards, np.array([_END_HASH]), int(first_ids[-1])
    ).tolist()
    vocabulary = Vocabulary(uri, n_shards, first_ids, counts, end_id)
    return vocabulary, _encode_chunks(chunks, vocabulary)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> EncodedCorpus:
    """Encode documents with an existing vocabulary."""
    return _encode_chunks(_split_into_chunks(documents, lit(False)), vocabulary)


def join_lookup_results(chunks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each chunk to its lookup results (``replies``), which hold no more records than the chunk has tokens."""
    lookup_results = blocks.groupBy(col("route").alias("chunk")).agg(
        collect_list("block").alias("replies")
    )
    return chunks.join(lookup_results, "chunk")


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each chunk as a dict, with lists as numpy arrays. ``doc_id`` stays in Arrow, as it may contain nulls."""

    def convert_cell(name: str, cell: pa.Scalar):
        if not isinstance(cell, pa.ListScalar):
            return cell.as_py()
        return (
            cell.values
            if name == "doc_id"
            else cell.values.to_numpy(zero_copy_only=False)
        )

    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: convert_cell(name, batch[name][row])
                for name in batch.column_names
            }


def chunk_to_batch(**values) -> pa.RecordBatch:
    """Convert a chunk to a single-row record batch; the inverse of ``iter_chunks``."""
    cells = (
        (
            pa.array([value])
            if np.isscalar(value)
            else to_list_array(value, [0, len(value)])
        )
        for value in values.values()
    )
    return pa.record_batch(dict(zip(values, cells)))


def _split_into_chunks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Split documents into dictionary-encoded chunks, whose ``codes`` index their ``hashes`` and training ``counts``."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            hashes = np.append(
                _END_HASH, StringHasher(words.vocabulary).whole().view(np.int64)
            )
            codes = np.insert(
                words.codes.astype(np.int64) + 1, np.cumsum(words.counts), 0
            )
            training_mask = np.repeat(
                batch["is_training"].to_numpy(zero_copy_only=False), words.counts + 1
            )
            yield chunk_to_batch(
                doc_id=batch["doc_id"],
                is_training=batch["is_training"],
                n_tokens=words.counts + 1,
                n_distinct=len(hashes),
                hashes=hashes,
                counts=np.bincount(codes[training_mask], minlength=len(hashes)),
                codes=encode_block(codes[None]),
            )

    texts = documents.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    schema = f"{_TEXT_METADATA_SCHEMA}, n_distinct bigint, hashes array<bigint>, counts array<bigint>, codes binary"
    return stage_bulk(
        texts.mapInArrow(tokenize_partition, schema).withColumn(
            "chunk", monotonically_increasing_id()
        )
    )


def _sum_by_word(records: np.ndarray) -> np.ndarray:
    hashes, word_indices = np.unique(records[0], return_inverse=True)
    return np.stack((hashes, np.bincount(word_indices, records[1]).astype(np.int64)))


def _assign_word_ids(
    histogram: DataFrame, n_shards: int, uri: str
) -> tuple[np.ndarray, np.ndarray]:
    """Assign and store each shard's word ids from its frequency histogram. Return the run-length encoded counts."""
    totals = histogram.groupBy("count").agg(F.sum("n_words").alias("n_words")).toArrow()
    totals = totals.sort_by([("count", "descending")])
    first_ids = counts_to_offsets(totals["n_words"].to_numpy())
    counts = np.append(totals["count"].to_numpy(), 0)

    def write_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, bins in zip(batch["shard"].to_pylist(), batch["classes"]):
                ids = np.zeros(0, np.int64)
                if bins.is_valid:
                    frequencies, n_words, shard_offsets = (
                        field.to_numpy() for field in bins.values.flatten()
                    )
                    order = np.argsort(
                        mmap_arrays(f"{uri}/words-{shard}")["counts"], kind="stable"
                    )
                    ids = np.empty_like(order)
                    shard_first_ids = (
                        first_ids[np.searchsorted(-counts, -frequencies)]
                        + shard_offsets
                    )
                    ids[order] = np.repeat(
                        shard_first_ids, n_words
                    ) + segment_positions(n_words)
                save_arrays(f"{uri}/ids-{shard}", {"ids": ids})
            yield batch.select(["shard"])

    shard_offsets = F.sum("n_words").over(
        Window.partitionBy("count").orderBy("shard")
    ) - col("n_words")
    bins = sort_array(collect_list(struct("count", "n_words", "before"))).alias(
        "classes"
    )
    shards = histogram.sparkSession.range(n_shards).toDF("shard")
    shard_histograms = shards.join(
        histogram.withColumn("before", shard_offsets).groupBy("shard").agg(bins),
        "shard",
        "left",
    )
    shard_histograms.mapInArrow(write_shard_ids, "shard bigint").count()
    return first_ids, counts


def _encode_chunks(chunks: DataFrame, vocabulary: Vocabulary) -> EncodedCorpus:
    n_chunks = chunks.count()
    n_shards = vocabulary.n_shards

    def emit_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            hashes = chunk["hashes"]
            yield np.stack(
                (
                    hashes % n_shards,
                    hashes,
                    np.full_like(hashes, chunk["chunk"]),
                    np.arange(len(hashes)),
                )
            )

    def resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for shard, blocks in read_blocks(batches):
            for _, hashes, chunk, codes in blocks:
                yield np.stack(
                    (
                        chunk,
                        codes,
                        _lookup_word_ids(
                            vocabulary.uri, shard, hashes, vocabulary.n_words
                        ),
                    )
                )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            _, local_codes, global_ids = np.hstack(list(merge(chunk["replies"])))
            ids = np.empty_like(global_ids)
            ids[local_codes] = global_ids
            (codes,), starts = (
                decode_block(chunk["codes"]),
                counts_to_offsets(chunk["n_tokens"])[:-1],
            )
            yield chunk_to_batch(
                **{
                    name: chunk[name]
                    for name in ("chunk", "doc_id", "is_training", "n_tokens")
                },
                n_known=np.add.reduceat(
                    (ids < vocabulary.n_words)[codes], starts, dtype=np.int64
                ),
                unigram_score=np.add.reduceat(
                    np.log10(vocabulary.probability(ids))[codes], starts
                ),
                tokens=encode_block(ids[codes][None]),
            )

    lookup_requests = emit_blocks(
        chunks.select("chunk", "hashes"), emit_lookup_requests, n_shards
    )
    lookup_results = emit_blocks(
        repartition_by_key(lookup_requests, n_shards), resolve_lookups, n_chunks
    )
    schema = f"chunk bigint, {_TEXT_METADATA_SCHEMA}, n_known array<bigint>, unigram_score array<double>, tokens binary"
    encoded = stage_bulk(
        join_lookup_results(chunks.drop("hashes", "counts"), lookup_results).mapInArrow(
            encode_partition, schema
        )
    )
    unstage(chunks)
    return EncodedCorpus(encoded, n_chunks)


def _lookup_word_ids(
    uri: str, shard: int, hashes: np.ndarray, unknown_id: int
) -> np.ndarray:
    ids = mmap_arrays(f"{uri}/ids-{shard}")["ids"]
    if not len(ids):
        return np.full(len(hashes), unknown_id)
    shard_hashes = mmap_arrays(f"{uri}/words-{shard}")["hashes"]
    positions = np.searchsorted(shard_hashes, hashes).clip(max=len(shard_hashes) - 1)
    return np.where(shard_hashes[positions] == hashes, ids[positions], unknown_id)
