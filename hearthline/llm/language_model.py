"""An unpruned word trigram language model, stored as a sharded Elias-Fano trie.

Each text is tokenized into words, with A to Z lowercased, plus an end token that is also the first word's context.
Given training counts c, each order is smoothed with a Dirichlet prior based on the next lower order
(MacKay and Peto, 1995)::

    P(w)       = (c(w) + 1) / (tokens + distinct tokens + 1)
    P(w | v)   = (c(v w) + m P(w)) / (c(v) + m)               m = 8 c(v)^0.75, as new successors follow Heaps' law
    P(w | u v) = (c(u v w) + 1000 P(w | v)) / (c(u v) + 1000)

The trigram "u v w" is stored at trie path w, v, u and sharded by the hash of "v w". The last formula is stored as two
factors, as in a back-off model: ``P(w | v) + c(u v w) / 1000`` at the trigram, and the back-off weight
``1000 / (c(u v) + 1000)`` at the bigram "u v", applied when scoring the previous token. Each token lookup therefore
needs only one shard, and tokens are shuffled to their shards, so the model is never broadcast or pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hearthline.llm.arrays import GOLDEN_GAMMA, distinct_pairs, mix64, segment_ids
from hearthline.llm.elias_fano import pack_bits, read_bits
from hearthline.llm.execution import stage_bulk
from hearthline.llm.ngram_trie import TrieLevel
from hearthline.llm.record_blocks import (
    rebalance_by_key,
    merge_partial_counts,
    repartition_by_key,
    merge,
    read_blocks,
    emit_blocks,
    decode_block,
)
from hearthline.llm.shared_files import mmap_arrays, save_arrays
from hearthline.llm.vocabulary import (
    EncodedCorpus,
    Vocabulary,
    build_vocabulary_and_corpus,
    encode,
    iter_chunks,
    join_lookup_results,
)
from hearthline.sources.files import Folder
from hearthline.sources.scratch import new_scratch_path

BIGRAM_PRIOR = 8.0
BIGRAM_PRIOR_GROWTH = 0.75
TRIGRAM_PRIOR = 1000.0
# Log10 values are quantised to 12 bits, in steps of 1/128 from -20 to 12.
STEPS_PER_DECADE = 128
_CODE_BITS = 12
_LOWEST_STEP = -20 * 128

# A bigram of two very frequent words can be a hot key. To avoid skew, trigrams ending in one are salted across all
# shards, and these bigrams are replicated to every shard. Any other bigram has a word that is under 1/128 of the corpus.
_NUM_FREQUENT_WORDS = 128
_SHARD_TOKENS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a stored model, used by tasks to build or query individual shards."""

    vocabulary: Vocabulary
    n_shards: int

    @classmethod
    def load(cls, uri: str) -> LanguageModel:
        """Load a model from a directory written by ``train``."""
        metadata = mmap_arrays(f"{uri}/model")
        n_vocab_shards, end_id, n_shards = metadata["numbers"].tolist()
        return cls(
            Vocabulary(
                uri,
                n_vocab_shards,
                metadata["first_ids"].copy(),
                metadata["counts"].copy(),
                end_id,
            ),
            n_shards,
        )

    def file_of(self, shard: int) -> str:
        return f"{self.vocabulary.uri}/trie-{shard}"

    def shard_of(self, w: np.ndarray, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        salt = u * (np.maximum(w, v) < _NUM_FREQUENT_WORDS)
        hashes = mix64(
            (w.view(np.uint64) * GOLDEN_GAMMA + v.view(np.uint64)) * GOLDEN_GAMMA
            + salt.view(np.uint64)
        )
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        ).view(np.int64)

    def _bigram_probability(
        self, unigram_probs: np.ndarray, v: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        context_counts = self.vocabulary.count(v)
        prior = BIGRAM_PRIOR * np.maximum(context_counts, 1) ** BIGRAM_PRIOR_GROWTH
        return (counts + prior * unigram_probs) / (context_counts + prior)

    def look_up(
        self, trie: dict[str, np.ndarray], w: np.ndarray, v: np.ndarray, u: np.ndarray
    ) -> np.ndarray:
        """Return each token's quantised log score. Queries are deduplicated by prefix to look up each node once."""
        root, words, word_idx = distinct_pairs(np.zeros_like(w), w)
        word_nodes = TrieLevel.from_arrays("words", trie).find(root, words)

        parents, contexts, bigram_idx = distinct_pairs(word_idx, v)
        bigram_nodes = TrieLevel.from_arrays("bigrams", trie).find(
            word_nodes[parents], contexts
        )
        seen = np.flatnonzero(bigram_nodes >= 0)
        unseen = np.flatnonzero(bigram_nodes < 0)
        bigram_scores, backoff_weights = np.zeros((2, len(parents)), np.int64)
        bigram_scores[seen] = _read_quantised(trie["bigram_values"], bigram_nodes[seen])
        unigram_probs = self.vocabulary.probability(words)[parents[unseen]]
        bigram_scores[unseen] = _steps(
            self._bigram_probability(unigram_probs, contexts[unseen], 0)
        )
        backoff_weights[seen] = _read_quantised(trie["charges"], bigram_nodes[seen])

        bigram_hits = np.flatnonzero(bigram_nodes[bigram_idx] >= 0)
        parents, contexts, trigram_idx = distinct_pairs(
            bigram_idx[bigram_hits], u[bigram_hits]
        )
        nodes = TrieLevel.from_arrays("trigrams", trie).find(
            bigram_nodes[parents], contexts
        )[trigram_idx]
        scores = bigram_scores[bigram_idx]
        scores[bigram_hits[nodes >= 0]] = _read_quantised(
            trie["trigram_values"], nodes[nodes >= 0]
        )
        return scores + backoff_weights[bigram_idx]

    def store_shard(
        self, shard: int, trigrams: np.ndarray, frequent_bigrams: np.ndarray
    ) -> None:
        w, v, u, counts = trigrams
        frequent_w, frequent_v, frequent_counts = frequent_bigrams
        root, words, word_idx = distinct_pairs(
            np.zeros(len(w) + len(frequent_w), np.int64), np.append(w, frequent_w)
        )
        bigram_parents, bigram_contexts, bigram_idx = distinct_pairs(
            word_idx, np.append(v, frequent_v)
        )
        bigram_counts = np.bincount(bigram_idx[: len(w)], counts, len(bigram_parents))
        bigram_counts[bigram_idx[len(w) :]] = frequent_counts
        bigram_probs = self._bigram_probability(
            self.vocabulary.probability(words)[bigram_parents],
            bigram_contexts,
            bigram_counts,
        )
        context_counts = bigram_counts * (
            words[bigram_parents] != self.vocabulary.end_id
        )
        trigram_parents, trigram_contexts, trigram_idx = distinct_pairs(
            bigram_idx[: len(w)], u
        )
        arrays = {
            **TrieLevel.encode(root, words, 1).to_arrays("words"),
            **TrieLevel.encode(bigram_parents, bigram_contexts, len(words)).to_arrays(
                "bigrams"
            ),
            **TrieLevel.encode(
                trigram_parents, trigram_contexts, len(bigram_parents)
            ).to_arrays("trigrams"),
            "bigram_values": _quantise(bigram_probs),
            "charges": _quantise(TRIGRAM_PRIOR / (context_counts + TRIGRAM_PRIOR)),
            "trigram_values": _quantise(
                bigram_probs[trigram_parents]
                + np.bincount(trigram_idx, counts) / TRIGRAM_PRIOR
            ),
        }
        save_arrays(self.file_of(shard), arrays)


def train(
    documents: DataFrame, is_training: Column | None = None, out: str | None = None
) -> tuple[LanguageModel, EncodedCorpus]:
    """Train on the rows where ``is_training`` is true (all rows by default). Duplicate rows each count.

    The model is written to ``out``, which must be new, or to a scratch directory by default. All documents are also
    returned as an encoded corpus, so ``score`` need not read them again. A model trained on no text scores every text 0.
    """
    spark = documents.sparkSession
    model_dir = Folder(spark, out or new_scratch_path(spark, "language-model"))
    if model_dir.exists("model"):
        raise FileExistsError(f"{model_dir.path} already holds a model")
    vocabulary, corpus = build_vocabulary_and_corpus(
        documents, lit(True) if is_training is None else is_training, model_dir.uri
    )
    model = LanguageModel(vocabulary, vocabulary.n_tokens // _SHARD_TOKENS + 1)
    token_chunks = corpus.chunks.select("is_training", "n_tokens", "tokens")
    frequent_bigrams = _count_frequent_bigrams(token_chunks, vocabulary.end_id)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            w, v, u = _extract_training_trigrams(chunk, vocabulary.end_id)
            w, v, u, counts = _sum_by_trigram(np.stack((w, v, u, np.ones_like(w))))
            yield np.stack((model.shard_of(w, v, u), w, v, u, counts))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, blocks in read_blocks(batches):
            model.store_shard(
                shard,
                merge_partial_counts(
                    (records[1:] for records in blocks), _sum_by_trigram
                ),
                frequent_bigrams,
            )
            yield pa.record_batch({"id": [shard]})

    partial_counts = repartition_by_key(
        emit_blocks(token_chunks, count_trigrams, model.n_shards), model.n_shards
    )
    built_shards = stage_bulk(partial_counts.mapInArrow(build_shards, "id bigint"))
    if built_shards.count() < model.n_shards:
        missing_shards = spark.range(model.n_shards).join(
            built_shards, "id", "left_anti"
        )
        missing_shards.foreach(
            lambda row: model.store_shard(
                row.id, np.zeros((4, 0), np.int64), frequent_bigrams
            )
        )
    metadata = np.array([vocabulary.n_shards, vocabulary.end_id, model.n_shards])
    save_arrays(
        f"{model_dir.uri}/model",
        {
            "numbers": metadata,
            "first_ids": vocabulary.first_ids,
            "counts": vocabulary.counts,
        },
    )
    return model, corpus


def score(documents: DataFrame | EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    The scores are the text's log10 probabilities under P(w) and under the full model. The latter is summed as
    quantised integers, so it is independent of partitioning. Null or empty text is treated as a single end token.
    Rows are scored independently, regardless of their ids or any duplicates.
    """
    corpus = (
        documents
        if isinstance(documents, EncodedCorpus)
        else encode(documents, model.vocabulary)
    )
    end = model.vocabulary.end_id
    initial_backoff = _steps(
        TRIGRAM_PRIOR / (model.vocabulary.count(end) + TRIGRAM_PRIOR)
    )

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            w, v, u = _extract_trigrams(decode_block(chunk["tokens"])[0], end)
            doc_idx = segment_ids(chunk["n_tokens"])
            yield np.stack(
                (
                    model.shard_of(w, v, u),
                    w,
                    v,
                    u,
                    np.full_like(w, chunk["chunk"]),
                    doc_idx,
                )
            )

    def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for shard, blocks in read_blocks(batches):
            trie = mmap_arrays(model.file_of(shard))
            for _, w, v, u, chunk_ids, doc_idx in blocks:
                starts = np.flatnonzero(
                    np.diff(chunk_ids, prepend=-1) | np.diff(doc_idx, prepend=-1)
                )
                yield np.stack(
                    (
                        chunk_ids[starts],
                        doc_idx[starts],
                        np.add.reduceat(model.look_up(trie, w, v, u), starts),
                    )
                )

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            _, doc_idx, scores = np.hstack(list(merge(chunk.pop("replies"))))
            yield pa.record_batch(
                chunk
                | {
                    "score": (np.bincount(doc_idx, scores) + initial_backoff)
                    / STEPS_PER_DECADE
                }
            )

    queries = emit_blocks(
        corpus.chunks.select("chunk", "n_tokens", "tokens"),
        build_queries,
        model.n_shards,
    )
    partial_scores = emit_blocks(
        rebalance_by_key(queries), query_shards, corpus.n_chunks
    )
    schema = "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"
    return (
        join_lookup_results(corpus.chunks.drop("tokens"), partial_scores)
        .drop("chunk")
        .mapInArrow(sum_scores, schema)
    )


def _extract_trigrams(
    tokens: np.ndarray, end: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token and its two preceding tokens. Contexts never cross document boundaries."""
    previous = np.roll(tokens, 1)
    return tokens, previous, np.where(previous == end, end, np.roll(tokens, 2))


def _extract_training_trigrams(
    chunk: dict, end: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _extract_trigrams(
        decode_block(chunk["tokens"])[0][
            np.repeat(chunk["is_training"], chunk["n_tokens"])
        ],
        end,
    )


def _sum_by_trigram(records: np.ndarray) -> np.ndarray:
    w, v, u, counts = records
    _, words, node_idx = distinct_pairs(np.zeros_like(w), w)
    bigram_parents, bigram_contexts, node_idx = distinct_pairs(node_idx, v)
    trigram_parents, trigram_contexts, node_idx = distinct_pairs(node_idx, u)
    return np.stack(
        (
            words[bigram_parents[trigram_parents]],
            bigram_contexts[trigram_parents],
            trigram_contexts,
            np.bincount(node_idx, counts).astype(np.int64),
        )
    )


def _count_frequent_bigrams(token_chunks: DataFrame, end: int) -> np.ndarray:
    """Return w, v and c(v w) for bigrams of the most frequent words. The collected result is bounded in size."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_FREQUENT_WORDS**2, np.int64)
        for chunk in iter_chunks(batches):
            w, v, _ = _extract_training_trigrams(chunk, end)
            totals += np.bincount(
                (w * _NUM_FREQUENT_WORDS + v)[np.maximum(w, v) < _NUM_FREQUENT_WORDS],
                minlength=len(totals),
            )
        yield pa.record_batch({"pair": np.flatnonzero(totals), "n": totals[totals > 0]})

    table = (
        token_chunks.mapInArrow(count_bigrams, "pair bigint, n bigint")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.stack(
        (
            *np.divmod(table["pair"].to_numpy(), _NUM_FREQUENT_WORDS),
            table["n"].to_numpy(),
        )
    )


def _steps(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factors) * STEPS_PER_DECADE).astype(np.int64)


def _quantise(factors: np.ndarray) -> np.ndarray:
    return pack_bits(
        (_steps(factors) - _LOWEST_STEP).clip(0, (1 << _CODE_BITS) - 1), _CODE_BITS
    )


def _read_quantised(codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return read_bits(codes, _CODE_BITS, nodes) + _LOWEST_STEP
