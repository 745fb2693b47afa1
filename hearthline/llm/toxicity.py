"""Toxicity scoring by positive-unlabelled (PU) learning. Needs confirmed toxic documents, but no negative labels.

Features are words and word prefixes, ignoring case and punctuation, so a stem generalises to forms that were never
labelled. A feature's value grows with its term frequency. Scores depend only on the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, struct, xxhash64

from hearthline.llm.arrays import (
    StringHasher,
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    distinct_pairs,
    to_list_array,
    mix64,
    counts_to_offsets,
    segment_ids,
    segment_positions,
    split_words,
)
from hearthline.llm.execution import (
    apply_arrow_kernel,
    stage_bulk,
    rebatch_by_text_size,
)
from hearthline.llm.expressions import text_or_empty
from hearthline.llm.positive_unlabelled import SparseMatrix, fit, sigmoid

_STEM_BYTES = range(4, 9)
_PUNCTUATION_TO_SPACE = np.array(
    [0x20 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—"
# Added to each text's word count when computing term frequencies, so that one word doesn't dominate a short text.
_LENGTH_SMOOTHING_WORDS = 50
# A feature is dense in a text at or above this value, about one word in 200. Long texts have many features by chance
# but few dense ones, so a handful of examples is enough to identify an insult.
_DENSITY_THRESHOLD = 0.4
# Only this many of the positive sample's most frequent features are counted in the unlabelled sample.
_MAX_CANDIDATES = 300_000
# Minimum log-likelihood ratio for a feature's over-representation in toxic texts, and the weight penalty at that ratio.
_MIN_EVIDENCE, _PENALTY = 4.0, 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes and their weights. ``fit_toxicity`` caps their number, so the model fits in a task closure."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``toxicity``, from 0 to 1, to every row regardless of id. A null or empty text gets the lowest score."""

        def kernel(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _build_feature_matrix(texts, self.features).times(self.weights)
                    + self.bias
                )
            )

        return documents.withColumn(
            "toxicity", apply_arrow_kernel(kernel, "double", text_or_empty())
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored = self.score(documents.select("text", struct("*").alias("row")))
        return scored.where(col("toxicity") < threshold).select("row.*")


def fit_toxicity(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 5_000,
) -> ToxicityModel:
    """Fit a model from the ``doc_id``s in ``confirmed_toxic``, given ``prior``, the toxic fraction of all documents.

    Training uses deterministic samples of at most ``max_positives`` confirmed documents and ``max_unlabelled`` of all
    documents. Each sample is deduplicated by text and excludes rows with a null id. Texts stay on the executors: only
    the values of the ``max_features`` features most associated with the positive sample are collected. With no
    confirmed documents, or a prior of 0, nothing is classified as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, from 0 to 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sampled_ids = _sample_ids(confirmed_toxic, max_positives, True).union(
        _sample_ids(documents, max_unlabelled, False)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    sample = stage_bulk(
        texts.join(broadcast(sampled_ids), "doc_id")
        .select("is_positive", "text")
        .distinct()
    )
    positives = sample.where("is_positive")
    unlabelled = sample.where("NOT is_positive")
    n_positives = positives.count()
    n_unlabelled = unlabelled.count()
    if not n_positives:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -20.0)

    counts = (
        _document_frequencies(positives, None)
        .orderBy(desc("n"), "feature")
        .limit(_MAX_CANDIDATES)
        .toPandas()
    )
    candidates = counts["feature"].to_numpy()
    positive_counts = counts[["n", "n_dense"]].to_numpy()
    unlabelled_counts = (
        _document_frequencies(unlabelled, candidates)
        .toPandas()
        .set_index("feature")[["n", "n_dense"]]
    )
    baseline_rates = (
        unlabelled_counts.reindex(candidates, fill_value=0).to_numpy() + 1
    ) / (n_unlabelled + 2)
    scores = _score_features(positive_counts, n_positives, baseline_rates, prior).sum(
        axis=1
    )
    selected = np.argsort(-scores, kind="stable")[
        : min(max_features, np.count_nonzero(scores >= _MIN_EVIDENCE))
    ]

    features = candidates[selected]
    penalties = _PENALTY * (_MIN_EVIDENCE / scores[selected]) ** 2
    weights, bias = fit(
        _collect_feature_matrix(positives, features),
        _collect_feature_matrix(unlabelled, features),
        prior,
        penalties,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _sample_ids(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
    ids = df.select("doc_id").dropna().withColumn("is_positive", lit(is_positive))
    return ids.orderBy(xxhash64("doc_id", "is_positive"), "doc_id").limit(size)


def _extract_features(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenised texts and parallel arrays of vocabulary indices and feature hashes, ordered by index."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_string())
    )
    hasher = StringHasher(
        pc.utf8_lower(pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION))
    )
    stems = (
        hasher.beginnings(np.minimum(hasher.lengths, size)) for size in _STEM_BYTES
    )
    has_feature = hasher.lengths[:, None] > [0, *_STEM_BYTES]
    return (
        words,
        np.nonzero(has_feature)[0],
        np.column_stack([mix64(hasher.whole()), *stems])[has_feature].view(np.int64),
    )


def _count_features(
    words: TokenizedTexts, word_indices: np.ndarray, columns: np.ndarray
) -> SparseMatrix:
    """Count features per text. The parallel arrays ``word_indices`` and ``columns`` map words to feature columns."""
    features_per_word = np.bincount(word_indices, minlength=len(words.vocabulary))
    token_indices = np.flatnonzero(features_per_word[words.codes])
    codes = words.codes[token_indices]
    entries = np.repeat(
        counts_to_offsets(features_per_word)[codes], features_per_word[codes]
    ) + segment_positions(features_per_word[codes])
    text_indices = np.repeat(
        segment_ids(words.counts)[token_indices], features_per_word[codes]
    )
    rows, columns, cell_indices = distinct_pairs(text_indices, columns[entries])
    return SparseMatrix(rows, columns, np.bincount(cell_indices), len(words.counts))


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray | pd.Index
) -> SparseMatrix:
    words, word_indices, hashes = _extract_features(texts)
    columns = (
        features if isinstance(features, pd.Index) else pd.Index(features)
    ).get_indexer(hashes)
    counts = _count_features(words, word_indices[columns >= 0], columns[columns >= 0])
    return counts._replace(
        values=np.log1p(
            100 * counts.values / (words.counts[counts.rows] + _LENGTH_SMOOTHING_WORDS)
        )
    )


def _document_frequencies(texts: DataFrame, features: np.ndarray | None) -> DataFrame:
    """Count the texts that contain each feature (``n``) and those in which it is dense (``n_dense``).

    If ``features`` is None, return every feature that occurs in at least two texts.
    """
    feature_index = None if features is None else pd.Index(features)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            batch_features = (
                pd.Index(np.unique(_extract_features(batch["text"])[2]))
                if feature_index is None
                else feature_index
            )
            matrix = _build_feature_matrix(batch["text"], batch_features)
            columns, n = np.unique(matrix.columns, return_counts=True)
            n_dense = np.bincount(
                matrix.columns[matrix.values >= _DENSITY_THRESHOLD],
                minlength=len(batch_features),
            )[columns]
            yield pa.record_batch(
                {
                    "feature": batch_features.to_numpy()[columns],
                    "n": n,
                    "n_dense": n_dense,
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "feature bigint, n bigint, n_dense bigint"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("n_dense").alias("n_dense")
    )
    return counts.where("n > 1") if features is None else counts


def _score_features(
    positive_counts: np.ndarray,
    n_positives: int,
    baseline_rates: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return each feature's binomial log-likelihood ratio against the baseline, or 0 if it is too weak on its own."""
    positive_rates = positive_counts / n_positives
    log_ratio = positive_counts * np.log(positive_rates.clip(1e-12) / baseline_rates)
    log_ratio += (n_positives - positive_counts) * np.log(
        (1 - positive_rates).clip(1e-12) / (1 - baseline_rates)
    )
    return np.where(
        prior * positive_rates / baseline_rates >= prior + 0.25 * (1 - prior),
        log_ratio,
        0,
    )


def _collect_feature_matrix(texts: DataFrame, features: np.ndarray) -> SparseMatrix:
    def kernel(batch: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(batch, features)
        entries = pa.StructArray.from_arrays(
            [matrix.columns, matrix.values], ["column", "value"]
        )
        return to_list_array(
            entries, counts_to_offsets(np.bincount(matrix.rows, minlength=len(batch)))
        )

    entries = apply_arrow_kernel(
        kernel, "array<struct<column bigint, value double>>", col("text")
    )
    table = (
        texts.select(xxhash64("text").alias("order"), entries.alias("entries"))
        .toArrow()
        .sort_by("order")
    )
    rows = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in rows.flatten().flatten())
    return SparseMatrix(
        segment_ids(rows.value_lengths().to_numpy()), columns, values, len(rows)
    )
