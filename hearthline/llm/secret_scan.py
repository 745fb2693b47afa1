"""Detect and redact secrets: known patterns, and hard-to-guess values in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc

from hearthline.llm.arrays import to_list_array, counts_to_offsets, split_words
from hearthline.llm.execution import (
    SLICE_BYTES,
    apply_arrow_kernel,
    rebatch_by_text_size,
)
from hearthline.llm.expressions import text_or_empty
from hearthline.llm.guess_cost import MAX_WORD_LENGTH, GuessCostEstimator

# Patterns that are always reported: kind -> (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]{12,})", 16),
    "hex": ("([0-9a-f]{32,})", 32),
}
SECRET_KINDS = (*SECRET_PATTERNS, "credential")

# Contexts in which credentials appear; the last matched group captures the value.
_CREDENTIAL_NAME_PATTERN = r"pass(?:word|wort|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;&]*[^\s"',;&.]))"""
_CONTEXT_PATTERNS = (
    rf"""(?:{_CREDENTIAL_NAME_PATTERN})["']?[\x20\t]*(?::=|=>|[:=])[\x20\t]*{_CREDENTIAL_VALUE_PATTERN}""",
    rf"""(?:{_CREDENTIAL_NAME_PATTERN})\x20(?:is|was):?\x20(?=["']|[^\s0-9]{{0,32}}[0-9]){_CREDENTIAL_VALUE_PATTERN}""",
    rf"--(?:{_CREDENTIAL_NAME_PATTERN})\x20+{_CREDENTIAL_VALUE_PATTERN}",
    r"authorization[\x20\t:=\"']+(?:bearer|basic)\x20+([A-Za-z0-9+/_.=~-]+)",
    r"://[^\s:/@]+:([^\s/@]+)@",
)
# Values that only reference a secret: variables, templates, masks, function calls and lookups.
_REFERENCE_PATTERN = re.compile(
    r"\$\{|\$\(|\$[A-Z_]+$|%\w+%$|\{.*\}$|\{\{|<.*>$|\[.*\]$|[A-Za-z_][\w.]*[(\[](?:[\w.]*[)\]])?$",
    re.ASCII,
)
# Every match contains one of these, so a single linear scan of a batch filters out most texts.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_NAME_PATTERN}|authorization)|AKIA|[0-9a-f]{{32}}|://[^/@]+@"
)

# About 270 million guesses, enough to exclude dictionary words and placeholders like "your_api_key_here".
MIN_GUESS_BITS = 28.0
MASK = "[SECRET]"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "guess_bits": pa.float64(),
        "lead": pa.int32(),
    }
)


class Span(NamedTuple):
    """A secret's zero-based code point range, with ``end`` exclusive. Only ``credential`` spans have ``guess_bits``.

    A pattern match starts ``lead`` code points before its secret; for example, an assignment starts at the key name.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    lead: int = 0


def build_guess_estimator(
    documents: DataFrame, n_words: int = 50_000
) -> GuessCostEstimator:
    """Build a guess cost estimator from the ``n_words`` most frequent corpus words, breaking ties alphabetically."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 4 * SLICE_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            trimmed = pc.ascii_trim(words.vocabulary, ".,;:!?\"'()")
            is_word = pc.and_(
                pc.utf8_is_alpha(trimmed),
                pc.less_equal(pc.utf8_length(trimmed), MAX_WORD_LENGTH),
            )
            yield pa.record_batch(
                {"word": trimmed, "n": np.bincount(words.codes)}
            ).filter(is_word)

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_words, "word string, n bigint"
    )
    # Exclude strings that occur only once: they wouldn't be in an attacker's dictionary and may be the secret itself.
    word_counts = (
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    return GuessCostEstimator(
        word_counts.orderBy(desc("n"), "word")
        .limit(n_words)
        .toArrow()["word"]
        .to_pylist()
    )


def find_secrets(
    text: str, estimator: GuessCostEstimator, min_bits: float = MIN_GUESS_BITS
) -> list[Span]:
    """Return secret spans sorted by start, then in ``SECRET_KINDS`` order. Spans of different kinds may overlap."""
    spans = list(_match_secret_patterns(text))
    for start, end in sorted(
        {
            bounds
            for pattern in _CONTEXT_PATTERNS
            for bounds in _find_value_spans(f"(?i){pattern}", text)
        }
    ):
        value = text[start:end]
        if (
            not _REFERENCE_PATTERN.match(value)
            and (bits := estimator.bits(value)) >= min_bits
        ):
            spans.append(Span("credential", start, end, bits))
    return sorted(spans, key=lambda span: span.start)


def scan_secrets(
    documents: DataFrame,
    estimator: GuessCostEstimator,
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Add a ``secrets`` column listing each text's spans (see ``Span``); it is empty for a null or empty text.

    Matches of ``SECRET_PATTERNS`` are always reported. A value in a credential context is also reported as a
    ``credential`` if its guess cost is at least ``min_bits``. Rows are scanned independently, regardless of id.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        counts, spans = np.zeros(len(texts), np.int64), []
        for index, text in _find_candidate_texts(texts):
            spans += (text_spans := find_secrets(text, estimator, min_bits))
            counts[index] = len(text_spans)
        return to_list_array(pa.array(spans, _SPAN_TYPE), counts_to_offsets(counts))

    result_type = (
        "array<struct<kind string, start int, end int, guess_bits double, lead int>>"
    )
    return documents.withColumn(
        "secrets", apply_arrow_kernel(scan_batch, result_type, text_or_empty())
    )


def redact_secrets(
    documents: DataFrame,
    estimator: GuessCostEstimator,
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Replace the spans ``scan_secrets`` finds with ``MASK``, merging overlaps. Other texts and nulls are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        masked = [None] * len(texts)
        for index, text in _find_candidate_texts(texts):
            masked[index] = _mask_spans(text, find_secrets(text, estimator, min_bits))
        return pa.array(masked, pa.string())

    return documents.withColumn(
        "text",
        coalesce(apply_arrow_kernel(redact_batch, "string", text_or_empty()), "text"),
    )


def _find_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _match_secret_patterns(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield Span(kind, start, end, lead=start - match.start())


def _find_value_spans(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    unmasked_parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            unmasked_parts.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return MASK.join([*unmasked_parts, text[cursor:]])
