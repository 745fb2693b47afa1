"""Subword sampling over a SentencePiece vocabulary, using forward filtering and backward sampling (Kudo, 2018).

The lattice has a node after every byte and an edge for every matching piece. Texts are first split at byte boundaries
that no piece can span, so the forward pass runs once per distinct segment in a batch, and all occurrences of a segment
are sampled together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from hearthline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    mix64,
    counts_to_offsets,
    segment_ids,
    segment_positions,
)
from hearthline.llm.tokenizer_files import read_tokenizer

# Probabilities are compared as fixed-point integers of this width, so their sums don't depend on the rest of the batch.
_RANDOM_BITS = 32


class _Lattice(NamedTuple):
    """Lattice edges grouped by target node, longest first. Nodes are ordered by depth within their segment."""

    last_nodes: np.ndarray
    depth_starts: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray


class PieceModel:
    """The vocabulary and log-probabilities of a SentencePiece model with byte fallback.

    Unigram scores are used directly. BPE scores are only ranks, so those pieces are assigned Zipfian probabilities.
    Texts are not normalised, and a literal U+2581 is encoded with byte fallback, which keeps decoding lossless.
    """

    def __init__(self, path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer(path, "piece_bpe_32k.model")
        )
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        self.spellings = pa.array(
            _get_piece_bytes(model, normal_ids, self.byte_ids), pa.large_binary()
        )
        self.log_probabilities = _log_probabilities(model, normal_ids)
        self._sizes = pc.binary_length(self.spellings).to_numpy()

        transitions: dict[int, int] = {}
        piece_by_state = {}
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for piece, piece_bytes in zip(
            normal_ids, self.spellings.take(normal_ids).to_pylist()
        ):
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece
            for pair in zip(piece_bytes, piece_bytes[1:]):
                self._spanned[pair] = True
        self._trie = pd.Index(list(transitions), np.int64)
        self._piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample piece ids for each text, weighting each segmentation by its probability to the power ``alpha``.

        Each draw depends only on the text, its seed and the byte position. Non-empty texts get a leading space.
        """
        data, offsets = to_byte_buffer(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], 0x20)
        offsets = offsets + counts_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        lattice = self._lattice(segments.dictionary)
        edge_cdf = _filter_forward(
            lattice, alpha * self.log_probabilities[lattice.pieces]
        )

        text_seeds = (
            mix64(seeds.view(np.uint64)) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        )
        segment_seeds = np.repeat(
            text_seeds, np.diff(np.searchsorted(boundaries, offsets))
        )
        node = lattice.last_nodes[segments.indices.to_numpy()]
        end = boundaries[1:]
        sampled_ids = np.full(len(data), -1, np.int32)
        while len(node):
            draw = (
                mix64(segment_seeds + end.view(np.uint64) * GOLDEN_GAMMA)
                >> np.uint64(64 - _RANDOM_BITS)
            ).view(np.int64)
            edge = lattice.first_edges[node]
            pending = np.flatnonzero(draw >= edge_cdf[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draw[pending] >= edge_cdf[edge[pending]]]
            piece = lattice.pieces[edge]
            node = lattice.sources[edge]
            end = end - self._sizes[piece]
            sampled_ids[end] = piece
            active = np.flatnonzero(node >= 0)
            node = node[active]
            end = end[active]
            segment_seeds = segment_seeds[active]
        starts = np.flatnonzero(sampled_ids >= 0)
        return to_list_array(sampled_ids[starts], np.searchsorted(starts, offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes. Null and control ids are skipped; out-of-range ids raise an error."""
        data, piece_offsets = to_byte_buffer(
            self.spellings.take(ids.flatten()).fill_null(b"")
        )
        decoded = to_binary_array(
            data,
            piece_offsets[
                counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _lattice(self, segments: pa.Array) -> _Lattice:
        data, offsets = to_byte_buffer(segments)
        depths = segment_positions(np.diff(offsets))
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        node_ids = np.empty_like(depth_order)
        node_ids[depth_order] = np.arange(len(data))

        matches = self._matches(data, np.append(depths > 0, False))
        targets = [node_ids[starts + size - 1] for size, starts, _ in matches]
        first_edges = counts_to_offsets(
            np.bincount(np.concatenate(targets), minlength=len(data))
        )
        pieces = np.empty(first_edges[-1], np.int32)
        sources = np.empty(first_edges[-1], np.int64)
        next_edge = first_edges[:-1].copy()
        for target, (_, starts, piece_ids) in zip(targets, matches):
            edge = next_edge[target]
            next_edge[target] = edge + 1
            pieces[edge], sources[edge] = piece_ids, np.where(
                depths[starts] > 0, node_ids[starts - 1], -1
            )
        return _Lattice(
            node_ids[offsets[1:] - 1],
            counts_to_offsets(np.bincount(depths)),
            first_edges,
            pieces,
            sources,
        )

    def _matches(
        self, data: np.ndarray, continues_segment: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return (size, start offsets, piece ids) for each piece size, longest first, then byte fallback matches."""
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        char_index = np.cumsum(is_char_start)
        is_known = np.zeros(char_index[-1] + 1, bool)
        starts = np.flatnonzero(is_char_start[:-1])
        states = np.zeros(len(starts), np.int64)
        matches = []
        size = 0
        while len(starts):
            states = self._trie.get_indexer(states << 8 | data[starts + size]) + 1
            size += 1
            pieces = self._piece_at[states]
            hits = starts[pieces >= 0]
            matches.append((size, hits, pieces[pieces >= 0]))
            is_known[
                char_index[hits[char_index[hits + size] == char_index[hits] + 1]]
            ] = True
            active = np.flatnonzero((states > 0) & continues_segment[starts + size])
            starts, states = starts[active], states[active]
        # Byte edges inside an in-vocabulary character are never sampled. They only ensure that every node has an edge.
        fallback_starts = np.flatnonzero(
            ~(is_known[char_index[:-1]] & is_char_start[1:])
        )
        return [
            *reversed(matches),
            (1, fallback_starts, self.byte_ids[data[fallback_starts]]),
        ]


def _filter_forward(lattice: _Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Run the forward pass and return the fixed-point cumulative distribution over each node's incoming edges."""
    first_edges = lattice.first_edges
    # The extra last element stays 0. It is a sentinel for the start of a segment, whose source index is -1.
    forward = np.zeros(len(first_edges))
    edge_scores = np.empty(len(log_weights))
    for start, end in zip(
        lattice.depth_starts[:-1].tolist(), lattice.depth_starts[1:].tolist()
    ):
        edges = slice(first_edges[start], first_edges[end])
        edge_scores[edges] = forward[lattice.sources[edges]] + log_weights[edges]
        forward[start:end] = np.logaddexp.reduceat(
            edge_scores[edges], first_edges[start:end] - edges.start
        )
    nodes = segment_ids(np.diff(first_edges))
    prefix_sums = counts_to_offsets(
        (np.exp(edge_scores - forward[nodes]) * (1 << _RANDOM_BITS)).astype(np.int64)
    )
    edge_cdf = prefix_sums[1:] - prefix_sums[first_edges[nodes]]
    edge_cdf[first_edges[1:] - 1] = 1 << _RANDOM_BITS
    return edge_cdf


def _get_piece_bytes(
    model: sentencepiece.SentencePieceProcessor,
    normal_ids: list[int],
    byte_ids: np.ndarray,
) -> list[bytes]:
    bytes_by_id = {
        piece: model.id_to_piece(piece).replace("▁", " ").encode()
        for piece in normal_ids
    }
    bytes_by_id |= {
        piece: bytes([byte]) for byte, piece in enumerate(byte_ids.tolist())
    }
    return [bytes_by_id.get(piece, b"") for piece in range(len(model))]


def _log_probabilities(
    model: sentencepiece.SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    scores = np.array(model.get_score(normal_ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(len(model), scores.min())
    log_probs[normal_ids] = scores
    return log_probs
