"""Batched byte-level BPE that encodes each distinct word in a batch only once."""

from __future__ import annotations

import base64
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken

from hearthline.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
)
from hearthline.llm.tokenizer_files import read_tokenizer

# Pre-tokenisation pattern that the public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whitespace in UTF-8 begins with a control character, a space or one of these four lead bytes.
_STARTS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)


class ByteBpe:
    """BPE tokenizer backed by a tiktoken rank file.

    The id after the highest rank is the end-of-document token. Input text is never parsed for special tokens.
    """

    def __init__(self, path: str | None = None):
        self.rank_file = read_tokenizer(path, "byte_bpe_50k.tiktoken")
        self.end_id = max(map(int, self.rank_file.split()[1::2])) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's end offset.

        The pattern always splits before a space that precedes a visible character, so words split at those boundaries
        encode to the same ids in isolation, in context, or concatenated in any order.
        """
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & _STARTS_VISIBLE[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        first_word_indices = np.searchsorted(boundaries, offsets)
        tokens = self._encode_words(words.dictionary).take(words.indices)
        ends = tokens.offsets.to_numpy()[first_word_indices[1:]]
        return np.insert(
            tokens.flatten().to_numpy(), ends, self.end_id
        ), ends + np.arange(1, len(texts) + 1)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(words)
        starts = offsets[:-1]
        can_concat = (
            (np.diff(offsets) > 1)
            & (data[starts] == 0x20)
            & _STARTS_VISIBLE[data.take(starts + 1, mode="clip")]
        )
        strings = (
            chunk.tobytes().decode() for chunk in np.split(data, starts[~can_concat])
        )
        ids = np.concatenate(
            [
                self.encoding.encode_to_numpy(string, disallowed_special=())
                for string in strings
            ]
        )
        return to_list_array(
            ids.astype(self.dtype),
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets),
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        fields = self.rank_file.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.end_id, np.int64)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes
