"""Vectorised building blocks for the kernels that run inside tasks: ragged arrays, words and hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The step of the SplitMix64 generator; ``mix`` is its output function.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they lie end to end, followed by where the last ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """For runs that lie end to end, the number of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """For runs that lie end to end, each element's place within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def distinct_pairs(
    majors: np.ndarray, minors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of numbers that fit 63 bits together, in ascending order, and which of them each pair is."""
    width = int(minors.max(initial=0)).bit_length()
    pairs, pair_of = np.unique(majors << width | minors, return_inverse=True)
    return pairs >> width, pairs & (1 << width) - 1, pair_of


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, 2, ... unsigned 64-bit values, wrapping around."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end and not copied, and the offsets of the strings in them."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class StringHasher:
    """64-bit hashes of strings and of their beginnings: the sum of one random number per byte and place."""

    def __init__(self, strings: pa.Array):
        data, offsets = to_byte_buffer(strings)
        self.lengths = np.diff(offsets)
        self._starts = offsets[:-1]
        self._sums = prefix_sums(
            mix64((segment_positions(self.lengths) << 8 | data).view(np.uint64))
        )

    def whole(self) -> np.ndarray:
        return self.beginnings(self.lengths)

    def beginnings(self, n_bytes: np.ndarray) -> np.ndarray:
        return mix64(self._sums[self._starts + n_bytes] - self._sums[self._starts])


class TokenizedTexts(NamedTuple):
    """The words of several texts: ``vocabulary[codes]`` lists them all, and ``counts`` says how many each text has."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts without nulls at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(pa.array(is_word)).dictionary_encode()
    counts = np.diff(counts_to_offsets(is_word)[parts.offsets.to_numpy()])
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)
