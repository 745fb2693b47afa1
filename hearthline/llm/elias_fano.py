"""Compressed integer sequences with random access: fixed-width bit packing and Elias-Fano encoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hearthline.llm.arrays import counts_to_offsets

BLOCK_SIZE = 4096


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits (at most 56) of each value, padding the end so any value takes one 8-byte read."""
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    return np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))


def read_bits(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    unaligned_words = np.ndarray(len(packed) - 7, "<i8", packed, strides=(1,))
    bit_offsets = indices * width
    return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1


class EliasFano(NamedTuple):
    """An ascending sequence encoded in about 2 + log2(mean gap) bits per value.

    Within each block, the low bits are bit-packed and the high bits are unary-coded in a bitmap. ``lasts`` and
    ``starts`` are skip pointers that let a query decode only the blocks it needs.
    """

    data: np.ndarray
    starts: np.ndarray
    lasts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        blocks = np.split(values, range(BLOCK_SIZE, len(values), BLOCK_SIZE))
        last_values = np.array([block[-1] for block in blocks], np.int64)
        encoded = [
            _encode_block(block - base)
            for block, base in zip(blocks, [0, *last_values])
        ]
        return cls(
            np.concatenate(encoded),
            counts_to_offsets(list(map(len, encoded))),
            last_values,
            np.array(list(map(len, blocks))),
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        block_ids, values = self._decode(indices // BLOCK_SIZE)
        shifts = np.zeros(len(self.lasts), np.int64)
        shifts[block_ids] = (block_ids - np.arange(len(block_ids))) * BLOCK_SIZE
        return values[indices - shifts[indices // BLOCK_SIZE]]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and value of the first element >= each target, or of the last element if there is none."""
        targets = np.minimum(targets, self.lasts[-1])
        block_ids, values = self._decode(np.searchsorted(self.lasts, targets))
        positions = np.searchsorted(values, targets)
        return (
            block_ids[positions // BLOCK_SIZE] * BLOCK_SIZE
            + (positions & BLOCK_SIZE - 1),
            values[positions],
        )

    def _decode(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct_ids = np.flatnonzero(np.bincount(block_ids))
        return distinct_ids, np.concatenate(
            [np.zeros(0, np.int64), *map(self._decode_block, distinct_ids.tolist())]
        )

    def _decode_block(self, block_id: int) -> np.ndarray:
        base = int(self.lasts[block_id - 1]) if block_id else 0
        size = int(self.sizes[block_id])
        width = _low_bit_width(int(self.lasts[block_id]) - base, size)
        encoded = self.data[self.starts[block_id] : self.starts[block_id + 1]]
        indices = np.arange(size)
        set_bit_positions = np.flatnonzero(
            np.unpackbits(encoded[(size * width + 7) // 8 + 8 :]).view(bool)
        )
        return base + (
            (set_bit_positions - indices) << width | read_bits(encoded, width, indices)
        )


def _low_bit_width(max_value: int, size: int) -> int:
    return min(max((max_value // size).bit_length() - 1, 0), 56)


def _encode_block(values: np.ndarray) -> np.ndarray:
    width = _low_bit_width(int(values[-1]), len(values))
    set_bit_positions = (values >> width) + np.arange(len(values))
    high_bits = np.zeros(set_bit_positions[-1] + 1, bool)
    high_bits[set_bit_positions] = True
    return np.append(pack_bits(values, width), np.packbits(high_bits))
