"""A keyed permutation of 0 to n - 1 without a lookup table, using a Feistel network with cycle-walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from __future__ import annotations

import hashlib

import numpy as np

from hearthline.llm.arrays import mix64

_ROUNDS = 8


class FeistelPermutation:
    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * _ROUNDS).digest(), "<u8"
        )

    def slots(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def indices(self, slots: np.ndarray) -> np.ndarray:
        """Map slots back to their original indices (the inverse of ``slots``)."""
        return self._walk(slots, self._round_keys[::-1])

    def _walk(self, inputs: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply cycle-walking: re-encrypt out-of-range results. The network's domain is at most four times ``size``."""
        values = inputs.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << self._half_bits | left
