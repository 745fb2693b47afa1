"""The levels of an Elias-Fano trie of n-grams (Pibiri and Venturini, 2017)."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from hearthline.llm.arrays import counts_to_offsets
from hearthline.llm.elias_fano import EliasFano


class TrieLevel(NamedTuple):
    """The trie nodes at one depth, sorted by parent and word id.

    ``pointers`` holds the start offset of each parent's children. ``words`` holds a leading zero, then each child's
    word id offset by the last value before its sibling group, so the whole level is one increasing sequence.
    """

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def encode(
        cls, parents: np.ndarray, words: np.ndarray, n_parents: int
    ) -> TrieLevel:
        gaps = np.where(
            np.diff(parents, prepend=-1) > 0, words + 1, np.diff(words, prepend=0)
        )
        pointers = counts_to_offsets(np.bincount(parents, minlength=n_parents))
        return cls(
            EliasFano.encode(pointers), EliasFano.encode(counts_to_offsets(gaps))
        )

    @classmethod
    def from_arrays(cls, name: str, arrays: Mapping[str, np.ndarray]) -> TrieLevel:
        field_arrays = (
            [arrays[f"{name}.{field}.{part}"] for part in EliasFano._fields]
            for field in cls._fields
        )
        return cls(*map(EliasFano._make, field_arrays))

    def to_arrays(self, name: str) -> dict[str, np.ndarray]:
        fields = self._asdict().items()
        return {
            f"{name}.{field}.{part}": array
            for field, encoded in fields
            for part, array in encoded._asdict().items()
        }

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Find the child for each (parent, word) pair by successor search. -1 marks a missing parent or child."""
        valid_indices = np.flatnonzero(parents >= 0)
        start, end = self.pointers.at(
            np.append(parents[valid_indices], parents[valid_indices] + 1)
        ).reshape(2, -1)
        targets = self.words.at(start) + words[valid_indices] + 1
        position, value = self.words.successor(targets)
        nodes = np.full(len(parents), -1)
        nodes[valid_indices] = np.where(
            (value == targets) & (position <= end), position - 1, -1
        )
        return nodes
