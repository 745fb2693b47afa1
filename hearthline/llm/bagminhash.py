"""BagMinHash (Ertl, 2018): signatures that estimate the weighted Jaccard similarity of bags (multisets).

An element of weight *w* covers weight levels 1 to *w*. Each level generates a Poisson process, seeded by the element
and the level. Each arrival is assigned to a random signature slot, which keeps its minimum arrival time. Two bags
match in a slot if and only if the earliest arrival in their union comes from a level they share. The probability of
that is their weighted Jaccard similarity. Weights here are counts, so unit-spaced levels add no discretisation error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.arrays import (
    GOLDEN_GAMMA,
    StringHasher,
    to_list_array,
    mix64,
    counts_to_offsets,
    segment_ids,
    segment_positions,
    prefix_sums,
    split_words,
)


class Bags(NamedTuple):
    """Non-empty bags stored contiguously, each with its distinct elements in ascending order."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        return np.diff(counts_to_offsets(self.weights)[self.offsets])

    def digests(self, salt: int) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        hashes = mix64(
            self.elements + mix64((self.weights << 8 | salt).view(np.uint64))
        )
        return np.diff(prefix_sums(hashes)[self.offsets]).view(np.int64)

    def parities(self, bits_per_weight: int) -> pa.Array:
        """Return each bag's parity bitmap as 64-bit words (Sandes et al., 2020).

        A bit is set if the total weight hashed to it is odd, so the Hamming distance between two bitmaps is a lower
        bound on the weight by which their bags differ. Bitmap length grows with the bag in powers of two, so a longer
        bitmap can be XOR-folded to the length of a shorter one.
        """
        n_words = 1 << np.frexp((bits_per_weight * self.totals() - 1) // 64)[1].astype(
            np.int64
        )
        word_offsets = counts_to_offsets(n_words)
        bag_ids = segment_ids(np.diff(self.offsets))
        bit_indices = 64 * word_offsets[bag_ids] + (
            self.elements.view(np.int64) & 64 * n_words[bag_ids] - 1
        )
        words = np.zeros(word_offsets[-1], np.int64)
        np.bitwise_xor.at(
            words, bit_indices >> 6, (self.weights & 1) << (bit_indices & 63)
        )
        return to_list_array(words, word_offsets)

    def similarity(self, left_id: int, right_id: int) -> float:
        """Return the weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
        left, right = (
            slice(*self.offsets[bag_id : bag_id + 2]) for bag_id in (left_id, right_id)
        )
        match_idx = np.searchsorted(self.elements[right], self.elements[left]).clip(
            max=right.stop - right.start - 1
        )
        min_weights = np.minimum(self.weights[left], self.weights[right][match_idx])
        intersection = min_weights[
            self.elements[left] == self.elements[right][match_idx]
        ].sum()
        return intersection / (
            self.weights[left].sum() + self.weights[right].sum() - intersection
        )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Hash and count each text's lowercased ``width``-word shingles. A shorter or empty text yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    hashes = StringHasher(words.vocabulary).whole()[words.codes]
    padded[np.arange(len(hashes)) + width * segment_ids(words.counts)] = hashes
    windows = padded[:-width]
    for shift in range(1, width):
        windows = windows * GOLDEN_GAMMA + padded[shift : shift - width]

    counts = np.maximum(words.counts - width + 1, 1)
    shingles = mix64(
        windows[
            np.repeat(counts_to_offsets(words.counts + width)[:-1], counts)
            + segment_positions(counts)
        ]
    )
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    return Bags(
        shingles[starts[:-1]], np.diff(starts), np.searchsorted(starts, offsets)
    )


def compute_signatures(bags: Bags, n_hashes: int) -> np.ndarray:
    """Return a signature matrix with one row of ``n_hashes`` hashes per bag.

    An arrival later than a signature's maximum cannot change it. Arrivals are therefore sampled only up to a time
    horizon that fills most signatures, and the horizon is doubled for the rest. Apart from one draw per element, the
    cost depends on ``n_hashes`` and is nearly independent of the weights.
    """
    bag_ids = segment_ids(np.diff(bags.offsets))
    horizons = n_hashes * (np.log(n_hashes) + 2) / bags.totals()
    min_times = np.full((len(horizons), n_hashes), np.inf)
    pending = np.arange(len(bag_ids))
    while len(pending):
        indices, seeds, times = _sample_first_arrivals(
            bags.elements[pending], bags.weights[pending], horizons[bag_ids[pending]]
        )
        _update_signatures(min_times, bag_ids[pending[indices]], seeds, times, horizons)
        pending = np.flatnonzero((min_times.max(axis=1) > horizons)[bag_ids])
        horizons = horizons * 2
    return mix64(min_times.view(np.uint64))


def _sample_first_arrivals(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival time of each weight level with an arrival within the horizon.

    Levels ``low + 1`` to ``high`` form one Poisson process with rate ``high - low``, starting from the ranges between
    powers of two. Each range is repeatedly bisected: a random bit assigns its first arrival to one half, and the other
    half restarts from that time. Halves beyond the horizon or above the element's weight are pruned.
    """

    def derive_seeds(
        indices: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return mix64(elements[indices] + (low + high).view(np.uint64) * GOLDEN_GAMMA)

    n_ranges = np.frexp(weights - 1)[1] + 1
    indices, high = segment_ids(n_ranges), 1 << segment_positions(n_ranges)
    low = high >> 1
    seeds = derive_seeds(indices, low, high)
    times = _sample_exponential(seeds) / (high - low)
    arrivals = []
    while len(indices):
        is_active = (times <= horizons[indices]) & (low < weights[indices])
        leaves = np.flatnonzero(is_active & (high - low == 1))
        to_split = np.flatnonzero(is_active & (high - low > 1))
        arrivals.append((indices[leaves], mix64(seeds[leaves]), times[leaves]))
        mid = (low[to_split] + high[to_split]) // 2
        random_bits = mix64(seeds[to_split]) & np.uint64(1)
        indices, low, high = (
            np.tile(indices[to_split], 2),
            np.append(low[to_split], mid),
            np.append(mid, high[to_split]),
        )
        seeds = derive_seeds(indices, low, high)
        times = np.tile(times[to_split], 2) + np.append(
            random_bits, 1 - random_bits
        ) * _sample_exponential(seeds) / (high - low)
    return [np.concatenate(column) for column in zip(*arrivals)]


def _update_signatures(
    min_times: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    start_times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Update ``min_times`` in place with each level's arrivals up to the horizon, in batches that double in size."""
    n_hashes, batch_size = min_times.shape[1], 1
    while len(bag_ids):
        draws = mix64(
            seeds
            + np.arange(batch_size, 2 * batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        times = np.cumsum(np.vstack((start_times, _sample_exponential(draws))), axis=0)
        slots = bag_ids * n_hashes + (mix64(draws) % np.uint64(n_hashes)).view(np.int64)
        np.minimum.at(min_times.reshape(-1), slots.ravel(), times[:-1].ravel())
        is_active = times[-1] <= horizons[bag_ids]
        bag_ids = bag_ids[is_active]
        seeds = seeds[is_active]
        start_times = times[-1][is_active]
        batch_size = 2 * batch_size


def _sample_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert uniform uint64 draws to exponential samples with mean 1."""
    return -np.log(((draws >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
