"""Weighted MinHash signatures of word shingles (Christiani, "DartMinHash", 2020).

Each shingle's hash seeds a Poisson process of points ("darts") in the (weight, rank) plane. A dart
hits a text if it lies below the weight of its shingle in that text. Each dart is assigned to one
bucket of the signature, which keeps its lowest-ranked hit. The probability that two texts agree
in a bucket equals their weighted Jaccard similarity.

Only the first few hundred hits matter, so a signature costs O(shingles + darts), compared with
O(shingles * signature size) for classic MinHash.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# CDF of the number of darts in a unit-area cell, scaled to the 64-bit hash range.
_POISSON_CDF = np.cumsum(
    [2**64 / math.e / math.factorial(n) for n in range(16)]
).astype(np.uint64)


class Shingles(NamedTuple):
    """The sorted hashes of a text's distinct shingles, and their weights."""

    ids: np.ndarray
    weights: np.ndarray

    def similarity(self, other: Shingles) -> float:
        """Return the weighted Jaccard similarity: sum of min weights over sum of max weights."""
        indices = np.minimum(other.ids.searchsorted(self.ids), len(other.ids) - 1)
        intersection = np.minimum(self.weights, other.weights[indices])[
            other.ids[indices] == self.ids
        ].sum()
        return intersection / (self.weights.sum() + other.weights.sum() - intersection)


def extract_shingles(text: str | None, shingle_size: int) -> Shingles:
    """Extract weighted shingles of `shingle_size` lowercase words.

    A shorter text, even an empty one, yields a single shingle. A shingle that occurs n times has
    weight 1 + ln n, so a frequently repeated line counts for more without dominating the text.
    """
    words = (text or "").lower().encode().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ids = np.zeros(max(len(words) - shingle_size + 1, 1), np.uint64)
    for offset in range(min(shingle_size, len(words))):
        ids = ids * _GOLDEN_GAMMA + hashes[offset : offset + len(ids)]
    ids, counts = np.unique(ids, return_counts=True)
    return Shingles(ids, 1 + np.log(counts))


def compute_signature(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Return the top 16 bits of each `compute_dart_minhash` value, enough to compare two texts."""
    return (compute_dart_minhash(shingles, num_hashes) >> 48).astype(np.int16)


def compute_dart_minhash(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Return the unique hash of the lowest-ranked hit in each of `num_hashes` buckets."""
    max_rank = num_hashes * (math.log(num_hashes) + 3) / shingles.weights.sum()
    while True:
        levels = range(math.ceil(math.log2(shingles.weights.max() + 1)))
        hits = [_generate_dart_hits(shingles, level, max_rank) for level in levels]
        dart_hashes, ranks = map(np.concatenate, zip(*hits))
        buckets = (dart_hashes % np.uint64(num_hashes)).astype(np.intp)
        min_ranks = np.full(num_hashes, np.inf)
        np.minimum.at(min_ranks, buckets, ranks)
        if min_ranks.max() < np.inf:
            break
        max_rank *= 2
    is_min_rank = ranks == min_ranks[buckets]
    minhashes = np.empty(num_hashes, np.int64)
    minhashes[buckets[is_min_rank]] = dart_hashes[is_min_rank].view(np.int64)
    return minhashes


def _generate_dart_hits(
    shingles: Shingles, level: int, max_rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and ranks of hits below `max_rank` in one weight region of every shingle.

    Region `level` starts at weight 2^level - 1 and has height 2^level. It is divided into
    unit-area cells along the rank axis.
    """
    height = 2**level
    in_region = shingles.weights > height - 1
    ids = shingles.ids[in_region]
    coverage = (shingles.weights[in_region] + 1) / height - 1
    num_steps = math.ceil(max_rank * height)
    cell_salts = (
        np.arange(num_steps, dtype=np.uint64) + np.uint64(level << 48)
    ) * _GOLDEN_GAMMA
    cell_hashes = _splitmix64_finalize((ids[:, None] ^ cell_salts).ravel())

    dart_counts = _POISSON_CDF.searchsorted(cell_hashes)
    cell_idx = np.repeat(np.arange(len(cell_hashes)), dart_counts)
    dart_idx = dart_counts.cumsum()[cell_idx] - np.arange(len(cell_idx))
    position_bits = _splitmix64_finalize(
        cell_hashes[cell_idx] + dart_idx.astype(np.uint64) * _GOLDEN_GAMMA
    )
    shingle_idx, step_idx = np.divmod(cell_idx, num_steps)
    ranks = (step_idx + (position_bits >> 24) * 2.0**-40) / height
    is_hit = (ranks < max_rank) & (
        (position_bits & 0xFFFFFF) * 2.0**-24 < coverage[shingle_idx]
    )
    return _splitmix64_finalize(position_bits[is_hit]), ranks[is_hit]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
