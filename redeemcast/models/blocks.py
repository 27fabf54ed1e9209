"""Executor-side tree traversal and gradient aggregation over blocks of binned examples."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from redeemcast.models.binning import MISSING_BIN

# With fewer rows per cell, marginalizing a joint histogram costs more than bundling saves.
_ROWS_PER_CELL = 4


class Split(NamedTuple):
    """A split on `feature`: bins up to `last_bin` go left, and nulls follow `null_goes_left`."""

    feature: int
    last_bin: int
    null_goes_left: bool


class BinnedTree(NamedTuple):
    """A fitted tree keyed by node ID, with split thresholds given as bin indices."""

    splits: Mapping[int, Split]
    leaves: Mapping[int, float]


class Frontier(NamedTuple):
    """The statistics a growing tree needs from the next pass over its sample, seeded by `draw`.

    These are gradient and hessian sums for all `leaves`, plus histograms over `features` for the
    first `n_open` leaves. `widths` holds the number of bins for each of those features.
    """

    splits: Mapping[int, Split]
    leaves: Sequence[int]
    n_open: int
    features: np.ndarray
    widths: np.ndarray
    draw: int


class ExampleBlock(NamedTuple):
    """Deduplicated columnar examples. `bins` has a row per feature; `lots` holds example hashes."""

    bins: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    lots: np.ndarray
    margins: np.ndarray

    def advanced(self, trees: Sequence[BinnedTree]) -> ExampleBlock:
        """Return a new block with the predictions of `trees` added to its margins."""
        margins = self.margins.copy()
        for splits, leaves in trees:
            margins += np.array(list(leaves.values())).take(
                self.reached(splits, list(leaves))
            )
        return self._replace(margins=margins)

    def drawn(self, seed: int, fraction: float) -> np.ndarray:
        """Return each example's sample count: `copies * fraction`, stochastically rounded."""
        hashes = self.lots.view(np.uint64) ^ np.uint64(seed)
        # SplitMix64 multipliers.
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes ^= hashes >> 30
            hashes *= np.uint64(multiplier)
        hashes >>= 40
        counts = hashes.view(np.int64) * 2.0**-24
        counts += self.copies * fraction
        return np.floor(counts, out=counts)

    def measure(self, frontier: Frontier, gradients: np.ndarray) -> np.ndarray:
        """Sum both rows of `gradients` per leaf, and then per open leaf and bin.

        Row scans dominate training cost. To reduce them, gradient and hessian are summed as one
        complex number, and features share a scan as long as their joint histogram stays small.
        """
        grad_pairs = np.ascontiguousarray(gradients.T).view(np.complex128).ravel()
        leaf_indices = self.reached(frontier.splits, frontier.leaves)
        # Closed leaves share one extra bucket, which is cheaper than filtering out their rows.
        num_buckets = min(frontier.n_open + 1, len(frontier.leaves))
        bin_counts = frontier.widths.tolist()
        max_cells = len(grad_pairs) // (_ROWS_PER_CELL * num_buckets)
        buckets = np.minimum(leaf_indices, num_buckets - 1).astype(
            np.min_scalar_type(num_buckets)
        )
        histograms = {}
        for bundle in _bundle_features(bin_counts, max_cells):
            cells, size = buckets, num_buckets
            # Start with the fewest bins so cell indices fit in one byte for as long as possible.
            for i in (sorted_bundle := sorted(bundle, key=bin_counts.__getitem__)):
                size *= bin_counts[i]
                cells = (
                    cells.astype(np.min_scalar_type(size), copy=False) * bin_counts[i]
                )
                cells += self.bins[frontier.features[i]]
            joint_hist = _sums_by(cells, grad_pairs, size)
            for i in sorted_bundle:
                joint_hist = joint_hist.reshape(num_buckets, bin_counts[i], -1)
                histograms[i], joint_hist = joint_hist.sum(axis=2), joint_hist.sum(
                    axis=1
                )
        bucket_hists = np.hstack(
            [np.empty((num_buckets, 0)), *map(histograms.get, range(len(bin_counts)))]
        )
        sums = np.append(
            _sums_by(leaf_indices, grad_pairs, len(frontier.leaves)),
            bucket_hists[: frontier.n_open],
        )
        return np.stack([sums.real, sums.imag])

    def reached(self, splits: Mapping[int, Split], leaves: Sequence[int]) -> np.ndarray:
        """Return each example's index into `leaves`. Vectorized, as per-row traversal is slower."""
        index_by_leaf = dict(
            zip(leaves, np.arange(len(leaves), dtype=np.min_scalar_type(-len(leaves))))
        )

        def traverse(node_id: int) -> np.ndarray:
            if node_id in index_by_leaf:
                return index_by_leaf[node_id]
            feature, last_bin, null_goes_left = splits[node_id]
            goes_left = self.bins[feature] <= last_bin
            if not null_goes_left:
                goes_left &= self.bins[feature] != MISSING_BIN
            left = traverse(2 * node_id)
            right = traverse(2 * node_id + 1)
            return right + goes_left.view(np.int8) * (left - right)

        return np.broadcast_to(traverse(1), self.labels.shape)


def _bundle_features(bin_counts: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    """Yield bundles of indices into `bin_counts`.

    Each takes the largest remaining feature, then as many of the smallest as fit in `max_cells`.
    """
    remaining = deque(sorted(range(len(bin_counts)), key=bin_counts.__getitem__))
    while remaining:
        bundle = [remaining.pop()]
        while (
            remaining
            and math.prod(bin_counts[i] for i in (*bundle, remaining[0])) <= max_cells
        ):
            bundle.append(remaining.popleft())
        yield bundle


def _sums_by(cells: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, cells.astype(np.intp, copy=False), values)
    return sums
