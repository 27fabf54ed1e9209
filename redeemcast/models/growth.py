"""Split finding and leaf value computation from aggregated gradient histograms.

Split gains and the default direction for missing values follow second-order boosting (Friedman,
Hastie and Tibshirani, "Additive Logistic Regression", 2000; Chen and Guestrin, 2016). Gradient sums
in this module are sums of the negative gradient, i.e. label minus prediction.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from redeemcast.models.blocks import BinnedTree, Frontier, Split
from redeemcast.models.settings import BoostingSettings

# Gains below this fraction of the parent's score are treated as rounding error.
_EPSILON = 1e-10
_ROWS, _FEATURES = 0, 1
# A split record holds the gain, three Split fields, and each child's gradient and Hessian sums.
_CHOICE_SIZE = 8


class GrowingTree:
    """A tree under construction, grown by one level per pass over the data.

    With `max_leaves` set, each pass evaluates the leaves produced by the best splits found so far.
    Deeper splits with higher gain may later replace some of those splits. The result matches
    leaf-wise (best-first) growth, but takes only as many passes as the maximum depth reached.
    """

    def __init__(
        self, number: int, bin_counts: np.ndarray, settings: BoostingSettings
    ) -> None:
        self._widths = bin_counts
        self._settings = settings
        row_rng = np.random.default_rng(
            [settings.seed, _ROWS, number // settings.rounds_per_draw]
        )
        self._draw = int(row_rng.integers(2**63))
        self._chance = np.random.default_rng([settings.seed, _FEATURES, number])
        self._features = self._part_of(
            np.arange(len(bin_counts)), settings.tree_feature_fraction
        )
        # Best split per evaluated node, or None if the node has no valid split.
        self._best: dict[int, Split | None] = {}
        self._gains: dict[int, float] = {}
        # Gradient and Hessian sums per node from the latest pass.
        self._totals: dict[int, np.ndarray] = {}
        self.frontier = self._next_frontier()

    @property
    def size_of_sums(self) -> int:
        """Number of (gradient, Hessian) pairs to aggregate for `frontier`."""
        return (
            len(self.frontier.leaves)
            + self.frontier.n_open * self.frontier.widths.sum()
        )

    @property
    def size_of_report(self) -> int:
        """Length of the array returned by `report`."""
        return 2 * len(self.frontier.leaves) + _CHOICE_SIZE * self.frontier.n_open

    def report(self, sums: np.ndarray, scale: float) -> np.ndarray:
        """Return each leaf's totals and each open leaf's best split as a flat array.

        `sums` holds fixed-point values in multiples of `scale`. The tree is not mutated, so this
        can run in the task that holds the histograms.
        """
        _, leaves, n_open, *_ = self.frontier
        totals, histograms = np.hsplit(sums, [len(leaves)])
        if not n_open:
            return np.ravel(totals.T * scale)
        best_splits = self._examine(
            histograms.reshape(2, n_open, -1), totals[:, :n_open, None], scale
        )
        return np.append(totals.T * scale, best_splits)

    def learn(self, report: np.ndarray) -> None:
        """Update node totals and best splits from a pass's `report`, then advance `frontier`."""
        splits, leaves, *_ = self.frontier
        totals, best_splits = np.split(report, [2 * len(leaves)])
        self._totals = dict(zip(leaves, totals.reshape(-1, 2)))
        for node in sorted(splits, reverse=True):
            self._totals[node] = self._totals[2 * node] + self._totals[2 * node + 1]
        for node, record in zip(leaves, best_splits.reshape(-1, _CHOICE_SIZE)):
            (gain, feature, last_bin, null_goes_left), left, right = np.split(
                record, [4, 6]
            )
            self._best[node] = None
            if gain:
                self._best[node] = Split(
                    int(feature), int(last_bin), bool(null_goes_left)
                )
                self._gains[node] = float(gain)
                self._totals |= {2 * node: left, 2 * node + 1: right}
        self.frontier = self._next_frontier()

    def finish(self) -> tuple[BinnedTree, Counter[int]]:
        """Return the final tree, built from the latest pass's totals, and its gain per feature.

        A split from an earlier pass is pruned if either child no longer meets the minimum cover.
        """
        splits = {}
        leaves = {}
        gains = Counter()
        queue = [1]
        for node in queue:
            children = [2 * node, 2 * node + 1]
            split = self.frontier.splits.get(node)
            if split and all(
                self._is_covered(self._totals[child]) for child in children
            ):
                splits[node] = split
                gains[split.feature] += self._gains[node]
                queue += children
            else:
                leaves[node] = self._settings.learning_rate * float(
                    self._step(self._totals[node])
                )
        return BinnedTree(splits, leaves), gains

    def _next_frontier(self) -> Frontier:
        splits, leaves = {}, {1}
        while len(leaves) != self._settings.max_leaves and (
            splittable := leaves & self._gains.keys()
        ):
            node = max(sorted(splittable), key=self._gains.get)
            splits[node] = self._best[node]
            leaves ^= {node, 2 * node, 2 * node + 1}
        unevaluated = leaves - self._best.keys()
        open_leaves = sorted(
            node
            for node in unevaluated
            if node.bit_length() <= self._settings.max_depth
        )
        sampled_features = self._part_of(
            self._features, self._settings.level_feature_fraction
        )
        features = sampled_features if open_leaves else sampled_features[:0]
        ordered_leaves = open_leaves + sorted(leaves.difference(open_leaves))
        return Frontier(
            splits,
            ordered_leaves,
            len(open_leaves),
            features,
            self._widths[features],
            self._draw,
        )

    def _examine(
        self, histograms: np.ndarray, totals: np.ndarray, scale: float
    ) -> np.ndarray:
        """Evaluate every threshold for each open leaf, trying missing values on both sides.

        Returns the best split record per leaf, which is all zeros if the leaf has no valid split.
        """
        _, _, n_open, features, bin_counts, _ = self.frontier
        bin_to_feature = np.repeat(np.arange(len(features)), bin_counts)
        missing_bins = (bin_counts.cumsum() - bin_counts)[bin_to_feature]
        bins = np.arange(len(bin_to_feature)) - missing_bins
        prefix_sums = histograms.cumsum(axis=2)
        missing_sums = histograms[..., missing_bins]
        sums_below = prefix_sums - prefix_sums[..., missing_bins]
        left_sums = np.dstack([sums_below, sums_below + missing_sums])
        left_sums, right_sums = left_sums * scale, (totals - left_sums) * scale

        parent_scores = self._score(totals * scale)
        gains = self._score(left_sums) + self._score(right_sums) - parent_scores
        is_valid = np.tile((bins > 0) & (bins < bin_counts[bin_to_feature] - 1), 2)
        is_valid = is_valid & self._is_covered(left_sums) & self._is_covered(right_sums)
        is_valid &= gains > self._settings.min_gain + _EPSILON * (1 + parent_scores)
        best_splits = np.zeros((n_open, _CHOICE_SIZE))
        for leaf_idx, best_idx in enumerate(
            np.where(is_valid, gains, 0).argmax(axis=1)
        ):
            null_goes_left, bin_idx = divmod(best_idx, len(bin_to_feature))
            left = left_sums[:, leaf_idx, best_idx]
            right = right_sums[:, leaf_idx, best_idx]
            if is_valid[leaf_idx, best_idx]:
                if not missing_sums[1, leaf_idx, bin_idx]:
                    # No missing values were observed, so default to the child with more cover.
                    null_goes_left = left[1] >= right[1]
                split = features[bin_to_feature[bin_idx]], bins[bin_idx], null_goes_left
                best_splits[leaf_idx] = gains[leaf_idx, best_idx], *split, *left, *right
        return best_splits

    def _step(self, totals: np.ndarray) -> np.ndarray:
        grad_sum, hess_sum = totals
        return grad_sum / np.where(
            hess_sum > 0, hess_sum + self._settings.regularisation, np.inf
        )

    def _score(self, totals: np.ndarray) -> np.ndarray:
        return totals[0] * self._step(totals)

    def _is_covered(self, totals: np.ndarray) -> np.ndarray:
        return (totals[1] > 0) & (totals[1] >= self._settings.min_cover)

    def _part_of(self, features: np.ndarray, fraction: float) -> np.ndarray:
        sample_size = max(int(fraction * len(features)), 1)
        return np.sort(self._chance.choice(features, sample_size, replace=False))
