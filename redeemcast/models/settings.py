"""Hyperparameters for gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

# Node numbers double with each level and must fit in a 64-bit integer.
MAX_TREE_DEPTH = 62


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The same data and settings produce the same trees on any cluster.

    For each node, G is the sum of negative gradients (label minus prediction) over its rows and H,
    its cover, is the sum of Hessians. A leaf value is `learning_rate` * G / (H + `regularisation`).

    Attributes:
        max_leaves: if set, trees grow leaf-wise (highest gain first) up to this many leaves.
        row_fraction, rounds_per_draw: row subsampling rate, and number of trees sharing a sample.
        tree_feature_fraction: fraction of features sampled for each tree.
        level_feature_fraction: fraction of the tree's features sampled for each level.
        min_cover: minimum Hessian sum required in each child of a split.
        min_gain: minimum increase in the sum of G^2 / (H + `regularisation`) required to split.
        positive_weight: weight of the positive class. Values other than 1 bias the probabilities.
        max_bins: maximum number of bins per feature.
        trees_at_once: number of trees pipelined in a pass over the data, each one level behind the
            previous tree. Upper splits are then chosen before the preceding trees are finished,
            but leaf values never are. With 1, trees are built sequentially at one pass per level.
        partitions: number of data partitions, by default based on row count. Does not affect trees.
    """

    rounds: int = 100
    learning_rate: float = 0.05
    max_depth: int = 5
    max_leaves: int | None = None
    row_fraction: float = 0.9
    rounds_per_draw: int = 1
    tree_feature_fraction: float = 0.7
    level_feature_fraction: float = 0.7
    regularisation: float = 1.0
    min_cover: float = 1.0
    min_gain: float = 0.0
    positive_weight: float = 1.0
    max_bins: int = 64
    trees_at_once: int = 5
    seed: int = 2016
    partitions: int | None = None

    def __post_init__(self) -> None:
        fractions = (
            self.row_fraction,
            self.tree_feature_fraction,
            self.level_feature_fraction,
        )
        counts = (
            self.rounds,
            self.rounds_per_draw,
            self.trees_at_once,
            self.max_leaves or 1,
        )
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError("Fractions of rows and features lie above 0 and up to 1.")
        if min(counts) < 1 or not 1 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"Counts start at 1, and trees are at most {MAX_TREE_DEPTH} levels deep."
            )
        if self.positive_weight <= 0 or min(self.regularisation, self.min_gain) < 0:
            raise ValueError(
                "A weight is positive, and regularisation and gain are not negative."
            )


CLASSIFIER_SETTINGS = BoostingSettings()
REGRESSOR_SETTINGS = BoostingSettings(
    rounds=20,
    max_depth=MAX_TREE_DEPTH,
    max_leaves=31,
    row_fraction=0.8,
    rounds_per_draw=5,
    tree_feature_fraction=0.9,
    level_feature_fraction=1.0,
    regularisation=0.0,
    min_cover=20.0,
)
