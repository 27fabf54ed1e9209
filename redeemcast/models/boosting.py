"""Distributed training of gradient-boosted trees on a feature matrix with a 0/1 `label`.

Each pass over the examples is a Spark job that sums gradients per leaf, feature and bin. Executors
merge the histograms and select the splits, so the driver collects only a few numbers per leaf. The
sums are integers, which makes the trees independent of row order and partitioning.

The matrix is scanned three times before the first tree is built, so materialize it first.
"""

from __future__ import annotations

import json
import math
from collections import Counter, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.models.binning import Binning, fit_binning
from redeemcast.models.blocks import BinnedTree, ExampleBlock
from redeemcast.models.early_stopping import (
    EarlyStopping,
    EarlyStoppingResult,
    ValidationMonitor,
)
from redeemcast.models.examples import BinnedDataset
from redeemcast.models.growth import GrowingTree
from redeemcast.models.losses import LogisticLoss, Loss, SquaredLoss
from redeemcast.models.settings import (
    CLASSIFIER_SETTINGS,
    REGRESSOR_SETTINGS,
    BoostingSettings,
)
from redeemcast.models.trees import (
    Node,
    TreeEnsemble,
    sigmoid,
    rank_features_by_split_count,
)
from redeemcast.session import create_literal_df
from redeemcast.sources.files import Folder

_NODES, _DESCRIPTION = "nodes", "model.json"
_FINEST_BITS, _SUM_BITS = 30, 60


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class BoostedModel:
    """Fitted `trees` and their `features`. The margin is the log-odds or the regression score.

    `gains` holds the total split gain per feature. With early stopping, `replay` holds the
    validation errors, and `trees` still includes the trees trained after the best round.
    """

    trees: TreeEnsemble
    features: list[str]
    is_classifier: bool
    gains: Mapping[str, float]
    replay: EarlyStoppingResult | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_DESCRIPTION))
        nodes_df = spark.read.parquet(folder.path_of(_NODES))
        return cls(TreeEnsemble.from_nodes(nodes_df), **metadata)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to an unused path, writing the node table to the `nodes` subfolder."""
        folder = Folder(spark, path)
        metadata_fields = ("features", "is_classifier", "gains")
        self.trees.to_nodes(spark).write.parquet(folder.path_of(_NODES))
        folder.publish_text(
            _DESCRIPTION, json.dumps({key: vars(self)[key] for key in metadata_fields})
        )

    def score(self, matrix: DataFrame) -> DataFrame:
        """Replace feature columns with `prob` (classifier) or an unbounded `score` (regressor)."""
        passthrough_cols = [
            name for name in matrix.columns if name not in self.features
        ]
        margin = self.trees.margin(self.features)
        prediction = (
            sigmoid(margin).alias("prob")
            if self.is_classifier
            else margin.alias("score")
        )
        return matrix.select(*passthrough_cols, prediction)

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank the features used in splits by split count, with their share of the total gain."""
        gain_shares = (
            (name, gain / sum(self.gains.values())) for name, gain in self.gains.items()
        )
        shares_df = create_literal_df(
            spark, gain_shares, "feature_name string, gain_share double"
        )
        ranking_df = rank_features_by_split_count(self.trees.to_nodes(spark))
        return ranking_df.join(shares_df, "feature_name").orderBy(
            "importance_rank", "feature_name"
        )


def fit_classifier(
    matrix: DataFrame,
    features: Sequence[str] = STANDARD_FEATURES,
    settings: BoostingSettings = CLASSIFIER_SETTINGS,
    stop: EarlyStopping | None = None,
    margin: Column | None = None,
) -> BoostedModel:
    """Fit a classifier for the probability of `label` using logistic loss.

    The base score is the log-odds of the labels and is folded into the first tree. If the `margin`
    of an existing model is given, training continues from it and returns only the new trees.
    """
    return _fit(LogisticLoss, matrix, features, settings, stop, margin)


def fit_regressor(
    matrix: DataFrame,
    features: Sequence[str] = STANDARD_FEATURES,
    settings: BoostingSettings = REGRESSOR_SETTINGS,
    stop: EarlyStopping | None = None,
) -> BoostedModel:
    """Fit a regressor for `label` using squared error, with the label mean as the base score."""
    return _fit(SquaredLoss, matrix, features, settings, stop, None)


def count_classes(matrix: DataFrame) -> tuple[int, int]:
    """Return the positive and negative row counts. Raise ValueError if any label is not 0 or 1."""
    count_exprs = ("count_if(label = 1)", "count_if(label = 0)", "count(*)")
    positives, negatives, num_rows = matrix.selectExpr(*count_exprs).first()
    if positives + negatives < num_rows:
        raise ValueError(
            f"{num_rows - positives - negatives} rows have a label other than 0 and 1."
        )
    return positives, negatives


def _fit(
    loss: Loss,
    matrix: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    stop: EarlyStopping | None,
    margin: Column | None,
) -> BoostedModel:
    positives, negatives = count_classes(matrix)
    if not positives + negatives:
        raise NoExamplesError(
            "There are no receipts to learn from; check the folds' dates."
        )
    weighted_counts = positives * settings.positive_weight, negatives
    unit = 2.0 ** -min(
        _FINEST_BITS, _SUM_BITS - math.ceil(math.log2(sum(weighted_counts)))
    )
    base_score = loss.best_constant(*weighted_counts) if margin is None else 0.0
    base_margin = F.lit(base_score) if margin is None else margin
    binning = fit_binning(matrix, features, settings.max_bins)

    trees, gains = {}, Counter()
    with ExitStack() as stack:

        def create_dataset(df: DataFrame, num_rows: int) -> BinnedDataset:
            return stack.enter_context(
                BinnedDataset(df, binning, base_margin, num_rows, settings.partitions)
            )

        monitor = stop and ValidationMonitor(
            stop, create_dataset, has_round_zero=margin is not None
        )
        examples = create_dataset(matrix, positives + negatives)

        def get_last_round() -> int:
            return (
                min(settings.rounds, monitor.last_round) if monitor else settings.rounds
            )

        for tree, tree_gains in _grow_trees(
            examples, binning, loss, settings, unit, get_last_round
        ):
            trees[len(trees) + 1] = _unbin_tree(
                tree, binning, 0.0 if trees else base_score
            )
            gains.update(
                {
                    features[feature_idx]: gain
                    for feature_idx, gain in tree_gains.items()
                }
            )
            if monitor:
                monitor.add(tree)
    stopping_result = monitor and monitor.replay
    return BoostedModel(
        TreeEnsemble(trees),
        list(features),
        loss is LogisticLoss,
        gains,
        stopping_result,
    )


def _grow_trees(
    examples: BinnedDataset,
    binning: Binning,
    loss: Loss,
    settings: BoostingSettings,
    unit: float,
    get_last_round: Callable[[], int],
) -> Iterator[tuple[BinnedTree, Counter[int]]]:
    """Yield each finished tree and its gains. A tree starts only once its round is sure to run."""
    growing, num_started = deque(), 0
    while growing or num_started < get_last_round():
        if num_started < get_last_round() and len(growing) < settings.trees_at_once:
            growing.append(GrowingTree(num_started, binning.widths, settings))
            num_started += 1
        _deepen(growing, examples, loss, settings, unit)
        # Only the oldest tree's gradients account for all of its preceding trees.
        if not growing[0].frontier.n_open:
            tree, gains = growing.popleft().finish()
            examples.add(tree)
            yield tree, gains


def _deepen(
    growing: Sequence[GrowingTree],
    examples: BinnedDataset,
    loss: Loss,
    settings: BoostingSettings,
    unit: float,
) -> None:
    """Grow all in-progress trees by one level in a single pass over the examples."""
    frontiers = [tree.frontier for tree in growing]
    fraction = settings.row_fraction
    class_weights = np.array([1.0, settings.positive_weight])

    def build_histograms(block: ExampleBlock) -> np.ndarray:
        gradients = (
            loss.gradients(block.labels, block.margins) * class_weights[block.labels]
        )
        quantized = np.stack(
            [np.rint(gradients[0] / unit), np.ceil(gradients[1] / unit).clip(min=1)]
        )
        sampled = (
            quantized * block.drawn(frontier.draw, fraction) for frontier in frontiers
        )
        return np.hstack(list(map(block.measure, frontiers, sampled)))

    def build_reports(sums: np.ndarray) -> np.ndarray:
        sums_by_tree = _split_columns(
            sums.reshape(2, -1), [tree.size_of_sums for tree in growing]
        )
        return np.hstack(
            [
                tree.report(tree_sums, unit)
                for tree, tree_sums in zip(growing, sums_by_tree, strict=True)
            ]
        )

    reports = _split_columns(
        examples.total(build_histograms, build_reports),
        [tree.size_of_report for tree in growing],
    )
    for tree, report in zip(growing, reports, strict=True):
        tree.learn(report)


def _split_columns(columns: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    return np.hsplit(columns, np.cumsum(sizes)[:-1])


def _unbin_tree(
    tree: BinnedTree, binning: Binning, base_score: float
) -> dict[int, Node]:
    nodes = {
        node_id: Node(None, base_score + value)
        for node_id, value in tree.leaves.items()
    }
    for node_id, (feature_idx, last_bin, null_goes_left) in tree.splits.items():
        threshold = binning.threshold(feature_idx, last_bin)
        nodes[node_id] = Node(binning.features[feature_idx], threshold, null_goes_left)
    return nodes
