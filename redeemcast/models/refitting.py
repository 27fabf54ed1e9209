"""Refit the leaf values of an ensemble while keeping its splits fixed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.models.binning import Binning
from redeemcast.models.blocks import BinnedTree, ExampleBlock, Split
from redeemcast.models.boosting import count_classes
from redeemcast.models.examples import BinnedDataset
from redeemcast.models.losses import LogisticLoss
from redeemcast.models.settings import CLASSIFIER_SETTINGS, BoostingSettings
from redeemcast.models.trees import StoredEnsemble, Tree, TreeEnsemble
from redeemcast.session import materialize, materialize_as_parquet, create_literal_df
from redeemcast.sources.files import passing_folder

_REFITTED_NODES_SCHEMA = (
    "tree_no bigint, node_no bigint, feature_name string, node_value double,"
    " null_goes_left boolean, receipts bigint, cover double"
)
_CUTS_PER_BYTE = 254
_RADIX = 2.0**30


def refit_leaves(
    train_df: DataFrame,
    ensemble: StoredEnsemble,
    features: Sequence[str],
    settings: BoostingSettings = CLASSIFIER_SETTINGS,
) -> DataFrame:
    """Return the node table with refitted leaves, plus `receipts` (row count) and `cover` per node.

    Trees are refitted in order by logistic boosting on all rows, starting from a zero margin. The
    previous leaf values are ignored, and a leaf that no row reaches is set to 0. Only the learning
    rate and regularisation are used from `settings`.

    Rows are binned once per group of trees, using the trees' own thresholds as bin edges so that
    binned and raw values follow the same paths. Each tree then takes one pass over about one byte
    per feature per row.
    """
    spark = train_df.sparkSession
    df = train_df.selectExpr(*features, "label", "0D AS margin")
    node_dfs = []
    with passing_folder(spark, "refit-") as temp_dir:
        for group_idx, group in enumerate(ensemble.groups()):
            if node_dfs:
                previous_group_margin = TreeEnsemble.from_nodes(node_dfs[-1]).margin(
                    features
                )
                df = df.withColumn("margin", F.col("margin") + previous_group_margin)
            df = materialize_as_parquet(df, f"{temp_dir}/{group_idx}")
            refitted = _refit_group(df, group, features, settings)
            node_dfs.append(
                materialize(create_literal_df(spark, refitted, _REFITTED_NODES_SCHEMA))
            )
    return reduce(
        DataFrame.union, node_dfs, create_literal_df(spark, [], _REFITTED_NODES_SCHEMA)
    )


class _Thresholds:
    """Split thresholds as bin edges. A feature with too many for one byte spans several columns."""

    def __init__(self, group: TreeEnsemble, features: Sequence[str]) -> None:
        thresholds = defaultdict(list)
        for node in (node for tree in group.trees.values() for node in tree.values()):
            if node.feature in features:
                thresholds[node.feature].append(node.value)
        self._values = {name: np.unique(values) for name, values in thresholds.items()}
        # The first column is an all-null placeholder for any feature missing from the input.
        exprs = ["double(NULL)"]
        bin_edges = [np.empty(0)]
        self._first_column = {}
        for name, values in self._values.items():
            self._first_column[name] = len(bin_edges)
            for start in range(0, len(values), _CUTS_PER_BYTE):
                exprs.append(name)
                bin_edges.append(values[start : start + _CUTS_PER_BYTE])
        self.columns = {f"tested_{i}": F.expr(expr) for i, expr in enumerate(exprs)}
        self.binning = Binning(list(self.columns), bin_edges)

    def outline(self, tree: Tree) -> tuple[dict[int, Split], list[int]]:
        """Return the reachable splits and terminal nodes (leaves or missing nodes)."""
        splits, queue = {}, [1]
        for node_no in queue:
            if node_no in tree and tree[node_no].feature is not None:
                splits[node_no] = self._split(*tree[node_no])
                queue += [2 * node_no, 2 * node_no + 1]
        return splits, [node_no for node_no in queue if node_no not in splits]

    def _split(self, feature: str, threshold: float, null_goes_left: bool) -> Split:
        if feature not in self._values:
            return Split(0, 0, null_goes_left)
        col_offset, edge_idx = divmod(
            int(self._values[feature].searchsorted(threshold)), _CUTS_PER_BYTE
        )
        return Split(
            self._first_column[feature] + col_offset, edge_idx + 1, null_goes_left
        )


def _refit_group(
    df: DataFrame,
    group: TreeEnsemble,
    features: Sequence[str],
    settings: BoostingSettings,
) -> Iterator[tuple]:
    trees = sorted(group.trees.items())
    row_count = sum(count_classes(df))
    if not row_count:
        yield from (
            (tree_no, *node) for tree_no, tree in trees for node in _nodes(tree, {}, {})
        )
        return
    thresholds = _Thresholds(group, features)
    features_df = df.withColumns(thresholds.columns)
    with BinnedDataset(
        features_df, thresholds.binning, F.col("margin"), row_count
    ) as dataset:
        for tree_no, tree in trees:
            splits, terminals = thresholds.outline(tree)
            sums = _aggregate_by_terminal_node(dataset, splits, terminals)
            leaves = _compute_leaf_values(tree, sums, settings)
            dataset.add(
                BinnedTree(
                    splits, {node_no: leaves.get(node_no, 0.0) for node_no in terminals}
                )
            )
            yield from ((tree_no, *node) for node in _nodes(tree, leaves, sums))


def _aggregate_by_terminal_node(
    dataset: BinnedDataset, splits: Mapping[int, Split], terminals: Sequence[int]
) -> dict[int, tuple]:
    """Return the row count, negative gradient sum and Hessian sum per non-empty terminal node."""

    def compute_fixed_point_sums(block: ExampleBlock) -> np.ndarray:
        node_idx = block.reached(splits, terminals).astype(np.intp)
        grad, hess = LogisticLoss.gradients(block.labels, block.margins) * block.copies
        sums = [
            np.bincount(node_idx, stat, len(terminals))
            for stat in (block.copies, grad, hess)
        ]
        fraction, integer = np.modf(sums)
        remainder, frac_high = np.modf(fraction * _RADIX)
        return np.stack([integer, frac_high, np.rint(remainder * _RADIX)])

    integer, frac_high, frac_low = dataset.total(compute_fixed_point_sums).reshape(
        3, -1, len(terminals)
    )
    sums = (integer + (frac_high + frac_low / _RADIX) / _RADIX).T.tolist()
    return {
        node_no: (int(count), grad, hess)
        for node_no, (count, grad, hess) in zip(terminals, sums)
        if count
    }


def _compute_leaf_values(
    tree: Tree, sums: Mapping[int, tuple], settings: BoostingSettings
) -> dict[int, float]:
    return {
        node_no: settings.learning_rate
        * grad_sum
        / (hess_sum + settings.regularisation)
        for node_no, (_, grad_sum, hess_sum) in sums.items()
        if node_no in tree and tree[node_no].feature is None
    }


def _nodes(
    tree: Tree, leaves: Mapping[int, float], sums: Mapping[int, tuple]
) -> Iterator[tuple]:
    row_counts = defaultdict(int)
    hess_sums = defaultdict(float)
    for terminal, (count, _, hess_sum) in sorted(sums.items()):
        for ancestor in (terminal >> shift for shift in range(terminal.bit_length())):
            row_counts[ancestor] += count
            hess_sums[ancestor] += hess_sum
    for node_no, (feature, value, null_goes_left) in tree.items():
        value = leaves.get(node_no, 0.0) if feature is None else value
        yield node_no, feature, value, null_goes_left, row_counts[node_no], hess_sums[
            node_no
        ]
