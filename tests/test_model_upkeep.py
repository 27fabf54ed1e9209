"""Tests for refitting, extending and replacing a stored ensemble, against reference tree traversals."""

from __future__ import annotations

import numpy as np
import pytest

from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.features.matrix import build_feature_matrix
from redeemcast.models.refitting import refit_leaves
from redeemcast.models.trees import Node, StoredEnsemble, TreeEnsemble
from redeemcast.operators.folds import LABELLED_FOLDS
from redeemcast.queries import features
from redeemcast.session import create_literal_df
from redeemcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.plain_boosting import (
    collect_numeric_columns,
    compute_logistic_derivatives,
    predict_tree,
    route_rows_to_nodes,
)

ALL_TABLES = ("coupon_log", "scoring_log", "log_updates", "tree_nodes")


def tables(spark, data_dir: str, table_names=("coupon_log", "tree_nodes")) -> list:
    return [read_table(spark, data_dir, name) for name in table_names]


def predict_margins(nodes_df, columns) -> np.ndarray:
    trees = sorted(TreeEnsemble.from_nodes(nodes_df).trees.items())
    return sum(predict_tree(tree, columns) for _, tree in trees)


def compute_reference_refit(nodes_df, columns) -> list[tuple]:
    margins = np.zeros_like(columns["label"])
    expected = []
    for tree_no, tree in sorted(TreeEnsemble.from_nodes(nodes_df).trees.items()):
        residuals, hessians = compute_logistic_derivatives(columns["label"], margins)
        node_masks = route_rows_to_nodes(tree, columns)
        for node_no, node in tree.items():
            mask = node_masks.get(node_no, np.zeros(len(margins), bool))
            residual_sum = float(residuals[mask].sum())
            hessian_sum = float(hessians[mask].sum())
            if node.feature is None:
                tree[node_no] = node._replace(
                    value=0.05 * residual_sum / (hessian_sum + 1)
                )
            expected.append(
                (tree_no, node_no, *tree[node_no], int(mask.sum()), hessian_sum)
            )
        margins = margins + predict_tree(tree, columns)
    return expected


@pytest.mark.parametrize("wanted", ["true", "false"])
def test_refits_edge_case_trees_in_groups_with_or_without_rows(
    spark, awkward_dir, wanted
):
    _, nodes_df = tables(spark, awkward_dir)
    matrix_df = features.fold_matrices(spark, awkward_dir, LABELLED_FOLDS).filter(
        wanted
    )
    refitted_df = refit_leaves(
        matrix_df, StoredEnsemble(nodes_df, group_nodes=10), STANDARD_FEATURES
    )
    assert_same_rows(
        refitted_df.collect(),
        compute_reference_refit(nodes_df, collect_numeric_columns(matrix_df)),
    )


def test_single_leaf_refit_matches_hand_computed_values(spark):
    nodes_df = TreeEnsemble({1: {1: Node(None, 9.0)}}).to_nodes(spark)
    labels_df = create_literal_df(spark, [(1,), (0,), (0,), (0,)], "label int")
    (leaf,) = refit_leaves(labels_df, StoredEnsemble(nodes_df), []).collect()
    assert (leaf.node_value, leaf.receipts, leaf.cover) == (-0.025, 4, 1.0)
