"""Tests for attributing a stored ensemble's margin to individual features."""

from __future__ import annotations

from redeemcast.models.explanations import top_feature_effects, with_feature_effects
from redeemcast.models.trees import Node, StoredEnsemble, TreeEnsemble
from redeemcast.session import create_literal_df
from tests.comparison import assert_same_rows

# Tree 1 is missing node 7, and tree 3 splits on a feature that is not in the input.
TREES = {
    1: {
        1: Node("x", 1.0, True),
        2: Node(None, -2.0),
        3: Node("y", 1.0),
        6: Node(None, 8.0),
    },
    2: {1: Node("y", 1.0), 2: Node(None, 1.0), 3: Node(None, 3.0)},
    3: {1: Node("unknown", 0.0), 2: Node(None, 50.0), 3: Node(None, 0.5)},
}


def test_feature_effects_match_hand_computed_values_for_any_group_size(spark):
    input_df = create_literal_df(
        spark, [(0, 0), (None, 1), (1, 0), (1, None)], "x int, y int"
    )
    expected = [
        (0, 0, -0.5, 3.5, -3.0, -1.0, ["x", "y", "a"]),
        (None, 1, 1.5, 3.5, -3.0, 1.0, ["x", "y", "a"]),
        (1, 0, 9.5, 3.5, 3.0, 3.0, ["x", "y", "a"]),
        (1, None, 3.5, 3.5, 3.0, -3.0, ["x", "y", "a"]),
    ]
    features = ["y", "x", "b", "a"]
    for nodes_per_group in (1, 100):
        ensemble = StoredEnsemble(TreeEnsemble(TREES).to_nodes(spark), nodes_per_group)
        explanations_df = with_feature_effects(input_df, ensemble, features)
        numeric_cols = ("x", "y", "margin", "baseline", "effect_of_x", "effect_of_y")
        result_df = explanations_df.select(
            *numeric_cols, top_feature_effects(features, 3).feature
        )
        assert_same_rows(result_df.collect(), expected)
