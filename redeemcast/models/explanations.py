"""Feature attribution: decompose an ensemble's margin into per-feature effects.

A node's mean is its tree's average output over the explained rows that reach it. Each split on a
row's decision path attributes the change in that mean to the split feature. Effects depend only on
the path, so they are represented as trees and evaluated like the ensemble, without a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.models.trees import Node, StoredEnsemble, Tree, TreeEnsemble
from redeemcast.session import materialize

_COMPARISON_DECIMALS = 9

NodeMeans = Mapping[int, float]


def with_feature_effects(
    df: DataFrame, ensemble: StoredEnsemble, features: Sequence[str]
) -> DataFrame:
    """Add `margin`, `baseline` (the mean margin) and an `effect_of_<name>` column per feature.

    Each row's effects sum to `margin - baseline`. `df` only needs the features used in splits.
    """
    used_features = ensemble.tested(features)
    baseline = 0.0
    df = df.withColumns(
        dict.fromkeys(["margin", *map(_effect_column_name, used_features)], F.lit(0.0))
    )
    for group in ensemble.groups():
        df = materialize(df)
        means = _compute_node_means(group, df, used_features)
        baseline += sum(tree_means[1] for tree_means in means.values())
        trees_by_column = {
            _effect_column_name(name): _build_effect_ensemble(group, means, name)
            for name in used_features
        } | {"margin": group}
        df = df.withColumns(
            {
                name: F.col(name) + trees.margin(used_features)
                for name, trees in trees_by_column.items()
            }
        )
    zero_effects = {
        _effect_column_name(name): F.lit(0.0)
        for name in features
        if name not in used_features
    }
    return df.withColumns({**zero_effects, "baseline": F.lit(baseline)})


def top_feature_effects(features: Collection[str], top_n: int) -> Column:
    """Return the `top_n` largest effects as an array of structs with `feature` and `effect`.

    Requires the columns from `with_feature_effects`. Effects are ranked by rounded absolute value,
    so ties are broken by feature name rather than by floating-point summation order.
    """
    struct_exprs = (
        f"struct(-round(abs({_effect_column_name(name)}), {_COMPARISON_DECIMALS}) AS weakness,"
        f" '{name}' AS feature, {_effect_column_name(name)} AS effect)"
        for name in features
    )
    return F.expr(f"slice(sort_array(array({', '.join(struct_exprs)})), 1, {top_n})")


def _effect_column_name(feature: str) -> str:
    return f"effect_of_{feature}"


def _compute_node_means(
    group: TreeEnsemble, df: DataFrame, features: Collection[str]
) -> dict[int, NodeMeans]:
    """Compute each tree's mean output at every node reached by at least one row."""
    row_counts = defaultdict(Counter)
    sums = defaultdict(Counter)
    for (tree_no, node_id), count in sorted(
        group.count_walk_ends(df, features).items()
    ):
        value = group.trees[tree_no].get(node_id, Node(None, 0.0)).value
        for levels_up in range(node_id.bit_length()):
            row_counts[tree_no][node_id >> levels_up] += count
            sums[tree_no][node_id >> levels_up] += count * value
    return {
        tree_no: {
            node_id: sums[tree_no][node_id] / count for node_id, count in counts.items()
        }
        for tree_no, counts in row_counts.items()
    }


def _build_effect_ensemble(
    group: TreeEnsemble, means: Mapping[int, NodeMeans], feature: str
) -> TreeEnsemble:
    """Build an ensemble whose margin is the effect of `feature`."""
    return TreeEnsemble(
        {
            tree_no: _build_effect_tree(group.trees[tree_no], tree_means, feature)
            for tree_no, tree_means in means.items()
            if any(node.feature == feature for node in group.trees[tree_no].values())
        }
    )


def _build_effect_tree(
    tree: Tree,
    means: NodeMeans,
    feature: str,
    node_id: int = 1,
    path_effect: float = 0.0,
) -> dict[int, Node]:
    """Build a subtree whose leaves hold the feature's effect, pruned where it is constant."""
    leaf = Node(None, path_effect)
    node, descendants = tree.get(node_id, leaf), {}
    if node.feature is not None and node_id in means:
        for child_id in (2 * node_id, 2 * node_id + 1):
            contributes = node.feature == feature and child_id in means
            delta = means[child_id] - means[node_id] if contributes else 0.0
            descendants |= _build_effect_tree(
                tree, means, feature, child_id, path_effect + delta
            )
    if all(descendant == leaf for descendant in descendants.values()):
        return {node_id: leaf}
    return {node_id: node, **descendants}
