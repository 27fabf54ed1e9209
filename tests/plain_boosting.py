"""Reference node-by-node boosting on unbinned values, used to validate the distributed learner."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from redeemcast.models.settings import BoostingSettings
from redeemcast.models.trees import Tree

Columns = Mapping[str, np.ndarray]


def collect_numeric_columns(df: DataFrame) -> Columns:
    """Collect each numeric column as a float array, converting nulls to NaN."""
    return {
        name: values.to_numpy(float)
        for name, values in df.drop("fold").toPandas().items()
    }


def compute_logistic_derivatives(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = 1 / (1 + np.exp(-margins))
    return labels - probabilities, probabilities * (1 - probabilities)


def compute_pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return (
        np.mean([np.mean(np.sign(score - negatives)) for score in positives]) / 2 + 0.5
    )


def route_rows_to_nodes(tree: Tree, columns: Columns) -> dict[int, np.ndarray]:
    """Map each reachable node ID to a boolean mask of the rows routed to it."""
    missing = np.full(len(columns["label"]), np.nan)
    masks = {1: np.ones(len(missing), bool)}
    for node_id, node in sorted(tree.items()):
        if node.feature is not None and node_id in masks:
            values = (
                missing
                if node.feature == "label"
                else columns.get(node.feature, missing)
            )
            left = np.where(np.isnan(values), node.null_goes_left, values < node.value)
            masks |= {
                2 * node_id: masks[node_id] & left,
                2 * node_id + 1: masks[node_id] & ~left,
            }
    return {node_id: mask for node_id, mask in masks.items() if node_id in tree}


def predict_tree(tree: Tree, columns: Columns) -> np.ndarray:
    node_masks = route_rows_to_nodes(tree, columns).items()
    leaf_values = (
        mask * tree[node_id].value
        for node_id, mask in node_masks
        if not tree[node_id].feature
    )
    return sum(leaf_values, np.zeros(len(columns["label"])))


def fit_predict_greedy_tree(
    features: Columns,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Fit a best-first tree with exact greedy splits and return each row's leaf value."""

    def newton_step(mask: np.ndarray) -> float:
        return neg_gradients[mask].sum() / (
            hessians[mask].sum() + settings.regularisation
        )

    def find_best_split(mask: np.ndarray, depth: int) -> tuple:
        best_gain = settings.min_gain + 1e-9
        best_children = None
        for values in features.values() if depth < settings.max_depth else ():
            for threshold in np.unique(values[~np.isnan(values)]):
                for goes_left in (values < threshold, ~(values >= threshold)):
                    children = mask & goes_left, mask & ~goes_left
                    if (
                        min(hessians[child].sum() for child in children)
                        >= settings.min_cover
                    ):
                        scores = [
                            newton_step(subset) * neg_gradients[subset].sum()
                            for subset in (*children, mask)
                        ]
                        if (gain := scores[0] + scores[1] - scores[2]) > best_gain:
                            best_gain, best_children = gain, children
        return best_gain, best_children, mask, depth

    leaves = [find_best_split(np.ones(len(neg_gradients), bool), 0)]
    while len(leaves) != settings.max_leaves and leaves[-1][1]:
        _, children, _, depth = leaves.pop()
        leaves += [find_best_split(child, depth + 1) for child in children]
        leaves.sort(key=lambda leaf: leaf[0])
    return sum(
        mask * settings.learning_rate * newton_step(mask) for _, _, mask, _ in leaves
    )
