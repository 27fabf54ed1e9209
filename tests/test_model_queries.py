"""Tests for the built-in training queries on holdout data. Most use small ensembles for speed."""

from __future__ import annotations

from dataclasses import replace

import pytest

from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.models import boosting
from redeemcast.models.trees import StoredEnsemble, sigmoid
from redeemcast.operators.auc import roc_auc
from redeemcast.operators.folds import LABELLED_FOLDS
from redeemcast.queries import features
from redeemcast.queries.registry import QUERIES
from redeemcast.session import materialize


@pytest.fixture
def short_ensembles(monkeypatch) -> None:
    original_fit = boosting._fit

    def fit_two_trees(loss, matrix_df, feature_names, settings, *args):
        return original_fit(
            loss, matrix_df, feature_names, replace(settings, rounds=2), *args
        )

    monkeypatch.setattr(boosting, "_fit", fit_two_trees)


@pytest.mark.parametrize(
    ("name", "rows", "metric"),
    [
        ("offline_validation", 1, "mean_auc"),
        ("rolling_backtest", 2, "mean_auc"),
        ("compare_feature_sets", 4, "mean_auc"),
        ("feature_group_ablation", 5, "mean_auc"),
        ("prune_features", 157, "mean_auc"),
        ("learning_curve", 2, "auc"),
    ],
)
@pytest.mark.usefixtures("short_ensembles")
def test_experiment_models_beat_random_baseline(spark, medium_dir, name, rows, metric):
    aucs = [row[metric] for row in QUERIES[name](spark, medium_dir).collect()]
    assert len(aucs) == rows
    assert 0.6 < min(aucs) <= max(aucs) < 0.9


@pytest.mark.parametrize("name", ["train_and_score", "train_regressor_early_stop"])
@pytest.mark.usefixtures("short_ensembles")
def test_scores_cover_all_holdout_receipts_and_beat_random_baseline(
    spark, medium_dir, name
):
    scored_df = QUERIES[name](spark, medium_dir).withColumnRenamed("score", "prob")
    metrics = roc_auc(scored_df.selectExpr("*", "'validate' AS fold"), ["fold"]).first()
    holdout_df = features.finalize_matrix(spark, medium_dir).filter("fold = 'validate'")
    assert metrics.positives + metrics.negatives == holdout_df.count()
    assert 0.7 < metrics.auc < 0.9


def test_tuning_with_default_settings_yields_nine_distinct_aucs_in_range(
    spark, medium_dir
):
    aucs = [
        row.mean_auc for row in QUERIES["tune_boosting"](spark, medium_dir).collect()
    ]
    assert len(set(aucs)) == 9
    assert min(aucs) >= 0.62 and 0.66 <= max(aucs) <= 0.9


def test_regressor_best_round_beats_constant_baseline(spark, medium_dir):
    round_metrics = QUERIES["regressor_round_metrics"](spark, medium_dir).collect()
    (best_round,) = (row for row in round_metrics if row.is_best)
    assert [row.round_no for row in round_metrics] == list(
        range(1, min(best_round.round_no + 5, 20) + 1)
    )
    assert all(0.65 < row.auc < 0.9 for row in round_metrics) and best_round.auc >= 0.7
    holdout_df = features.finalize_matrix(spark, medium_dir).filter("fold = 'validate'")
    assert (
        best_round.mean_squared_error
        < holdout_df.selectExpr("var_pop(label)").first()[0]
    )


def test_exported_trees_are_well_formed_and_fit_training_data(spark, medium_dir):
    nodes_df = QUERIES["train_and_export_trees"](spark, medium_dir)
    feature_by_node = {
        (row.tree_no, row.node_no): row.feature_name for row in nodes_df.collect()
    }
    split_nodes = [node_key for node_key, feature in feature_by_node.items() if feature]
    child_nodes = {
        (tree_no, 2 * node_no + side)
        for tree_no, node_no in split_nodes
        for side in (0, 1)
    }
    assert feature_by_node.keys() == child_nodes | {
        (tree_no, 1) for tree_no in range(1, 101)
    }
    assert max(node_no for _, node_no in feature_by_node) <= 63

    matrix_df = features.fold_matrices(spark, medium_dir, LABELLED_FOLDS)
    margins_df = StoredEnsemble(nodes_df).with_margin(matrix_df, STANDARD_FEATURES)
    scored_df = materialize(
        margins_df.select("label", sigmoid(margins_df.margin).alias("prob"))
    )
    assert (
        0.76
        < roc_auc(scored_df.selectExpr("*", "'all' AS fold"), ["fold"]).first().auc
        < 0.95
    )
    assert abs(scored_df.selectExpr("avg(prob - label)").first()[0]) < 0.03


def test_feature_importance_is_ranked_by_split_count(
    spark, awkward_dir, short_ensembles
):
    ranking = QUERIES["feature_importance"](spark, awkward_dir).collect()
    assert ranking
    for _, split_count, rank in ranking:
        assert rank == 1 + sum(other.importance > split_count for other in ranking)
