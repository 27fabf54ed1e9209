"""Queries for model training, experiments and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemcast.features.catalogue import ALL_FEATURES
from redeemcast.models.boosting import fit_classifier
from redeemcast.models.trees import rank_features_by_split_count
from redeemcast.operators.folds import LABELLED_FOLDS
from redeemcast.plans import evaluation, experiments, model_upkeep, prediction
from redeemcast.plans.experiments import Holdout
from redeemcast.plans.snapshots import backfill_matrices
from redeemcast.queries.features import fold_matrices
from redeemcast.queries.inputs import (
    BACKTEST_STARTS,
    REFRESH_STARTS,
    load_labelled_log,
    load_raw_logs,
    load_stored_ensemble,
)
from redeemcast.session import materialize_as_parquet, new_scratch_path
from redeemcast.sources.predictions import read_predictions, write_predictions
from redeemcast.sources.tables import read_table


def predict_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: train on both labelled folds and write predictions for the scoring log."""
    output_dir = new_scratch_path(spark, "predictions")
    return prediction.predict_from_logs(
        *load_raw_logs(spark, data_dir), output_dir
    ).predictions


def offline_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train fold and compute the mean per-coupon AUC on the validation fold."""
    return experiments.validate_offline(_load_holdout(spark, data_dir))


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train fold, save and reload the model, then score the validation receipts."""
    return experiments.train_save_and_score(
        _load_holdout(spark, data_dir), new_scratch_path(spark, "model")
    )


def train_regressor_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation receipts with squared-error boosting, early-stopped at its best round."""
    return experiments.regress_with_early_stop(_load_holdout(spark, data_dir))


def regressor_round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regressor's validation MSE and AUC for each round until early stopping."""
    metrics_df = experiments.regressor_progress(_load_holdout(spark, data_dir))
    return metrics_df.selectExpr(
        "int(tree_no) AS round_no", "mean_squared_error", "auc", "is_best"
    )


def train_and_export_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main model and export it as a node table for the saved-tree scoring jobs."""
    labelled_df = read_table(spark, data_dir, "coupon_log")
    return prediction.train_and_export(labelled_df, new_scratch_path(spark, "trees"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main model and rank its features by split count."""
    model = fit_classifier(
        materialize_as_parquet(fold_matrices(spark, data_dir, LABELLED_FOLDS))
    )
    return model.importance(spark).drop("gain_share")


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout metric over a grid of three learning rates and three tree counts."""
    return experiments.tune(_load_holdout(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout metric of a model trained without each feature group in turn."""
    return experiments.ablate(_load_holdout(spark, data_dir))


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout metric as the feature set is halved three times, from 83 down to 11."""
    return experiments.prune(_load_holdout(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout metric per feature set, to assess the extra and middle-window features."""
    holdout = Holdout.from_log(
        load_labelled_log(spark, data_dir), features=sorted(ALL_FEATURES)
    )
    return experiments.compare_feature_sets(holdout)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled AUC on the train and validation folds after every tenth tree."""
    return experiments.learning_curve(_load_holdout(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating each fold with a model trained on earlier folds."""
    log_df = load_labelled_log(spark, data_dir)
    path = new_scratch_path(spark, "fold-matrices")
    matrices = backfill_matrices(
        log_df, BACKTEST_STARTS, path, folds_per_commit=len(BACKTEST_STARTS)
    )
    return experiments.backtest(matrices, BACKTEST_STARTS)


def rank_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored ensemble's features by split count."""
    return rank_features_by_split_count(read_table(spark, data_dir, "tree_nodes"))


def score_with_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions for the scoring log using the stored ensemble, without training."""
    ensemble = load_stored_ensemble(spark, data_dir)
    scored_df = prediction.score_with_ensemble(
        *load_raw_logs(spark, data_dir), ensemble
    )
    return read_predictions(
        spark, write_predictions(scored_df, new_scratch_path(spark, "predictions"))
    )


def explain_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the stored ensemble's score per scoring receipt with three feature contributions."""
    ensemble = load_stored_ensemble(spark, data_dir)
    return prediction.explain_with_ensemble(*load_raw_logs(spark, data_dir), ensemble)


def saved_trees_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored ensemble's validation error after each tree until early stopping."""
    ensemble = load_stored_ensemble(spark, data_dir)
    return experiments.replay_ensemble(load_labelled_log(spark, data_dir), ensemble)


def evaluate_scored_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored ensemble against the purchase reports, for known and new users."""
    reports = read_table(spark, data_dir, "log_updates")
    ensemble = load_stored_ensemble(spark, data_dir)
    return evaluation.evaluate_scored_month(
        *load_raw_logs(spark, data_dir), reports, ensemble
    )


def refit_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored ensemble's leaf values on the labelled log, keeping its splits."""
    labelled_df, nodes = (
        read_table(spark, data_dir, name) for name in ("coupon_log", "tree_nodes")
    )
    return model_upkeep.refit_ensemble(
        labelled_df, nodes, new_scratch_path(spark, "trees")
    )


def continue_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored ensemble until validation AUC plateaus and return the added trees."""
    labelled_df, nodes = (
        read_table(spark, data_dir, name) for name in ("coupon_log", "tree_nodes")
    )
    return model_upkeep.extend_ensemble(
        labelled_df, nodes, new_scratch_path(spark, "trees")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on May and June and compare with the stored ensemble on July's final outcomes."""
    table_names = ("coupon_log", "scoring_log", "log_updates", "tree_nodes")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return model_upkeep.retrain_and_promote(
        *tables, REFRESH_STARTS, new_scratch_path(spark, "trees")
    )


def _load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.from_log(load_labelled_log(spark, data_dir))
