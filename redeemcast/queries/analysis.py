"""Descriptive queries on folds, features and redemption behaviour that do not require a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemcast.operators.folds import ALL_FOLDS, HISTORY, LABELLED_FOLDS, TRAIN
from redeemcast.plans import diagnostics, insights
from redeemcast.queries.features import fold_matrices
from redeemcast.queries.inputs import load_receipts, load_labelled_log, scoring_log


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fold's receipts, positives, and receipts with a new user, merchant or coupon."""
    log_df = load_labelled_log(spark, data_dir)
    scoring_df = scoring_log(spark, data_dir)
    return diagnostics.fold_summary(log_df, ALL_FOLDS, scoring_df)


def fold_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the leakage of future purchases into each labelled fold's history window."""
    return diagnostics.leakage_audit(load_labelled_log(spark, data_dir), LABELLED_FOLDS)


def feature_stats_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, min, max and mean of each of the 83 features per fold."""
    return diagnostics.feature_stats(fold_matrices(spark, data_dir, ALL_FOLDS))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the label and its mean per class."""
    return diagnostics.label_correlation(fold_matrices(spark, data_dir, LABELLED_FOLDS))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of each feature in the training set."""
    return diagnostics.feature_quantiles(fold_matrices(spark, data_dir, LABELLED_FOLDS))


def redemption_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, redemption rate and lag by discount type, minimum spend and distance."""
    return insights.redemption_by_offer(load_receipts(spark, data_dir))


def redemption_gap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the redemption rate within 0 to 30 days, showing how the horizon affects the label."""
    return insights.cumulative_redemption_curve(load_receipts(spark, data_dir))


def merchant_known_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's distance statistics for redemptions in the train fold's history."""
    history_df = load_labelled_log(spark, data_dir).filter(
        TRAIN.window(HISTORY).holds()
    )
    return insights.known_distance_stats(history_df)


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users each merchant reaches, per month and in total (month 0)."""
    return insights.approx_reach(load_receipts(spark, data_dir))
