"""Queries that evaluate and post-process the scores of model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemcast.operators.auc import approx_roc_auc
from redeemcast.plans import evaluation, rescaling
from redeemcast.plans.evaluation import RUN_KEYS
from redeemcast.queries.inputs import load_run_scores
from redeemcast.session import materialize, new_scratch_path
from redeemcast.sources.predictions import write_predictions


def auc_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC per run and coupon, for coupons with both positive and negative labels."""
    return evaluation.coupon_aucs(load_run_scores(spark, data_dir), RUN_KEYS)


def mean_coupon_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's primary metric: the unweighted mean of its per-coupon AUCs."""
    auc_df = evaluation.mean_coupon_auc(load_run_scores(spark, data_dir), RUN_KEYS)
    return auc_df.drop("receipts", "positives")


def coupon_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for each run's mean coupon AUC, to tell gains from noise."""
    return evaluation.coupon_auc_interval(load_run_scores(spark, data_dir))


def pooled_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact AUC and mean squared error, pooled over all its receipts."""
    return evaluation.pooled_metrics(load_run_scores(spark, data_dir))


def approx_pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's pooled AUC to within 0.002, using sketches to avoid a sort."""
    return approx_roc_auc(load_run_scores(spark, data_dir), RUN_KEYS)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every pair of runs per coupon, for model selection."""
    return evaluation.compare_runs(load_run_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration as the observed redemption rate in ten score bins."""
    return evaluation.calibration(load_run_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotonically calibrate each run's scores into probabilities that match its outcomes."""
    return rescaling.calibrate_scores(load_run_scores(spark, data_dir))


def blend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all runs by each receipt's rank within its coupon and write one prediction file."""
    blended_df = materialize(rescaling.blend_runs(load_run_scores(spark, data_dir)))
    write_predictions(
        blended_df.withColumnRenamed("score", "prob"),
        new_scratch_path(spark, "predictions"),
    )
    return blended_df


def top_users_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users most likely to redeem each coupon, per run."""
    return evaluation.target_list(load_run_scores(spark, data_dir))
