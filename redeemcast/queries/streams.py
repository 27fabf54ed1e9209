"""Queries that run the streaming jobs until all currently available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemcast.queries.inputs import load_stored_ensemble
from redeemcast.session import new_scratch_path
from redeemcast.sources.tables import read_table, stream_table
from redeemcast.streaming.activity import MerchantDaily, SameDayRepeats, UserActivity
from redeemcast.streaming.outcomes import LabelReceipts, MonitorAuc
from redeemcast.streaming.scoring import AttachHistory, RescoreMonth


def stream_merchant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily receipt, coupon mix and redemption counts per merchant, including late data."""
    job = MerchantDaily(spark, new_scratch_path(spark, "merchant-daily"))
    return job.catch_up(stream_table(spark, data_dir, "coupon_log"))


def stream_same_day_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who received the same coupon more than once in a day."""
    job = SameDayRepeats(spark, new_scratch_path(spark, "same-day-repeats"))
    return job.catch_up(stream_table(spark, data_dir, "coupon_log"))


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's month-to-date profile for the scoring month."""
    job = UserActivity(spark, new_scratch_path(spark, "user-activity"))
    return job.catch_up(stream_table(spark, data_dir, "scoring_log"))


def stream_attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming scoring receipts with the 42 history features from the labelled log."""
    labelled_df = read_table(spark, data_dir, "coupon_log")
    job = AttachHistory(spark, new_scratch_path(spark, "attach-history"), labelled_df)
    return job.catch_up(stream_table(spark, data_dir, "scoring_log"))


def stream_rescore_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the month's predictions as new receipts change the features of earlier ones."""
    labelled_df = read_table(spark, data_dir, "coupon_log")
    ensemble = load_stored_ensemble(spark, data_dir)
    job = RescoreMonth(
        spark, new_scratch_path(spark, "rescore-month"), labelled_df, ensemble
    )
    return job.catch_up(stream_table(spark, data_dir, "scoring_log"))


def stream_label_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each streamed scoring receipt using its latest report from the purchase stream."""
    job = LabelReceipts(spark, new_scratch_path(spark, "label-receipts"))
    return job.catch_up(
        stream_table(spark, data_dir, "scoring_log"),
        stream_table(spark, data_dir, "log_updates"),
    )


def stream_mean_coupon_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean per-coupon AUC over all scores received so far."""
    job = MonitorAuc(spark, new_scratch_path(spark, "monitor-auc"))
    return job.catch_up(stream_table(spark, data_dir, "holdout_scores"))
