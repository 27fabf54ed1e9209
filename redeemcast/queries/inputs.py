"""Input loaders and date schedules shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redeemcast.models.trees import StoredEnsemble
from redeemcast.operators.cleaning import clean_and_label, extract_receipts
from redeemcast.plans.snapshots import every
from redeemcast.sources.tables import read_table

BACKTEST_STARTS = every(31, first=date(2016, 3, 16), count=3)
REFRESH_STARTS = every(31, first=date(2016, 4, 30), count=3)
SNAPSHOT_DATES = every(15, first=date(2016, 3, 16), count=8)


def load_raw_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw labelled and scoring logs."""
    return read_table(spark, data_dir, "coupon_log"), read_table(
        spark, data_dir, "scoring_log"
    )


def load_labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and preprocess the labelled log."""
    return clean_and_label(read_table(spark, data_dir, "coupon_log"))


def scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and preprocess the scoring log."""
    return clean_and_label(read_table(spark, data_dir, "scoring_log"))


def load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and preprocess all receipts in the labelled log."""
    return extract_receipts(read_table(spark, data_dir, "coupon_log"))


def load_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout scores and outcomes for all model runs."""
    return read_table(spark, data_dir, "holdout_scores")


def load_stored_ensemble(spark: SparkSession, data_dir: str) -> StoredEnsemble:
    """Load the pretrained tree ensemble from its node table."""
    return StoredEnsemble(read_table(spark, data_dir, "tree_nodes"))
