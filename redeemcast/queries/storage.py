"""Jobs that maintain files and tables. Each query returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemcast.features.matrix import pack_matrix
from redeemcast.plans import snapshots
from redeemcast.plans.stored_logs import LabelledLogTable, LatestScoresTable
from redeemcast.queries.inputs import (
    BACKTEST_STARTS,
    SNAPSHOT_DATES,
    load_labelled_log,
    load_raw_logs,
    load_run_scores,
)
from redeemcast.session import new_scratch_path
from redeemcast.sources.predictions import export_runs, read_outputs
from redeemcast.sources.tables import read_table


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's scores to a timestamped, headerless CSV output and read them back."""
    output_dir = new_scratch_path(spark, "predictions")
    export_runs(load_run_scores(spark, data_dir), output_dir)
    return read_outputs(spark, output_dir)


def merge_late_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize the month: add the scored receipts to the log and merge in purchase reports."""
    log_table = LabelledLogTable(spark, new_scratch_path(spark, "labelled-log"))
    log_table.create(*load_raw_logs(spark, data_dir))
    log_table.merge(read_table(spark, data_dir, "log_updates"))
    return log_table.read()


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the model runs one at a time and return the latest score for each receipt."""
    scores_table = LatestScoresTable(spark, new_scratch_path(spark, "latest-scores"))
    scores_table.upsert_each_run(load_run_scores(spark, data_dir))
    return scores_table.read()


def roll_merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots of rolling 75-day merchant profiles at 15-day intervals."""
    path = new_scratch_path(spark, "merchant-history")
    return snapshots.roll_merchant_history(
        load_labelled_log(spark, data_dir), SNAPSHOT_DATES, path
    )


def backfill_fold_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three consecutive folds, one commit per fold, and return their packed matrices."""
    log_df = load_labelled_log(spark, data_dir)
    path = new_scratch_path(spark, "fold-matrices")
    return pack_matrix(snapshots.backfill_matrices(log_df, BACKTEST_STARTS, path))
