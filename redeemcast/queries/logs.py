"""Queries that read, validate, clean, split and sample the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.features.catalogue import RECEIPT_FEATURES
from redeemcast.operators.cleaning import RECEIPT_COLUMNS, find_invalid_rows, union_logs
from redeemcast.operators.folds import (
    ALL_FOLDS,
    HISTORY,
    LABEL,
    LABELLED_FOLDS,
    MIDDLE,
    TRAIN,
    assign_folds,
)
from redeemcast.operators.sampling import sample_keys, sample_stored_rows
from redeemcast.plans.stored_logs import store_prepared_log
from redeemcast.queries.inputs import load_labelled_log, load_raw_logs, scoring_log
from redeemcast.session import new_scratch_path
from redeemcast.sources.csv_logs import LAYOUTS, good_rows, parse_lines
from redeemcast.sources.tables import read_table

_EVENT_COLUMNS = (*RECEIPT_COLUMNS, "date_used")


def scan_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid seven-field lines in `log_lines` into typed rows."""
    return good_rows(_read_log_lines(spark, data_dir, "labelled"), LAYOUTS["labelled"])


def scan_scoring_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid six-field lines in `log_lines` into typed rows."""
    return good_rows(_read_log_lines(spark, data_dir, "scoring"), LAYOUTS["scoring"])


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines with their file, line number and reason, for reporting upstream."""
    labelled_rejects, scoring_rejects = (
        parse_lines(_read_log_lines(spark, data_dir, layout), schema)
        .filter("reason IS NOT NULL")
        .selectExpr("file_name", "line_no", "layout", "reason", "line_text")
        for layout, schema in LAYOUTS.items()
    )
    return labelled_rejects.unionByName(scoring_rejects)


def validate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both logs that fail strict validation, once per violation."""
    return find_invalid_rows(union_logs(*load_raw_logs(spark, data_dir)))


def prepare_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs to one cleaned table with parsed dates and discounts and imputed distances."""
    prepared_df = store_prepared_log(
        *load_raw_logs(spark, data_dir), new_scratch_path(spark, "prepared-log")
    )
    return prepared_df.selectExpr(
        "source", *_EVENT_COLUMNS, *RECEIPT_FEATURES, "received_month", "used_month"
    )


def redemption_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's days from receipt to purchase and its label (redeemed within 15 days)."""
    return load_labelled_log(spark, data_dir).selectExpr(
        *_EVENT_COLUMNS, "gap_days", "label"
    )


def date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts in the train fold's 75-day history window, using predicate pushdown."""
    return (
        load_labelled_log(spark, data_dir)
        .filter(TRAIN.window(HISTORY).holds())
        .selectExpr(*_EVENT_COLUMNS)
    )


def temporal_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign receipts to all three folds, with one row per matching history or label window."""
    folds_df = assign_folds(
        load_labelled_log(spark, data_dir), ALL_FOLDS, scoring_log(spark, data_dir)
    )
    return folds_df.selectExpr("fold", "window_role", *_EVENT_COLUMNS)


def middle_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, with or without a coupon, in the 15 days before each label window."""
    folds_df = assign_folds(
        load_labelled_log(spark, data_dir), ALL_FOLDS, roles=[MIDDLE]
    )
    return folds_df.selectExpr("fold", *_EVENT_COLUMNS)


def union_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the receipts of both labelled folds into the main model's training set."""
    folds_df = assign_folds(
        load_labelled_log(spark, data_dir), LABELLED_FOLDS, roles=[LABEL]
    )
    return folds_df.selectExpr("fold", *RECEIPT_COLUMNS, "label")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a seeded sample of raw rows: 1% of the labelled log and 5% of the scoring log."""
    labelled_df, scoring_df = load_raw_logs(spark, data_dir)
    return union_logs(
        sample_stored_rows(labelled_df, "coupon_log.parquet", 0.01),
        sample_stored_rows(scoring_df, "scoring_log.parquet", 0.05),
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of users, keeping all their raw rows so that per-user features stay exact."""
    return sample_keys(union_logs(*load_raw_logs(spark, data_dir)), ["user_id"], 0.05)


def _read_log_lines(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines").filter(F.col("layout") == layout)
