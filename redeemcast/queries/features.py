"""Queries for the train fold's feature groups and the combined feature matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from redeemcast.features import catalogue, history, matrix, window
from redeemcast.features.builder import (
    aggregate_for_label_keys,
    get_required_window_roles,
    with_features,
)
from redeemcast.features.groups import FeatureGroup
from redeemcast.features.trailing import compute_trailing_features
from redeemcast.operators.cleaning import RECEIPT_COLUMNS
from redeemcast.operators.folds import (
    ALL_FOLDS,
    LABEL,
    LABELLED_FOLDS,
    TEST,
    TRAIN,
    Fold,
    assign_folds,
    mask_future_purchases,
)
from redeemcast.queries.inputs import load_receipts, load_labelled_log, scoring_log


def history_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past coupon usage, time to redemption and discounts per label-window user."""
    return _build_profile(spark, data_dir, history.USER)


def history_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past receipts, redemptions and time to redemption per label-window coupon."""
    return _build_profile(spark, data_dir, history.COUPON)


def history_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past volume, reach and redemption statistics per label-window merchant."""
    return _build_profile(
        spark, data_dir, history.MERCHANT.narrowed_to(catalogue.HISTORY_FEATURES)
    )


def history_user_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past receipts and redemptions per label-window user-merchant pair."""
    return _build_profile(spark, data_dir, history.USER_MERCHANT)


def history_user_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past receipts and redemptions per label-window user-coupon pair."""
    return _build_profile(spark, data_dir, history.USER_COUPON)


def history_merchant_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past receipts and redemptions per label-window merchant-coupon pair."""
    return _build_profile(spark, data_dir, history.MERCHANT_COUPON)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 42 history features to each label-window receipt, with defaults for unseen IDs."""
    return _build_receipt_features(spark, data_dir, catalogue.HISTORY_FEATURES)


def history_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history features using only purchases before the label window."""
    fold_df = mask_future_purchases(
        assign_folds(load_labelled_log(spark, data_dir), [TRAIN]), [TRAIN]
    )
    features = catalogue.HISTORY_FEATURES
    return with_features(fold_df, features).selectExpr(*RECEIPT_COLUMNS, *features)


def trailing_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 75-day user, merchant and user-merchant features as of each receipt date."""
    return compute_trailing_features(load_receipts(spark, data_dir))


def window_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's label-window volume, coupon mix and first/last-day features to each receipt."""
    return _build_receipt_features(spark, data_dir, _get_feature_names(window.USER))


def window_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the merchant's label-window volume and coupon mix to each receipt."""
    return _build_receipt_features(spark, data_dir, _get_feature_names(window.MERCHANT))


def window_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the coupon's label-window receipt, user and merchant counts to each receipt."""
    return _build_receipt_features(spark, data_dir, _get_feature_names(window.COUPON))


def window_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add label-window receipt, coupon and merchant counts by discount rate to each receipt."""
    return _build_receipt_features(
        spark, data_dir, ["discount_rate", *_get_feature_names(window.RATE)]
    )


def window_user_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user-merchant volume, coupon mix and first/last-day features to each receipt."""
    return _build_receipt_features(
        spark, data_dir, _get_feature_names(window.USER_MERCHANT)
    )


def window_user_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user-coupon receipt count and first/last flags to each receipt."""
    return _build_receipt_features(
        spark, data_dir, _get_feature_names(window.USER_COUPON)
    )


def window_user_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add receipt and coupon counts by user and discount rate to each receipt."""
    return _build_receipt_features(
        spark, data_dir, ["discount_rate", *_get_feature_names(window.USER_RATE)]
    )


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 22 label-window features to each receipt. None of them depends on an outcome."""
    return _build_receipt_features(spark, data_dir, catalogue.WINDOW_FEATURES)


def same_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's counts per coupon and day, and a same-day repeat flag, to each receipt."""
    return _build_receipt_features(spark, data_dir, catalogue.SAME_DAY_FEATURES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the weekday, a weekend flag and seven one-hot weekday columns to each receipt."""
    return _build_receipt_features(spark, data_dir, catalogue.CALENDAR_FEATURES)


def finalize_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minimal matrix: IDs, five receipt-level features and the label, in model order."""
    receipts = assign_folds(
        load_labelled_log(spark, data_dir), LABELLED_FOLDS, roles=[LABEL]
    )
    return matrix.finalize_matrix(receipts, catalogue.RECEIPT_FEATURES)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train fold's feature matrix: three IDs, 83 feature columns and the label."""
    return fold_matrices(spark, data_dir, [TRAIN]).drop("fold")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packed matrix of 83 features and the label for both labelled folds."""
    return matrix.pack_matrix(fold_matrices(spark, data_dir, LABELLED_FOLDS))


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packed 83-feature scoring matrix, using history from the labelled log."""
    return matrix.pack_matrix(
        fold_matrices(spark, data_dir, [TEST]).drop("fold", "label")
    )


def full_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 96-feature matrix for all three folds, with extras and no duplicate features."""
    return matrix.pack_matrix(
        fold_matrices(spark, data_dir, ALL_FOLDS, catalogue.FULL_FEATURES)
    )


def middle_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 83 features plus 13 from the last 15 days of purchases for all three folds."""
    features = catalogue.FEATURE_SETS["standard_with_middle"]
    return matrix.pack_matrix(fold_matrices(spark, data_dir, ALL_FOLDS, features))


def fold_matrices(
    spark: SparkSession,
    data_dir: str,
    folds: Sequence[Fold],
    features: Sequence[str] = catalogue.STANDARD_FEATURES,
) -> DataFrame:
    """Return the union of the feature matrices for `folds`, with one column per feature."""
    scoring_df = (
        scoring_log(spark, data_dir) if any(fold.is_scored for fold in folds) else None
    )
    return matrix.build_feature_matrix(
        load_labelled_log(spark, data_dir), folds, scoring_df, features
    )


def _get_feature_names(group: FeatureGroup) -> list[str]:
    catalogue_names = (
        *catalogue.HISTORY_FEATURES,
        *catalogue.WINDOW_FEATURES,
        *catalogue.EXTRA_FEATURES,
    )
    return [
        name
        for name in catalogue_names
        if name in group.measures or name in group.derived
    ]


def _build_profile(
    spark: SparkSession, data_dir: str, group: FeatureGroup
) -> DataFrame:
    fold_df = assign_folds(load_labelled_log(spark, data_dir), [TRAIN])
    return aggregate_for_label_keys(fold_df, group).selectExpr(
        *group.keys, *_get_feature_names(group)
    )


def _build_receipt_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    fold_df = assign_folds(
        load_labelled_log(spark, data_dir),
        [TRAIN],
        roles=get_required_window_roles(features),
    )
    return with_features(fold_df, features).selectExpr(*RECEIPT_COLUMNS, *features)
