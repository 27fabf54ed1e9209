"""Build the feature matrix used as model input, with one row per label-window receipt."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from redeemcast.features.builder import get_required_window_roles, with_features
from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.operators.folds import Fold, assign_folds, mask_future_purchases

MATRIX_ID_COLUMNS = ("user_id", "coupon_id", "date_received")


def build_feature_matrix(
    log: DataFrame,
    folds: Sequence[Fold],
    scoring: DataFrame | None = None,
    features: Sequence[str] = STANDARD_FEATURES,
    leak_free: bool = False,
) -> DataFrame:
    """Build one feature matrix for all `folds` from the prepared labelled and scoring logs.

    By default, history-window outcomes reflect all purchases, including those made during the
    label window. Set `leak_free` to mask these future purchases and prevent leakage.
    """
    fold_df = assign_folds(log, folds, scoring, get_required_window_roles(features))
    if leak_free:
        fold_df = mask_future_purchases(fold_df, folds)
    return finalize_matrix(with_features(fold_df, features), features)


def finalize_matrix(receipts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the fold, id columns (date as yyyyMMdd), `features` and label, in that order."""
    date_expr = "received_ymd AS date_received"
    return receipts.selectExpr(
        "fold", "user_id", "coupon_id", date_expr, *features, "label"
    )


def pack_matrix(matrix: DataFrame) -> DataFrame:
    """Pack the standard `h_` and `w_` features into `h_values` and `w_values` arrays for export."""

    def get_array_name(column: str) -> str | None:
        should_pack = column in STANDARD_FEATURES and column.startswith(("h_", "w_"))
        return f"{column[0]}_values" if should_pack else None

    select_exprs = []
    for array_name, columns in groupby(matrix.columns, key=get_array_name):
        if array_name is None:
            select_exprs.extend(columns)
        else:
            select_exprs.append(
                f"array({', '.join(f'double({name})' for name in columns)}) AS {array_name}"
            )
    return matrix.selectExpr(*select_exprs)
