"""Fold and feature diagnostics that do not require a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.operators.folds import (
    HISTORY,
    LABEL,
    Fold,
    assign_folds,
    role_condition,
    label_start_column,
)
from redeemcast.session import create_literal_df

PERCENTILES = (1, 25, 50, 75, 99)


def fold_summary(
    log_df: DataFrame, folds: Sequence[Fold], scoring_df: DataFrame | None = None
) -> DataFrame:
    """Count each fold's receipts, positives and cold-start receipts (IDs with no history)."""
    id_counts_df = _count_windows_per_id(
        assign_folds(log_df, folds, scoring_df),
        ["user", "merchant", "coupon"],
        history=role_condition(HISTORY),
        receipts=role_condition(LABEL),
        positives=f"{role_condition(LABEL)} AND label = 1",
    )
    summary_df = _sum_per_fold(
        id_counts_df,
        folds,
        history_receipts=("history", "kind = 'user'"),
        label_receipts=("receipts", "kind = 'user'"),
        positives=("positives", "kind = 'user'"),
        new_user_receipts=("receipts", "kind = 'user' AND history = 0"),
        new_merchant_receipts=("receipts", "kind = 'merchant' AND history = 0"),
        new_coupon_receipts=("receipts", "kind = 'coupon' AND history = 0"),
    )
    has_labels = F.col("fold").isin([fold.name for fold in folds if not fold.is_scored])
    return summary_df.withColumn("positives", F.when(has_labels, F.col("positives")))


def leakage_audit(log_df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Count each fold's history purchases on or after `label_start`, and the receipts they affect.

    User features count all purchases, while merchant features count only redemptions. A label
    window receipt is therefore exposed to leakage by a future purchase by its user or a future
    redemption at its merchant.
    """
    is_future = f"{role_condition(HISTORY)} AND date_used >= label_start"
    id_counts_df = _count_windows_per_id(
        assign_folds(log_df, folds)
        .filter(f"{role_condition(LABEL)} OR date_used IS NOT NULL")
        .withColumn("label_start", label_start_column(folds)),
        ["user", "merchant"],
        purchases=role_condition(HISTORY),
        future=is_future,
        future_redeemed=f"{is_future} AND label = 1",
        receipts=role_condition(LABEL),
    )
    return _sum_per_fold(
        id_counts_df,
        folds,
        history_purchases=("purchases", "kind = 'user'"),
        future_purchases=("future", "kind = 'user'"),
        future_redemptions=("future_redeemed", "kind = 'user'"),
        label_receipts=("receipts", "kind = 'user'"),
        exposed_by_user=("receipts", "kind = 'user' AND future > 0"),
        exposed_by_merchant=("receipts", "kind = 'merchant' AND future_redeemed > 0"),
    )


def feature_stats(
    matrix_df: DataFrame, features: Sequence[str] = STANDARD_FEATURES
) -> DataFrame:
    """Compute each feature's null count, min, max and mean per fold, to help detect drift."""
    return _aggregate_per_feature(
        matrix_df,
        features,
        ["fold"],
        F.expr("count(*) AS receipts"),
        F.expr("count_if(value IS NULL) AS null_values"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("avg(value) AS mean_value"),
    )


def label_correlation(
    matrix_df: DataFrame, features: Sequence[str] = STANDARD_FEATURES
) -> DataFrame:
    """Compute each feature's mean per class and correlation with the label (null if constant)."""
    label = "IF(value IS NULL, NULL, label)"
    pearson = (
        f"try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop({label}))"
    )
    # Rounding error can give a constant column a non-zero variance, so compare min and max instead.
    both_vary = f"min(value) < max(value) AND min({label}) < max({label})"
    correlations_df = _aggregate_per_feature(
        matrix_df,
        features,
        [],
        F.expr("count(value) AS receipts"),
        F.expr("avg(IF(label = 1, value, NULL)) AS mean_redeemed"),
        F.expr("avg(IF(label = 0, value, NULL)) AS mean_unredeemed"),
        F.expr(f"IF({both_vary}, nanvl({pearson}, NULL), NULL) AS correlation"),
    )
    feature_names_df = create_literal_df(
        matrix_df.sparkSession, zip(features), "feature_name string"
    )
    return feature_names_df.join(correlations_df, "feature_name", "left").fillna(
        0, ["receipts"]
    )


def feature_quantiles(
    matrix_df: DataFrame,
    features: Sequence[str] = STANDARD_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate each feature's percentiles, with a relative rank error of at most 1/`accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = _aggregate_per_feature(
        matrix_df,
        features,
        [],
        F.count("value").alias("value_count"),
        F.percentile_approx("value", probabilities, accuracy).alias("quantiles"),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return quantiles_df.select(
        "*", F.explode(by_percentile).alias("pct", "quantile_value")
    ).selectExpr("feature_name", "pct", "value_count", "quantile_value")


def _count_windows_per_id(
    df: DataFrame, entities: Sequence[str], **conditions: str
) -> DataFrame:
    """Count the rows matching each condition per entity ID and fold.

    Both windows are counted in one aggregation to avoid a join.
    """
    stack_args = ", ".join(f"'{entity}', {entity}_id" for entity in entities)
    return (
        df.selectExpr("*", f"stack({len(entities)}, {stack_args}) AS (kind, id)")
        .groupBy("id", "kind", "fold")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def _sum_per_fold(
    id_counts_df: DataFrame, folds: Sequence[Fold], **sums: tuple[str, str]
) -> DataFrame:
    """Sum each count per fold over the IDs matching its condition. Empty folds get zeros."""
    totals_df = id_counts_df.groupBy("fold").agg(
        *(
            F.expr(f"sum(IF({condition}, {count_col}, 0)) AS {name}")
            for name, (count_col, condition) in sums.items()
        )
    )
    fold_names_df = create_literal_df(
        id_counts_df.sparkSession, [(fold.name,) for fold in folds], "fold string"
    )
    return fold_names_df.join(totals_df, "fold", "left").fillna(0)


def _aggregate_per_feature(
    matrix_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Unpivot the features into `value`, aggregate by position, then map positions to names."""
    values = ", ".join(f"double({name})" for name in features)
    names = ", ".join(f"'{name}'" for name in features)
    aggregated_df = (
        matrix_df.selectExpr(
            *group_cols, "label", f"posexplode(array({values})) AS (position, value)"
        )
        .groupBy(*group_cols, "position")
        .agg(*aggregates)
    )
    agg_cols = aggregated_df.columns[len(group_cols) + 1 :]
    return aggregated_df.selectExpr(
        *group_cols, f"array({names})[position] AS feature_name", *agg_cols
    )
