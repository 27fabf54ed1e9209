"""Evaluate model scores against observed labels.

`scored_df` inputs have `coupon_id`, `prob` and `label` columns. `group_cols` defines the groups,
such as model runs, that are evaluated separately. The primary metric is the unweighted mean of the
per-coupon AUCs, because each coupon is targeted independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from redeemcast.functions.numbers import is_finite, safe_ratio
from redeemcast.models.trees import StoredEnsemble
from redeemcast.operators.auc import has_valid_label_and_score, roc_auc
from redeemcast.operators.bootstrap import bootstrap_mean
from redeemcast.operators.folds import TEST, Fold
from redeemcast.operators.ranking import top_per_key
from redeemcast.operators.reports import label_by_reports, standing_reports
from redeemcast.plans.prediction import score_with_ensemble
from redeemcast.session import materialize, create_literal_df

RUN_KEYS = ("run_name",)
_SEGMENTS = ("all", "seen_user", "new_user")
_TIE_TOLERANCE = 1e-9


def coupon_aucs(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the AUC of each coupon that has both positive and negative labels."""
    return roc_auc(scored_df, [*group_cols, "coupon_id"]).filter("auc IS NOT NULL")


def mean_coupon_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean per-coupon AUC and its supporting counts; see `average_aucs`."""
    return average_aucs(roc_auc(scored_df, [*group_cols, "coupon_id"]), group_cols)


def collect_mean_coupon_auc(scored_df: DataFrame) -> Row:
    """Collect the `mean_coupon_auc` row, materializing the scores to avoid costly recomputation."""
    return mean_coupon_auc(
        materialize(scored_df.select("coupon_id", "prob", "label"))
    ).first()


def average_aucs(aucs_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `mean_auc` over `coupons` with both classes, or null if all are `skipped_coupons`."""
    return aucs_df.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(positives + negatives), 0) AS receipts"),
        F.expr("coalesce(sum(positives), 0) AS positives"),
        F.expr("count(auc) AS coupons"),
        F.expr(
            "count_if(auc IS NULL AND positives + negatives > 0) AS skipped_coupons"
        ),
        F.expr("avg(auc) AS mean_auc"),
    )


def coupon_auc_interval(
    scored_df: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the mean per-coupon AUC by resampling coupons."""
    return bootstrap_mean(
        coupon_aucs(scored_df, group_cols), group_cols, unit="coupon_id", value="auc"
    ).toDF(*group_cols, "coupons", "mean_auc", "auc_low", "auc_high")


def pooled_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the exact AUC and the mean squared error across all coupons."""
    valid_df = scored_df.filter(has_valid_label_and_score())
    mse_df = valid_df.groupBy(*group_cols).agg(
        F.expr("avg(pow(prob - label, 2)) AS mean_squared_error")
    )
    return roc_auc(valid_df, group_cols).join(mse_df, list(group_cols))


def calibration(
    scored_df: DataFrame, group_cols: Sequence[str] = RUN_KEYS, num_bins: int = 10
) -> DataFrame:
    """Compare the observed redemption rate with the mean score in each score bin.

    Out-of-range scores are assigned to the first or last bin.
    """
    score_bin = F.expr(
        f"int(least(greatest(prob * {num_bins}, 0), {num_bins - 1})) AS band"
    )
    return (
        scored_df.filter(has_valid_label_and_score())
        .groupBy(*group_cols, score_bin)
        .agg(
            F.count("*").alias("receipts"),
            F.sum("label").alias("positives"),
            F.avg("prob").alias("mean_prob"),
        )
        .withColumn("redeemed_share", safe_ratio("positives", "receipts"))
        .selectExpr(
            *group_cols, "band", "receipts", "positives", "redeemed_share", "mean_prob"
        )
    )


def compare_runs(scored_df: DataFrame) -> DataFrame:
    """Compare runs pairwise by mean AUC and win count, over coupons with an AUC in both runs.

    The self-join is on per-coupon aggregates, so each coupon has one row per run whatever its size.
    """
    aucs_df = materialize(
        coupon_aucs(scored_df, RUN_KEYS).select("coupon_id", "run_name", "auc")
    )
    return (
        aucs_df.toDF("coupon_id", "run_a", "auc_a")
        .join(aucs_df.toDF("coupon_id", "run_b", "auc_b"), "coupon_id")
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b")
        .agg(
            F.count("*").alias("coupons"),
            F.avg("auc_a").alias("mean_auc_a"),
            F.avg("auc_b").alias("mean_auc_b"),
            F.expr(f"count_if(auc_a - auc_b >= {_TIE_TOLERANCE}) AS wins_a"),
            F.expr(f"count_if(auc_b - auc_a >= {_TIE_TOLERANCE}) AS wins_b"),
            F.expr(f"count_if(abs(auc_a - auc_b) < {_TIE_TOLERANCE}) AS ties"),
        )
    )


def target_list(
    scored_df: DataFrame, group_cols: Sequence[str] = RUN_KEYS, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` users most likely to redeem each coupon, ranked by their highest score."""
    coupon_keys = [*group_cols, "coupon_id"]
    max_scores_df = (
        scored_df.filter(is_finite("prob"))
        .groupBy(*coupon_keys, "user_id")
        .agg(F.expr("max(prob) prob"))
    )
    top_users_df = top_per_key(
        max_scores_df, coupon_keys, [F.desc("prob"), "user_id"], top_n
    )
    return top_users_df.selectExpr(*coupon_keys, "place", "user_id", "prob")


def evaluate_scored_month(
    labelled_df: DataFrame,
    scoring_df: DataFrame,
    reports_df: DataFrame,
    ensemble: StoredEnsemble,
    fold: Fold = TEST,
) -> DataFrame:
    """Compute a stored model's mean per-coupon AUC by `segment`, with labels from purchase reports.

    The segments are all receipts, receipts of users with history, and receipts of new users.
    """
    scored_df = score_with_ensemble(
        labelled_df, scoring_df, ensemble, fold, keep=["h_user_received"]
    )
    outcomes_df = label_by_reports(materialize(scored_df), standing_reports(reports_df))
    segmented_df = materialize(
        outcomes_df.selectExpr(
            "coupon_id", "prob", "label", "h_user_received > 0 AS seen"
        )
    ).selectExpr(
        "*", "explode(array('all', IF(seen, 'seen_user', 'new_user'))) AS segment"
    )
    segment_names_df = create_literal_df(
        scoring_df.sparkSession, zip(_SEGMENTS), "segment string"
    )
    return (
        segment_names_df.join(
            mean_coupon_auc(segmented_df, ["segment"]), "segment", "left"
        )
        .fillna(0, ["receipts", "positives", "coupons"])
        .drop("skipped_coupons")
    )
