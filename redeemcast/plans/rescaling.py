"""Normalize scores across model runs, as percentile ranks or calibrated probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.features.matrix import MATRIX_ID_COLUMNS
from redeemcast.functions.numbers import is_finite
from redeemcast.operators.auc import has_valid_label_and_score
from redeemcast.operators.hot_keys import find_hot_keys
from redeemcast.operators.lookup import join_profile
from redeemcast.operators.running_totals import with_running_total
from redeemcast.operators.score_ranges import with_score_range
from redeemcast.session import materialize, run_in_parallel


def blend_runs(scores_df: DataFrame) -> DataFrame:
    """Return each distinct receipt with its blended `score` and the number of `runs` scoring it.

    The score is the receipt's percentile rank within its coupon, averaged across runs, so a run's
    scale does not affect its weight. Within a run, receipts are deduplicated by keeping the highest
    finite `prob`.
    """
    receipts_df = materialize(
        scores_df.filter(is_finite("prob"))
        .groupBy("run_name", *MATRIX_ID_COLUMNS)
        .agg(F.max("prob").alias("prob"))
    )
    coupon_keys = ["run_name", "coupon_id"]
    return (
        join_profile(
            receipts_df,
            percentile_ranks(receipts_df, coupon_keys),
            [*coupon_keys, "prob"],
        )
        .groupBy(*MATRIX_ID_COLUMNS)
        .agg(F.count("*").alias("runs"), F.avg("standing").alias("score"))
    )


def percentile_ranks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the percentile rank (`standing`) of each distinct `prob` within its key.

    The rank is the fraction of the key's rows with a lower score, with ties counting as half.
    Ties are aggregated before sorting, and hot keys are sorted in separate range buckets.
    """
    score_counts_df = materialize(
        df.groupBy(*keys, "prob").agg(F.count("*").alias("tied"))
    )
    hot = find_hot_keys(score_counts_df, [keys])
    bucketed_df = with_score_range(score_counts_df, score_counts_df, keys, hot)
    cumulative_df = with_running_total(
        bucketed_df, "up_to", F.col("tied"), keys, "range", ["prob"]
    )
    group_sizes_df = score_counts_df.groupBy(*keys).agg(F.sum("tied").alias("size"))
    joined_df = join_profile(cumulative_df, group_sizes_df, keys, hot=hot)
    return joined_df.selectExpr(*keys, "prob", "(up_to - tied / 2) / size AS standing")


def calibrate_scores(scores_df: DataFrame) -> DataFrame:
    """Return the rows with a finite `prob`, adding a `calibrated_prob` from isotonic regression.

    One model is fitted per run on its labelled rows. Scores between fitted points are interpolated,
    and scores outside the fitted range take the value at the nearest boundary. Runs without labels
    get null.

    Spark ML pools adjacent violators within each range partition and collects only the pools. A
    partition of n rows yields at most about n^(2/3) pools, because their positive rates are
    distinct fractions.
    """
    # Adding 0 normalizes -0.0 to 0.0; the model's binary search would treat them as different.
    finite_df = scores_df.filter(is_finite("prob")).selectExpr(
        "run_name", *MATRIX_ID_COLUMNS, "label", "prob", "prob + 0 AS raw"
    )
    training_df = materialize(
        finite_df.filter(has_valid_label_and_score())
        .groupBy("run_name", "raw")
        .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    labelled_runs = sorted(
        name for (name,) in training_df.select("run_name").distinct().collect()
    )

    def calibrate_run(run_name: str) -> DataFrame:
        in_run = F.col("run_name") == run_name
        estimator = IsotonicRegression(
            featuresCol="raw", weightCol="weight", predictionCol="calibrated_prob"
        )
        return estimator.fit(training_df.filter(in_run)).transform(
            finite_df.filter(in_run)
        )

    unlabelled_df = finite_df.filter(~F.col("run_name").isin(labelled_runs))
    calibrated_dfs = run_in_parallel(
        scores_df.sparkSession, calibrate_run, labelled_runs
    )
    uncalibrated_df = unlabelled_df.selectExpr("*", "double(NULL) AS calibrated_prob")
    return reduce(DataFrame.unionByName, calibrated_dfs, uncalibrated_df).drop("raw")
