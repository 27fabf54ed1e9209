"""Tests for sketch-based estimates and confidence intervals against exact results."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest

from redeemcast.operators.bootstrap import bootstrap_mean
from redeemcast.plans.diagnostics import label_correlation
from redeemcast.queries import analysis, metrics
from redeemcast.queries.inputs import load_receipts
from redeemcast.queries.sql import load_statement
from redeemcast.session import create_literal_df
from tests.comparison import run_sql


def collect_intervals(spark, samples, **options) -> dict:
    rows = [
        (key, *unit) for key, values in samples.items() for unit in enumerate(values)
    ]
    random.shuffle(rows)
    samples_df = create_literal_df(spark, rows, "key string, unit int, value double")
    intervals_df = bootstrap_mean(samples_df, ["key"], "unit", "value", **options)
    return {row.key: row for row in intervals_df.collect()}


@pytest.mark.parametrize("block_size", [2, 2000])
def test_small_sample_bootstrap_matches_exact_resampling_distribution(
    spark, block_size
):
    samples = {
        str(size): [0.1, 0.95, 0.4, 0.55, 0.7, 0.2][:size] for size in range(1, 7)
    }
    for key, interval in collect_intervals(
        spark, samples, block_size=block_size
    ).items():
        values = samples[key]
        means = sorted(
            map(statistics.fmean, itertools.product(values, repeat=len(values)))
        )
        quantiles = [
            means[math.ceil(q * len(means)) - 1] for q in (0.005, 0.05, 0.95, 0.995)
        ]
        assert quantiles[0] - 1e-12 <= interval.low <= quantiles[1] + 1e-12
        assert quantiles[2] - 1e-12 <= interval.high <= quantiles[3] + 1e-12


@pytest.mark.parametrize("block_size", [2, 200])
def test_blockwise_bootstrap_spans_two_standard_errors_regardless_of_row_order(
    spark, block_size
):
    rng = random.Random(3)
    samples = {"varied": [rng.random() for _ in range(1500)], "equal": [0.1] * 700}
    intervals = collect_intervals(spark, samples, block_size=block_size)
    varied = intervals["varied"]
    std_error = statistics.pstdev(samples["varied"]) / math.sqrt(1500)
    assert 1.7 < (varied.mean - varied.low) / std_error < 2.3
    assert 1.7 < (varied.high - varied.mean) / std_error < 2.3
    assert intervals["equal"].low == intervals["equal"].high == 0.1
    reshuffled = collect_intervals(spark, samples, block_size=block_size)["varied"]
    assert (reshuffled.low, reshuffled.high) == (varied.low, varied.high)


def test_auc_interval_contains_exact_mean(spark, medium_dir):
    exact = {
        row.run_name: row
        for row in metrics.mean_coupon_auc(spark, medium_dir).collect()
    }
    intervals = metrics.coupon_auc_interval(spark, medium_dir).collect()
    assert {row.run_name for row in intervals} == set(exact)
    for run, coupons, mean_auc, low, high in intervals:
        assert (coupons, mean_auc) == pytest.approx(
            (exact[run].coupons, exact[run].mean_auc)
        )
        assert mean_auc - 0.1 < low < mean_auc < high < mean_auc + 0.1


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_pooled_auc_is_within_tolerance_with_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(run_sql(load_statement("pooled_score_metrics"), data_dir)[1])
    estimated = sorted(metrics.approx_pooled_auc(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.002
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_reach_is_within_tolerance_per_month_and_in_total(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    user_ids = defaultdict(list)
    for row in load_receipts(spark, data_dir).collect():
        for month in (row.received_ymd // 100, 0):
            user_ids[row.merchant_id, month].append(row.user_id)
    estimates = analysis.approx_merchant_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(user_ids)
    for merchant, month, received, reach in estimates:
        assert received == len(user_ids[merchant, month])
        assert reach == pytest.approx(len(set(user_ids[merchant, month])), rel=0.04)


def test_constant_column_has_null_correlation_despite_rounding_error(spark):
    # Merging 49-row partitions gives a constant column a tiny variance, because 1 / 49 * 49 < 1.
    base_df = spark.range(0, 49 * 4, 1, 4)
    constant_feature_df = base_df.selectExpr("1 AS x", "int(id > 60) AS label")
    constant_label_df = base_df.selectExpr("id AS x", "1 AS label")
    for df in (constant_feature_df, constant_label_df):
        assert label_correlation(df, ["x"]).first().correlation is None
