"""Tests for ROC AUC against a brute-force pairwise reference."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from redeemcast.operators.auc import approx_roc_auc, roc_auc
from redeemcast.plans.evaluation import coupon_aucs, mean_coupon_auc
from redeemcast.session import create_literal_df
from tests.comparison import assert_same_rows

SCHEMA = "coupon_id bigint, label int, prob double"
SINGLE_CLASS_ROWS = [(3, 1, 0.7), (3, 1, 0.6), (4, 0, 0.3)]
TWO_CLASS_ROWS = [
    (1, 1, 0.9),
    (1, 1, 0.5),
    (1, 0, 0.5),
    (1, 0, 0.1),
    (2, 1, 0.2),
    (2, 0, 0.8),
]


def compute_pairwise_auc(rows, coupon_id) -> tuple:
    coupon_rows = [
        (label, prob)
        for key, label, prob in rows
        if key == coupon_id and prob is not None
    ]
    positives = [
        prob for label, prob in coupon_rows if label == 1 and math.isfinite(prob)
    ]
    negatives = [
        prob for label, prob in coupon_rows if label == 0 and math.isfinite(prob)
    ]
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return (
        coupon_id,
        len(positives),
        len(negatives),
        sum(pair_scores) / len(pair_scores) if pair_scores else None,
    )


def test_ties_count_half_and_single_class_coupons_are_skipped(spark):
    scored_df = create_literal_df(spark, TWO_CLASS_ROWS + SINGLE_CLASS_ROWS, SCHEMA)
    assert {row.coupon_id: row.auc for row in coupon_aucs(scored_df).collect()} == {
        1: 0.875,
        2: 0.0,
    }
    metric = mean_coupon_auc(scored_df).first()
    assert (metric.coupons, metric.skipped_coupons, metric.mean_auc) == (2, 2, 0.4375)


@pytest.mark.parametrize("rows", [SINGLE_CLASS_ROWS, []])
def test_mean_auc_is_null_when_no_coupon_has_both_classes(spark, rows):
    metric = mean_coupon_auc(create_literal_df(spark, rows, SCHEMA)).first()
    assert (metric.receipts, metric.coupons, metric.mean_auc) == (len(rows), 0, None)


@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 1, 1, 2, 3]),
            st.sampled_from([0, 0, 1, 1, 2, None]),
            st.sampled_from([None, math.nan, -0.0, 0.0, 0.5]) | st.floats(),
        ),
        min_size=30,
        max_size=150,
    )
)
def test_auc_matches_pairwise_reference(spark, at_either_scale, rows):
    expected = [
        compute_pairwise_auc(rows, coupon_id) for coupon_id in {row[0] for row in rows}
    ]
    assert_same_rows(
        roc_auc(create_literal_df(spark, rows, SCHEMA), ["coupon_id"]).collect(),
        expected,
    )


def test_approx_auc_is_within_error_bound_across_score_distributions(spark):
    rng = random.Random(1)
    samplers = [
        lambda label: rng.gauss(label, 1),
        lambda label: float(round(rng.gauss(label, 1))),
        lambda label: 0.5 + rng.gauss(label, 1) * 1e-12,
        lambda label: math.exp(40 * rng.gauss(label, 1)),
        lambda label: 0.25,
    ]
    labels = [int(rng.random() < 0.03) for _ in range(20_000)]
    rows = [
        (key, label, sampler(label))
        for key, sampler in enumerate(samplers, 10)
        for label in labels
    ]
    scored_df = create_literal_df(
        spark, rows + TWO_CLASS_ROWS + SINGLE_CLASS_ROWS, SCHEMA
    ).repartition(5)
    exact = sorted(roc_auc(scored_df, ["coupon_id"]).collect())
    estimated = sorted(approx_roc_auc(scored_df, ["coupon_id"]).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row.auc for row in estimated] == pytest.approx(
        [row.auc for row in exact], abs=0.002
    )
