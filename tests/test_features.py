"""Tests for hand-computed feature values and feature matrix invariants."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redeemcast.features import catalogue, history, middle, window
from redeemcast.features.builder import get_required_window_roles, with_features
from redeemcast.features.matrix import build_feature_matrix
from redeemcast.features.trailing import compute_trailing_features
from redeemcast.functions.dates import date_to_int
from redeemcast.operators.cleaning import clean_and_label, extract_receipts
from redeemcast.operators.folds import (
    LABELLED_FOLDS,
    TEST,
    TRAIN,
    assign_folds,
    build_folds,
    role_condition,
)
from redeemcast.operators.measures import aggregate_measures
from redeemcast.session import create_literal_df
from redeemcast.sources.schemas import LABELLED_LOG_SCHEMA
from redeemcast.sources.tables import read_table
from tests.comparison import assert_same_rows

# Rows 1 to 7 are in the train fold's history window; rows 10 to 15 are in its label window.
EXAMPLE_LOG = [
    (1, 1, 10, 100, "20:1", 0, 20160302, 20160317),
    (2, 1, 10, 100, "20:1", 0, 20160310, 20160326),
    (3, 1, 10, 101, "0.9", 0, 20160401, None),
    (4, 2, 10, 100, "20:1", 3, 20160515, 20160520),
    (5, 2, 20, 200, "30:10", None, 20160405, 20160405),
    (6, 3, 20, 200, "30:10", 4, 20160406, 20160408),
    (7, 3, 30, 300, "100:10", 2, 20160420, None),
    (8, 1, 10, 100, "20:1", 0, 20160301, 20160228),
    (9, 1, 10, None, None, 0, None, 20160410),
    (10, 1, 10, 100, "20:1", 0, 20160516, 20160518),
    (11, 1, 10, 100, "20:1", 0, 20160516, None),
    (12, 1, 20, 200, "30:10", None, 20160521, None),
    (13, 2, 10, 100, "20:1", 3, 20160522, 20160523),
    (14, 3, 30, 300, "100:10", 2, 20160601, None),
    (15, 4, 40, 400, "0.9", 10, 20160615, 20160616),
    (16, 4, 40, 400, "0.9", 10, 20160616, None),
]

# Expected values of each feature for rows 10 to 15.
EXPECTED_FEATURES = {
    "h_user_received": [3, 3, 3, 2, 2, 0],
    "h_user_used": [2, 2, 2, 2, 1, 0],
    "h_user_used_share": [2 / 3, 2 / 3, 2 / 3, 1, 0.5, 0],
    "h_user_coupons": [2, 2, 2, 2, 2, 0],
    "h_user_redeemed_coupons": [1, 1, 1, 2, 1, 0],
    "h_user_gap_min": [15, 15, 15, 0, 2, -1],
    "h_user_gap_mean": [15, 15, 15, 2.5, 2, -1],
    "h_user_rate_max": [0.95, 0.95, 0.95, 0.95, 2 / 3, -1],
    "h_user_rate_mean": [0.95, 0.95, 0.95, (0.95 + 2 / 3) / 2, 2 / 3, -1],
    "h_coupon_received": [3, 3, 2, 3, 1, 0],
    "h_coupon_redeemed": [2, 2, 2, 2, 0, 0],
    "h_coupon_unredeemed_share": [1 / 3, 1 / 3, 0, 1 / 3, 1, 0],
    "h_coupon_gap_mean": [10, 10, 1, 10, -1, -1],
    "h_merchant_received": [4, 4, 2, 4, 1, 0],
    "h_merchant_users": [2, 2, 2, 2, 1, 0],
    "h_merchant_redeemed_share": [0.5, 0.5, 1, 0.5, 0, 0],
    "h_merchant_unredeemed_dup": [2, 2, 0, 2, 1, 0],
    "h_merchant_coupons_per_redeemed": [2, 2, 1, 2, 0, 0],
    "h_merchant_distance_min": [0, 0, -1, 0, -1, -1],
    "h_merchant_distance_max": [3, 3, -1, 3, -1, -1],
    "h_merchant_distance_median": [1.5, 1.5, -1, 1.5, -1, -1],
    "h_merchant_rate_mean": [0.95, 0.95, 2 / 3, 0.95, 0, 0],
    "h_merchant_gap_mean": [10, 10, 1, 10, 0, 0],
    "h_merchant_gap_min": [5, 5, 0, 5, 0, 0],
    "h_user_merchant_redeemed_share": [1 / 3, 1 / 3, 0, 1, 0, 0],
    "h_user_coupon_received": [2, 2, 0, 1, 1, 0],
    "h_merchant_coupon_redeemed": [2, 2, 2, 2, 0, 0],
    "w_user_received": [3, 3, 3, 1, 1, 1],
    "w_user_is_first": [1, 1, 0, 1, 1, 1],
    "w_user_is_last": [0, 0, 1, 1, 1, 1],
    "w_merchant_received": [3, 3, 1, 3, 1, 1],
    "w_rate_received": [3, 3, 1, 3, 2, 2],
    "w_user_coupon_received": [2, 2, 1, 1, 1, 1],
    "w_user_coupon_is_last": [1, 1, 1, 1, 1, 1],
    "w_user_day_received": [2, 2, 1, 1, 1, 1],
    "w_user_coupon_day_repeat": [1, 1, 0, 0, 0, 0],
    "weekday": [0, 0, 5, 6, 2, 2],
    "is_weekend": [0, 0, 1, 1, 0, 0],
    "weekday_1": [0, 0, 0, 0, 0, 0],
}


@pytest.fixture
def worked_log(spark):
    return clean_and_label(
        create_literal_df(
            spark, EXAMPLE_LOG, f"row_id int, {LABELLED_LOG_SCHEMA.toDDL()}"
        )
    )


def test_window_bounds_are_inclusive(worked_log):
    rows = assign_folds(worked_log, [TRAIN]).select("row_id", "window_role").collect()
    expected = dict.fromkeys(range(1, 8), "history") | dict.fromkeys(
        range(10, 16), "label"
    )
    assert dict(rows) == expected


def test_features_match_hand_computed_values(worked_log, at_either_scale):
    receipts_df = with_features(assign_folds(worked_log, [TRAIN]), EXPECTED_FEATURES)
    rows = sorted(receipts_df.collect(), key=lambda row: row.row_id)
    for name, expected in EXPECTED_FEATURES.items():
        assert [row[name] for row in rows] == pytest.approx(expected), name


def test_feature_sets_have_expected_distinct_counts():
    sizes = {
        name: len(set(features)) for name, features in catalogue.FEATURE_SETS.items()
    }
    assert sizes == dict(
        standard=83, standard_with_middle=96, full=96, full_with_middle=109
    )


def test_rejects_unknown_feature(worked_log):
    with pytest.raises(ValueError, match="h_user_recieved"):
        build_feature_matrix(
            worked_log, [TRAIN], features=["distance", "h_user_recieved"]
        )


def test_rejects_outcome_column_as_feature(worked_log):
    with pytest.raises(ValueError, match="used_month"):
        build_feature_matrix(worked_log, [TRAIN], features=["distance", "used_month"])


def test_scoring_fold_requires_scoring_log(worked_log):
    with pytest.raises(ValueError, match="scoring log"):
        assign_folds(worked_log, [TEST])


def test_fold_dates_are_relative_to_scoring_period():
    label_starts = [fold.label_start for fold in build_folds(date(2016, 7, 11))]
    assert label_starts == [date(2016, 5, 26), date(2016, 4, 10), date(2016, 7, 11)]


def test_feature_groups_match_reference_aggregates(spark, awkward_dir):
    log_df = clean_and_label(read_table(spark, awkward_dir, "coupon_log"))
    df = assign_folds(
        log_df, [TRAIN], roles=get_required_window_roles(catalogue.ALL_FEATURES)
    )
    receipts = with_features(df, catalogue.ALL_FEATURES).collect()
    for group in (*history.GROUPS, *window.GROUPS, *middle.GROUPS):
        agg_rows = aggregate_measures(
            df.filter(role_condition(group.role)), group.keys, group.measures
        ).collect()
        expected_by_key = {
            row[: len(group.keys)]: row[len(group.keys) :] for row in agg_rows
        }
        defaults = [measure.default for measure in group.measures.values()]
        keys = [tuple(receipt[key] for key in group.keys) for receipt in receipts]
        assert_same_rows(
            [
                [receipt[name] for name in (*group.keys, *group.measures)]
                for receipt in receipts
            ],
            [(*key, *expected_by_key.get(key, defaults)) for key in keys],
        )


def test_only_discount_rate_can_be_null(spark, awkward_dir):
    log_df = clean_and_label(read_table(spark, awkward_dir, "coupon_log"))
    matrix_df = build_feature_matrix(
        log_df, LABELLED_FOLDS, None, catalogue.FEATURE_SETS["full_with_middle"]
    )
    cells = (cell for row in matrix_df.collect() for cell in row.asDict().items())
    assert {name for name, value in cells if value is None} == {"discount_rate"}


@pytest.mark.parametrize(
    ("forgotten", "features", "leak_free"),
    [
        ("date_received >= 20160516", "full", False),
        ("date_used >= 20160516", "full_with_middle", True),
    ],
)
def test_features_have_no_target_leakage(
    spark, awkward_dir, forgotten, features, leak_free
):
    raw_df = read_table(spark, awkward_dir, "coupon_log")
    masked_df = raw_df.withColumn(
        "date_used", F.expr(f"IF({forgotten}, NULL, date_used)")
    )
    before_df, after_df = (
        build_feature_matrix(
            clean_and_label(df),
            [TRAIN],
            None,
            catalogue.FEATURE_SETS[features],
            leak_free,
        )
        for df in (raw_df, masked_df)
    )
    assert_same_rows(
        after_df.drop("label").collect(), before_df.drop("label").collect()
    )


@given(
    st.lists(
        st.tuples(
            st.integers(1, 3),
            st.integers(1, 2),
            st.sampled_from([0, 1, 2, 15, 16, 75, 76, 77, 91]),
            st.sampled_from([None, -3, 0, 1, 14, 15, 16]),
        ),
        min_size=25,
        max_size=60,
    )
)
def test_trailing_counts_match_brute_force(spark, at_either_scale, events):
    def date_at(offset: int) -> date:
        return date(2016, 1, 1) + timedelta(offset)

    def count_prior(
        as_of_day: int, user: int | None, merchant: int | None
    ) -> tuple[int, int]:
        redeemed_flags = [
            gap is not None and gap <= 15 and received_day + gap < as_of_day
            for event_user, event_merchant, received_day, gap in events
            if user in (None, event_user) and merchant in (None, event_merchant)
            if 1 <= as_of_day - received_day <= 75
        ]
        return len(redeemed_flags), sum(redeemed_flags)

    raw_rows = [
        (
            u,
            m,
            1,
            "0.9",
            0,
            date_to_int(date_at(day)),
            None if gap is None else date_to_int(date_at(day + gap)),
        )
        for u, m, day, gap in events
    ]
    expected = [
        (
            u,
            m,
            1,
            date_at(day),
            *count_prior(day, u, None),
            *count_prior(day, None, m),
            *count_prior(day, u, m),
        )
        for u, m, day, _ in events
    ]
    receipts_df = extract_receipts(
        create_literal_df(spark, raw_rows, LABELLED_LOG_SCHEMA.simpleString())
    )
    assert_same_rows(compute_trailing_features(receipts_df).collect(), expected)


def test_middle_features_match_hand_computed_values(spark, at_either_scale):
    # The train fold's middle window covers purchases from 1 to 15 May.
    purchases = [
        (1, 10, None, None, 0, None, 20160501),
        (1, 10, 100, "20:1", 0, 20160420, 20160510),
        (1, 20, None, None, 0, None, 20160515),
        (2, 10, 100, "20:1", 0, 20160502, 20160503),
        (2, 10, 101, "20:1", 0, 20160502, 20160504),
        (1, 10, None, None, 0, None, 20160430),
        (1, 10, None, None, 0, None, 20160516),
    ]
    receipts = [
        (1, 10, 100, "20:1", 0, 20160520, None),
        (2, 20, 200, "0.9", 0, 20160601, None),
        (3, 30, 300, "0.9", 0, 20160615, None),
    ]
    expected = {
        "m_user_purchases": [3, 2, 0],
        "m_user_coupon_purchases": [1, 2, 0],
        "m_user_coupon_share": [1 / 3, 1, 0],
        "m_user_merchants": [2, 1, 0],
        "m_user_days_since_purchase": [5, 28, -1],
        "m_merchant_purchases": [4, 1, 0],
        "m_merchant_coupon_purchases": [3, 0, 0],
        "m_merchant_coupon_share": [3 / 4, 0, 0],
        "m_merchant_buyers": [2, 1, 0],
        "m_coupon_purchases": [2, 0, 0],
        "m_user_merchant_purchases": [2, 0, 0],
        "m_user_merchant_coupon_purchases": [1, 0, 0],
        "m_user_merchant_days_since_purchase": [10, -1, -1],
    }
    log_df = clean_and_label(
        create_literal_df(
            spark, purchases + receipts, LABELLED_LOG_SCHEMA.simpleString()
        )
    )
    rows = (
        build_feature_matrix(log_df, [TRAIN], None, list(expected))
        .orderBy("user_id")
        .collect()
    )
    assert {name: [row[name] for row in rows] for name in expected} == expected
