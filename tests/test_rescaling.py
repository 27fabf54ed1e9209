"""Tests for blending and calibrating scores from model runs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from redeemcast.plans.rescaling import blend_runs, calibrate_scores
from redeemcast.session import create_literal_df
from tests.comparison import assert_same_rows


def make_scores(spark, rows):
    """Build a scores DataFrame for a single coupon from (run_name, user_id, prob, label) tuples."""
    scores_df = create_literal_df(
        spark, rows, "run_name string, user_id bigint, prob double, label int"
    )
    return scores_df.selectExpr("*", "7L AS coupon_id", "20160701 AS date_received")


def fit_reference_isotonic(
    labelled_scores: list[tuple[float, int]],
) -> tuple[list[float], list[float]]:
    """Return isotonic regression knots and fitted values using the brute-force max-min formula."""
    probs, labels = map(np.array, zip(*labelled_scores))
    knots = sorted(set(probs))

    def compute_min_mean(start: float, i: int) -> float:
        return min(
            labels[(start <= probs) & (probs <= end)].mean() for end in knots[i:]
        )

    knot_indices = range(len(knots))
    return knots, [
        max(compute_min_mean(start, i) for start in knots[: i + 1])
        for i in knot_indices
    ]


def test_blend_averages_percentile_ranks_regardless_of_score_scale(spark):
    small_scale_rows = [
        ("a", 1, 0.1, 0),
        ("a", 2, 0.2, 0),
        ("a", 2, 0.0, 0),
        ("a", 3, 0.2, None),
    ]
    large_scale_rows = [
        ("A", 1, 900.0, 0),
        ("A", 2, -5.0, 1),
        ("A", 3, math.nan, 0),
        ("A", 4, None, 0),
    ]
    blended_df = blend_runs(
        make_scores(spark, small_scale_rows + large_scale_rows)
    ).select("user_id", "runs", "score")
    expected = [(1, 2, (1 / 6 + 3 / 4) / 2), (2, 2, (2 / 3 + 1 / 4) / 2), (3, 1, 2 / 3)]
    assert_same_rows(blended_df.collect(), expected)


def test_blend_is_exact_with_skewed_coupon_and_score(spark, as_if_large):
    probs = np.array(
        [0.5 if user % 3 == 0 else user * 37 % 1000 / 999 for user in range(3000)]
    )
    rows = [("a", user, prob, 0) for user, prob in enumerate(probs.tolist())]
    blended_rows = blend_runs(make_scores(spark, rows)).orderBy("user_id").collect()
    expected = [np.mean(np.sign(prob - probs)) / 2 + 0.5 for prob in probs]
    assert [row.score for row in blended_rows] == pytest.approx(expected)


def test_calibration_pools_adjacent_violators_and_interpolates_between_scores(spark):
    cases = [
        ("a", 0.1, 0, 0.0),
        ("a", 0.2, 1, 0.5),
        ("a", 0.3, 0, 0.5),
        ("a", 1.2, 1, 1.0),
        ("a", 0.15, None, 0.25),
        ("a", -4.0, 2, 0.0),
        ("a", 9.0, None, 1.0),
        ("close", 0.5, 0, 0.0),
        ("close", math.nextafter(0.5, 1), 1, 1.0),
        ("zeros", -0.0, 0, 0.5),
        ("zeros", 0.0, 1, 0.5),
        ("unlabelled", 0.4, None, None),
    ]
    rows = [
        (run, user, prob, label) for user, (run, prob, label, _) in enumerate(cases)
    ]
    invalid_rows = [("a", 99, prob, 1) for prob in (None, math.nan, math.inf)]
    calibrated_df = calibrate_scores(make_scores(spark, rows + invalid_rows))
    expected = [(user, case[-1]) for user, case in enumerate(cases)]
    assert_same_rows(
        calibrated_df.select("user_id", "calibrated_prob").collect(), expected
    )


def test_calibration_across_partitions_matches_brute_force(spark, fixed_partitions):
    rng = random.Random(3)
    probs = [rng.randrange(40) / 40 for _ in range(600)]
    labelled_scores = [(prob, int(rng.random() < prob**2)) for prob in probs]
    cases = labelled_scores + [(rng.uniform(-0.2, 1.2), None) for _ in range(100)]
    rows = [("a", user, *case) for user, case in enumerate(cases)]
    calibrated_rows = (
        calibrate_scores(make_scores(spark, rows)).orderBy("user_id").collect()
    )
    expected = np.interp(
        [prob for prob, _ in cases], *fit_reference_isotonic(labelled_scores)
    )
    assert [row.calibrated_prob for row in calibrated_rows] == pytest.approx(
        expected.tolist()
    )


def test_calibration_returns_no_rows_for_empty_input(spark):
    assert calibrate_scores(make_scores(spark, [])).isEmpty()
