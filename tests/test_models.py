"""Tests for training, stored ensembles, early stopping and the experiments built on them."""

from __future__ import annotations

import math
import statistics
from dataclasses import replace

import numpy as np
import pytest

from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.models.boosting import fit_classifier
from redeemcast.models.early_stopping import apply_early_stopping
from redeemcast.models.settings import BoostingSettings
from redeemcast.models.trees import Node, TreeEnsemble
from redeemcast.session import create_literal_df
from redeemcast.sources.tables import read_table

SMALL_ENSEMBLE_SETTINGS = BoostingSettings(rounds=3)


def test_training_handles_single_class_and_non_finite_values(spark):
    df = create_literal_df(
        spark, [(None, 0), (math.inf, 0), (math.nan, 0)], "rate double, label int"
    )
    predictions = (
        fit_classifier(df, ["rate"], SMALL_ENSEMBLE_SETTINGS).score(df).collect()
    )
    assert [row.prob < 0.5 for row in predictions] == [True] * 3


def test_classifier_distinguishes_null_from_non_null_rates(spark):
    examples = [(None, 1), (-1.0, 0), (-1e9, 0), (0.9, 0)] * 30
    df = create_literal_df(spark, examples, "rate double, label int")
    predictions = fit_classifier(df, ["rate"]).score(df).collect()
    assert all((row.prob > 0.5) == row.label for row in predictions)


def test_positive_class_weight_increases_predicted_probability(spark):
    df = create_literal_df(
        spark, [(0, 1), (0, 0), (0, 0), (0, 0)] * 50, "x int, label int"
    )
    unweighted, weighted = (
        fit_classifier(
            df, ["x"], replace(SMALL_ENSEMBLE_SETTINGS, positive_weight=weight)
        )
        .score(df)
        .first()
        for weight in (1, 9)
    )
    assert unweighted.prob < 0.35 < 0.65 < weighted.prob


def test_tree_traversal_handles_thresholds_nulls_and_missing_nodes(spark):
    ensemble = TreeEnsemble(
        {
            2: {1: Node("x", 1.0, True), 2: Node(None, 1.0), 3: Node(None, 2.0)},
            5: {1: Node("x", 0.0, False), 3: Node(None, 10.0)},
            9: {
                1: Node("not offered", 0.0, True),
                2: Node(None, 100.0),
                3: Node(None, 200.0),
            },
        }
    )
    df = create_literal_df(spark, [(-1,), (0,), (1,), (None,)], "x int")
    margins = df.select("x", ensemble.margin(["x"])).collect()
    assert dict(margins) == {-1: 101, 0: 111, 1: 112, None: 111}
    staged_margins_df = ensemble.staged_margins(df.filter("x = 1"), ["x"])
    assert dict(staged_margins_df.collect()) == {2: 2, 5: 12, 9: 112}


@pytest.mark.parametrize(
    ("errors", "played", "best"),
    [
        ([], 0, None),
        ([3, 2, 1], 3, 3),
        ([2, 1, 1, 1, 0], 4, 2),
        ([3, 4, 2, 5, 1, 6], 6, 5),
    ],
)
def test_early_stopping_requires_strict_improvement_to_reset_patience(
    errors, played, best
):
    result = apply_early_stopping(dict(enumerate(errors, start=1)), patience=2)
    assert (len(result.errors), result.best) == (played, best)
