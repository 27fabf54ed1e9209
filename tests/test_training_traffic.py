"""Tests for the volume of data collected to the driver during training, using synthetic data."""

from __future__ import annotations

import pickle

import pytest
from pyspark import RDD

from redeemcast.models.boosting import fit_classifier, fit_regressor
from redeemcast.models.settings import BoostingSettings

FEATURES = [f"x{i}" for i in range(10)]


@pytest.mark.parametrize("fit", [fit_classifier, fit_regressor])
def test_collected_bytes_are_bounded_and_independent_of_partition_count(
    spark, monkeypatch, fit
):
    feature_exprs = (
        f"pmod(hash(id, {i}), 60) AS {name}" for i, name in enumerate(FEATURES)
    )
    df = spark.range(3000).selectExpr(*feature_exprs, "int(id % 3 = 0) AS label")
    collected_bytes = []

    def track_result_size(action):
        def wrapper(input_df):
            result = action(input_df)
            collected_bytes[-1] += len(pickle.dumps(result))
            return result

        return wrapper

    for action_name in ("collect", "toArrow"):
        monkeypatch.setattr(
            type(df), action_name, track_result_size(getattr(type(df), action_name))
        )
    for num_partitions in (1, 4):
        collected_bytes.append(0)
        fit(df, FEATURES, BoostingSettings(rounds=2, partitions=num_partitions))
    assert collected_bytes[0] == collected_bytes[1] < 30_000


@pytest.mark.parametrize("fit", [fit_classifier, fit_regressor])
def test_training_passes_collect_best_splits_without_histograms(
    spark, monkeypatch, fit
):
    feature_exprs = (
        f"pmod(hash(id, {i}), 60) AS {name}" for i, name in enumerate(FEATURES)
    )
    df = spark.range(3000).selectExpr(*feature_exprs, "int(id % 3 = 0) AS label")
    original_collect = RDD.collect
    collected_bytes = []

    def collect_and_track_size(rdd):
        result = original_collect(rdd)
        collected_bytes[-1] += len(pickle.dumps(result))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_track_size)
    for num_partitions in (1, 4):
        collected_bytes.append(0)
        fit(df, FEATURES, BoostingSettings(rounds=2, partitions=num_partitions))
    assert 0 < collected_bytes[0] == collected_bytes[1] < 15_000
