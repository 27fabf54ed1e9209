"""Tests for distributed boosting against the reference implementation on synthetic data."""

from __future__ import annotations

import math
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemcast.models import boosting, examples
from redeemcast.models.binning import fit_binning
from redeemcast.models.blocks import ExampleBlock
from redeemcast.models.boosting import fit_classifier, fit_regressor
from redeemcast.models.early_stopping import EarlyStopping, negative_auc
from redeemcast.models.examples import (
    BinnedDataset,
    deduplicate_examples,
    choose_num_partitions,
)
from redeemcast.models.growth import GrowingTree
from redeemcast.models.settings import REGRESSOR_SETTINGS, BoostingSettings
from redeemcast.models.trees import StoredEnsemble, sigmoid
from redeemcast.session import materialize, create_literal_df
from tests.plain_boosting import (
    compute_pairwise_auc,
    collect_numeric_columns,
    fit_predict_greedy_tree,
    compute_logistic_derivatives,
    predict_tree,
    route_rows_to_nodes,
)

FEATURES = [f"x{i}" for i in range(10)]
NO_SUBSAMPLING = {
    "row_fraction": 1.0,
    "tree_feature_fraction": 1.0,
    "level_feature_fraction": 1.0,
}


def make_synthetic_rows(spark, seed: int, num_rows: int = 2500):
    """Generate labelled rows with eight values per feature. Nulls act as high in x0, low in x1."""
    rng = np.random.default_rng(seed)
    values = rng.integers(-3, 5, (num_rows, len(FEATURES))).astype(float)
    is_missing = rng.random(values.shape) < 0.1
    imputed = np.where(is_missing, [5, -4, *[0] * 8], values)
    odds = np.exp(
        imputed @ np.linspace(0.4, 0.05, 10) + 0.2 * imputed[:, 2] * imputed[:, 3] - 2
    )
    labels = (rng.random(num_rows) < odds / (1 + odds)).astype(int).tolist()
    rows = [
        (*row, label) for row, label in zip(np.where(is_missing, None, values), labels)
    ]
    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int"
    return materialize(create_literal_df(spark, rows + rows[:200], schema))


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_rows(spark, 1)


@pytest.fixture(scope="module")
def columns(rows):
    return collect_numeric_columns(rows)


def test_binning_uses_quantiles_and_isolates_frequent_and_missing_values(spark):
    edge_values = (
        "array(NULL, double('-inf'), -1D, -0D, 0D, 0.95D, double('inf'), double('nan'))"
    )
    df = spark.range(40_000).selectExpr(
        "exp(id / 1000) AS skewed",
        "IF(id % 4 = 0, id, 20000) AS spiked",
        f"{edge_values}[int(id % 8)] AS odd",
        "int(NULL) AS empty",
    )
    binning = fit_binning(df, df.columns, 20)
    (batch,) = df.toArrow().combine_chunks().to_batches()
    skewed_bins, spiked_bins, edge_value_bins, null_bins = binning.bins_of(batch).T
    assert np.bincount(skewed_bins)[2:] == pytest.approx([2000] * 20, abs=2)
    assert 30_001 in np.bincount(spiked_bins) and len(set(spiked_bins)) >= 15
    assert (
        edge_value_bins[:8].tolist() == [0, 1, 3, 4, 4, 5, 6, 6] and not null_bins.any()
    )
    repartitioned_binning = fit_binning(df.repartition(7), df.columns, 20)
    assert all(map(np.array_equal, binning.cuts, repartitioned_binning.cuts))


def test_leaf_value_is_regularised_newton_step(spark):
    train_df = create_literal_df(
        spark, [(0, 1), (0, 0), (0, 0), (0, 0)], "x int, label int"
    )
    settings = BoostingSettings(rounds=1, **NO_SUBSAMPLING)
    model = fit_classifier(train_df, ["x"], settings, margin=F.lit(0))
    (leaf,) = model.trees.to_nodes(spark).collect()
    assert leaf.node_value == pytest.approx(0.05 * (1 - 4 * 0.5) / (4 * 0.25 + 1))


@pytest.mark.parametrize(
    "limits", [{}, {"regularisation": 9.0, "min_cover": 7.3, "min_gain": 2.0}]
)
def test_sequential_trees_match_greedy_reference(rows, columns, limits):
    settings = BoostingSettings(3, 0.3, 4, trees_at_once=1, **NO_SUBSAMPLING, **limits)
    model = fit_classifier(rows, FEATURES, settings, margin=F.expr("ifnull(x9, 0) / 7"))
    margins = np.nan_to_num(columns["x9"]) / 7
    features = {name: columns[name] for name in FEATURES}
    for tree in model.trees.trees.values():
        expected = fit_predict_greedy_tree(
            features, *compute_logistic_derivatives(columns["label"], margins), settings
        )
        assert predict_tree(tree, columns) == pytest.approx(expected, abs=1e-7)
        margins += expected


def test_max_leaves_produces_best_first_tree(rows, columns):
    settings = replace(REGRESSOR_SETTINGS, rounds=2, trees_at_once=1, **NO_SUBSAMPLING)
    first_tree, second_tree = fit_regressor(
        rows, FEATURES, settings
    ).trees.trees.values()
    residuals = columns["label"] - predict_tree(first_tree, columns)
    features = dict(columns)
    hessians = np.ones_like(features.pop("label"))
    assert predict_tree(second_tree, columns) == pytest.approx(
        fit_predict_greedy_tree(features, residuals, hessians, settings), abs=1e-7
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-7)
    assert len(second_tree) == 2 * 31 - 1 and max(second_tree) > 63


def test_pipelined_trees_take_one_pass_each_with_exact_leaf_values(rows, columns):
    with mock.patch.object(boosting, "_deepen", wraps=boosting._deepen) as deepen_spy:
        settings = BoostingSettings(30, 0.3, row_fraction=1.0)
        model = fit_classifier(rows, FEATURES, settings, margin=F.lit(0))
    assert deepen_spy.call_count == 30 + 4
    margins = np.zeros_like(columns["label"])
    for tree in model.trees.trees.values():
        neg_gradients, hessians = compute_logistic_derivatives(
            columns["label"], margins
        )
        for node_id, mask in route_rows_to_nodes(tree, columns).items():
            assert hessians[mask].sum() >= 1 - 1e-6
            if tree[node_id].feature is None:
                newton_step = neg_gradients[mask].sum() / (hessians[mask].sum() + 1)
                assert tree[node_id].value == pytest.approx(0.3 * newton_step, abs=1e-7)
        margins += predict_tree(tree, columns)


def test_default_regressor_trees_have_31_leaves_with_at_least_20_rows_each(
    rows, columns
):
    for tree in fit_regressor(rows, FEATURES).trees.trees.values():
        assert sum(node.feature is None for node in tree.values()) == 31
        assert (
            min(mask.sum() for mask in route_rows_to_nodes(tree, columns).values())
            >= 20
        )


def test_rare_nulls_in_high_cardinality_feature_get_separate_branch(spark):
    rates_df = spark.range(20_000).selectExpr(
        "CASE id % 101 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 101 / 100 END AS rate",
        "int(id % 101 = 0) AS label",
    )
    nodes_df = fit_classifier(rates_df, ["rate"]).trees.to_nodes(spark)
    scored_df = StoredEnsemble(nodes_df).with_margin(rates_df.distinct(), ["rate"])
    scores = dict(scored_df.select("rate", sigmoid(scored_df.margin)).collect())
    assert scores.pop(None) > 0.9
    assert len(scores) == 100 and max(scores.values()) < 0.01


def test_per_level_features_are_sampled_from_per_tree_subset(rows):
    settings = BoostingSettings(rounds=12, level_feature_fraction=0.3)
    model = fit_classifier(rows, FEATURES, settings)
    for tree in model.trees.trees.values():
        level_features = {
            (node_id.bit_length(), node.feature)
            for node_id, node in tree.items()
            if node[0]
        }
        assert 2 < len({feature for _, feature in level_features}) <= 7
        assert np.bincount([level for level, _ in level_features]).max() <= 2
    assert len(model.trees.split_counts()) > 7


def test_subsampling_fraction_applies_to_unique_and_duplicate_rows():
    row_counts = np.array([1] * 50_000 + [1000])
    sampling_keys = np.random.default_rng(0).integers(2**62, size=len(row_counts))
    block = ExampleBlock(None, None, row_counts, sampling_keys, None)
    num_bins = np.array([3])
    seeds = [
        GrowingTree(i, num_bins, REGRESSOR_SETTINGS).frontier.draw for i in (0, 4, 5)
    ]
    sample, reused_sample, new_sample = (block.drawn(seed, 0.8) for seed in seeds)
    assert np.array_equal(sample, reused_sample) and sample[-1] == 800
    assert sample[:-1].mean() == pytest.approx(0.8, abs=0.01)
    assert (sample * new_sample)[:-1].mean() == pytest.approx(0.64, abs=0.01)


def test_no_tree_is_started_after_early_stopping(spark, rows):
    holdout_df = make_synthetic_rows(spark, 2)
    settings = BoostingSettings(learning_rate=0.9)
    early_stopping = EarlyStopping(holdout_df, negative_auc)
    with mock.patch.object(boosting, "GrowingTree", wraps=GrowingTree) as tree_spy:
        model = fit_classifier(rows, FEATURES, settings, early_stopping)
    assert tree_spy.call_count == len(model.trees.trees) == model.replay.best + 5 < 100

    columns = collect_numeric_columns(holdout_df)
    staged_margins = np.cumsum(
        [predict_tree(tree, columns) for tree in model.trees.trees.values()], axis=0
    )
    expected = [
        -compute_pairwise_auc(columns["label"], margins) for margins in staged_margins
    ]
    assert list(model.replay.errors.values()) == pytest.approx(expected)


def test_trees_are_unaffected_by_partitioning_or_cache_eviction(
    spark, rows, monkeypatch
):
    settings = BoostingSettings(rounds=4)
    expected = fit_classifier(rows, FEATURES, settings).trees
    original_add = BinnedDataset.add

    def add_and_clear_cache(self, tree):
        original_add(self, tree)
        spark.catalog.clearCache()

    monkeypatch.setattr(BinnedDataset, "add", add_and_clear_cache)
    monkeypatch.setattr(examples, "_FAN_IN", 2)
    monkeypatch.setattr(examples, "_TREES_PER_STORE", 2)
    repartitioned_model = fit_classifier(
        rows.repartition(5), FEATURES, replace(settings, partitions=7)
    )
    assert repartitioned_model.trees == expected


def test_deduplication_shuffles_once_and_partitions_scale_with_row_count(rows):
    deduplicated_df = deduplicate_examples(
        rows, fit_binning(rows, FEATURES, 8), F.lit(0), partitions=3
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert [choose_num_partitions(10**power) for power in (1, 6, 8, 10)] == [
        1,
        8,
        200,
        20_000,
    ]


@pytest.mark.parametrize(("values", "blocks"), [(2, 1), (40, 4), (50, 8)])
def test_block_count_scales_with_distinct_rows_without_data_loss(spark, values, blocks):
    feature_exprs = [f"id DIV {values**i} % {values} AS x{i}" for i in range(3)]
    train_df = spark.range(250_000).selectExpr(*feature_exprs, "int(id % 2) AS label")
    with BinnedDataset(
        train_df, fit_binning(train_df, FEATURES[:3], 64), F.lit(0), 250_000
    ) as binned:
        counts = binned.total(
            lambda block: np.array([1, len(block.copies), block.copies.sum()])
        )
    assert counts.tolist() == [blocks, values**3, 250_000]


@pytest.mark.parametrize(
    "wrong", [{"row_fraction": 0}, {"max_depth": 63}, {"rounds": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        BoostingSettings(**wrong)


def test_rejects_non_binary_labels(spark):
    unlabelled_df = create_literal_df(spark, [(math.pi, None)], "x double, label int")
    with pytest.raises(ValueError, match="other than 0 and 1"):
        fit_classifier(unlabelled_df, ["x"])
