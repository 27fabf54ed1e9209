"""Tests that feature building, training and scoring avoid redundant computation."""

from __future__ import annotations

from unittest import mock

import numpy as np
from pyspark.sql import functions as F

from redeemcast.features.builder import with_features
from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.models import examples
from redeemcast.models.binning import Binning
from redeemcast.models.blocks import BinnedTree, Split
from redeemcast.models.trees import Node, TreeEnsemble
from redeemcast.operators.folds import LABELLED_FOLDS, assign_folds
from redeemcast.queries.inputs import load_labelled_log
from tests.test_scale import get_explain_output, get_leftmost_operators


def test_user_features_share_sort_and_window_operators(spark, small_dir):
    df = assign_folds(load_labelled_log(spark, small_dir), LABELLED_FOLDS)
    features = [
        name for name in STANDARD_FEATURES if name.startswith(("h_user_", "w_user_"))
    ]
    operators = get_leftmost_operators(with_features(df, features))
    assert (operators.count("Sort"), operators.count("Window")) == (4, 6)


def test_hot_user_filter_runs_before_rows_are_exploded_into_folds(
    spark, awkward_dir, as_if_large
):
    df = assign_folds(load_labelled_log(spark, awkward_dir), LABELLED_FOLDS)
    plan = get_explain_output(with_features(df, ["h_user_received"]), "simple")
    assert plan.index("Generate inline") < plan.index("xxhash64(user_id")


def test_shared_split_condition_is_not_hoisted_as_common_subexpression(spark):
    tree = {1: Node("id", 1.5), 2: Node(None, 1.0), 3: Node(None, 2.0)}
    scored_df = spark.range(3).select(TreeEnsemble({1: tree, 2: tree}).margin(["id"]))
    equivalent_exprs = (
        spark._jvm.org.apache.spark.sql.catalyst.expressions.EquivalentExpressions(
            False
        )
    )
    margin_expr = scored_df._jdf.queryExecution().optimizedPlan().expressions().last()
    equivalent_exprs.addExprTree(
        margin_expr, getattr(equivalent_exprs, "addExprTree$default$2")()
    )
    assert equivalent_exprs.getCommonSubexpressions().isEmpty()
    assert scored_df.collect() == [(2.0,), (2.0,), (4.0,)]


def test_training_passes_skip_block_conversion_and_survive_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr(examples, "_TREES_PER_STORE", 2)
    df = spark.range(100).selectExpr("id % 10 AS x", "0 AS label")
    binning = Binning(["x"], [np.arange(10.0)])
    with (
        examples.BinnedDataset(df, binning, F.lit(0), 100, partitions=2) as dataset,
        mock.patch.object(type(df), "mapInArrow", side_effect=AssertionError),
    ):
        for num_trees in range(1, 6):
            dataset.add(BinnedTree({1: Split(0, 4, False)}, {2: 1.0, 3: 0.0}))
            margin_sum = dataset.total(
                lambda block: np.array([block.margins @ block.copies])
            )
            assert margin_sum.tolist() == [30 * num_trees]
            for cached_rdd in list(
                spark.sparkContext._jsc.getPersistentRDDs().values()
            ):
                cached_rdd.unpersist(True)
