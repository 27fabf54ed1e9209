"""Tests for cluster scalability: physical plans, skew handling and shared storage."""

from __future__ import annotations

import contextlib
import io
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from redeemcast.features.builder import with_features
from redeemcast.features.catalogue import STANDARD_FEATURES
from redeemcast.models.trees import Node, TreeEnsemble
from redeemcast.operators.folds import ALL_FOLDS, assign_folds
from redeemcast.operators.group_stats import with_group_stats
from redeemcast.operators.hot_keys import MIN_HOT_ROWS_CONF, HotKeys
from redeemcast.operators.lookup import join_profile
from redeemcast.operators.measures import Measure
from redeemcast.queries.inputs import load_labelled_log, scoring_log
from redeemcast.queries.registry import QUERIES
from redeemcast.session import CHECKPOINT_DIR_CONF, new_scratch_path, get_checkpoint_dir
from tests.conftest import configured


def get_explain_output(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_leftmost_operators(df) -> list[str]:
    """Return physical operator names from the plan root down to, but excluding, the leftmost scan."""
    node = df._jdf.queryExecution().executedPlan()
    operators = []
    node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
    while node.children().nonEmpty():
        operators.append(node.nodeName())
        node = node.children().head()
    return operators


def compute_max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_date_window_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_explain_output(QUERIES["date_window"](spark, small_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_received,20160302\)", plan
    )
    assert "discount_spec" not in re.search(r"ReadSchema: .*", plan).group()


def test_user_features_share_one_shuffle_across_folds(spark, small_dir):
    df = assign_folds(
        load_labelled_log(spark, small_dir), ALL_FOLDS, scoring_log(spark, small_dir)
    )
    features = [
        name for name in STANDARD_FEATURES if name.startswith(("h_user_", "w_user_"))
    ]
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_explain_output(with_features(df, features))
            )
        )
        == 1
    )


def test_high_cardinality_distinct_count_avoids_collect_set_for_non_hot_user(spark):
    df = spark.range(40_000).selectExpr("1 AS user_id", "id AS coupon_id")
    measures = {
        ("user_id",): {"coupons": Measure("distinct", "coupon_id", "coupon_id > 0")}
    }
    stats_df = with_group_stats(df, ("user_id",), measures, hot=HotKeys({}))
    assert "collect_set" not in get_explain_output(stats_df)
    assert stats_df.groupBy("coupons").count().collect() == [(39_999, 40_000)]


def test_non_hot_receipts_are_shuffled_twice_even_with_hot_keys_present(
    spark, awkward_dir, as_if_large
):
    matrix_df = QUERIES["training_matrix"](spark, awkward_dir)
    assert "_salt" in get_explain_output(
        matrix_df
    ) and "collect_set" not in get_explain_output(matrix_df)
    assert get_leftmost_operators(matrix_df).count("Exchange") == 2


@pytest.mark.parametrize("name", ["window_merchant", "window_coupon", "window_rate"])
def test_hot_key_does_not_force_shuffle_before_broadcast_join(spark, awkward_dir, name):
    with configured(spark, {MIN_HOT_ROWS_CONF: "3"}):
        receipts_df = QUERIES[name](spark, awkward_dir)
        assert "_salt" in get_explain_output(
            receipts_df
        ) and "REPARTITION" not in get_explain_output(receipts_df)
        operators = get_leftmost_operators(receipts_df)
    assert operators.count("Exchange") == (0 if "BroadcastHashJoin" in operators else 1)
    assert name != "window_merchant" or "BroadcastHashJoin" in operators


def test_trees_are_compiled_outside_whole_stage_codegen(spark, fixed_partitions):
    ensemble = TreeEnsemble(
        {1: {1: Node("id", 1.5), 2: Node(None, 1.0), 3: Node(None, 2.0)}}
    )
    operators = get_leftmost_operators(spark.range(3).select(ensemble.margin(["id"])))
    assert operators[0] == "Project" and operators[1].startswith("WholeStageCodegen")


def test_top_users_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_explain_output(QUERIES["top_users_per_coupon"](spark, small_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name", ["csv_rejects", "temporal_folds", "middle_window", "validate_logs"]
)
def test_generated_methods_stay_within_jit_size_limit(
    spark, small_dir, fixed_partitions, name
):
    generated_code = get_explain_output(QUERIES[name](spark, small_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8000


@pytest.mark.parametrize(
    "name",
    [
        "training_matrix",
        "trailing_history_features",
        "compare_runs",
        "coupon_auc_interval",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, awkward_dir, as_if_large, name
):
    plan = get_explain_output(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize("item", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_hot_key_is_distributed_across_partitions(
    spark, as_if_large, fixed_partitions, item
):
    skewed_df = spark.range(0, 32_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", f"{item} item"
    )
    measures = {("key",): {"size": Measure("count")}}
    joined_df = join_profile(
        skewed_df, spark.range(9).selectExpr("id AS key", "1 AS size"), ["key"]
    )
    for result_df in (joined_df, with_group_stats(skewed_df, ("key",), measures)):
        assert compute_max_partition_share(result_df.checkpoint()) < 0.25


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_CONF) in new_scratch_path(spark, "table")
    assert new_scratch_path(spark, "table") != new_scratch_path(spark, "table")


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(mock_spark)
