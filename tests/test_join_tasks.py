"""Tests for partition sizes when joining receipts to offers, using a synthetic log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from redeemcast.features.builder import with_features
from redeemcast.operators.cleaning import clean_and_label
from redeemcast.operators.folds import TRAIN, assign_folds
from redeemcast.operators.hot_keys import MIN_HOT_ROWS_CONF
from tests.conftest import configured

FEATURES = ["w_merchant_received", "w_coupon_received"]
SMALL_TASK_CONF = {
    "spark.redeemcast.joinRowsPerTask": "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_CONF: "500",
}


@pytest.mark.parametrize("popular", [0, 3000], ids=["even offers", "one hot offer"])
def test_offer_join_scales_beyond_session_shuffle_partitions(spark, popular):
    offer_id_expr = f"IF(id < {popular}, 0, id DIV 3)"
    log_df = spark.range(24_000).selectExpr(
        "id AS user_id",
        f"{offer_id_expr} AS merchant_id",
        f"{offer_id_expr} AS coupon_id",
        f"array('30:5', '0.9', NULL)[{offer_id_expr} % 3] AS discount_spec",
        "1 AS distance",
        "20160520 AS date_received",
        "int(NULL) AS date_used",
    )
    with configured(spark, SMALL_TASK_CONF):
        receipts_df = with_features(
            assign_folds(clean_and_label(log_df), [TRAIN]), FEATURES
        )
        expected_count_expr = f"IF(user_id < {popular}, {popular}, 3)"
        is_correct = F.expr(
            " AND ".join(f"{name} = {expected_count_expr}" for name in FEATURES)
        )
        partition_stats = (
            receipts_df.groupBy(F.spark_partition_id(), is_correct).count().collect()
        )
    _, correct_flags, row_counts = zip(*partition_stats)
    assert all(correct_flags) and sum(row_counts) == 24_000
    assert max(row_counts) < 1500
