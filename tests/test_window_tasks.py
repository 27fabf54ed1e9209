"""Tests for partition sizes when computing group statistics with window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from redeemcast.operators.group_stats import with_group_stats
from redeemcast.operators.hot_keys import MIN_HOT_ROWS_CONF
from redeemcast.operators.measures import Measure
from tests.conftest import configured


@pytest.mark.parametrize("count", [30_000, 150_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, count):
    df = spark.range(count).selectExpr("id DIV 3 AS user_id")
    with configured(
        spark, {"spark.redeemcast.windowRowsPerTask": "5000", MIN_HOT_ROWS_CONF: "500"}
    ):
        stats_df = with_group_stats(
            df, ("user_id",), {("user_id",): {"size": Measure("count")}}
        )
        partition_stats = (
            stats_df.groupBy(F.spark_partition_id(), "size").count().collect()
        )
    _, group_sizes, row_counts = zip(*partition_stats)
    assert (
        set(group_sizes) == {3} and sum(row_counts) == count and max(row_counts) < 6000
    )
