"""Skew-tolerant joins between rows and their group aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from redeemcast.session import materialize


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join `df` with an aggregate that has one row per join key.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle, so the aggregate has to be materialized first.
    """
    return df.join(materialize(aggregate_df), list(keys))
