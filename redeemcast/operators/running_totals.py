"""Distributed running totals that do not require a group to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemcast.session import materialize


def with_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` and materialize it with the bucket ID in `stretch`.

    Buckets are of similar size, and their IDs increase along `order_by`.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    return materialize(partitioned_df.withColumn("stretch", F.spark_partition_id()))


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    bucket_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the running total of `amount` per key, including the current row.

    Each key's rows are ordered by `bucket_col`, then by `order_by`. Buckets are sorted
    independently, and only their totals are combined across tasks. Neither `keys` nor `bucket_col`
    may contain nulls.
    """
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys, bucket_col)
        .agg(F.sum(amount).alias(output_col))
        .withColumn(
            output_col, F.coalesce(F.sum(output_col).over(offset_window), F.lit(0))
        )
    )
    running_window = (
        Window.partitionBy(*keys, bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = df.join(offsets_df, [*keys, bucket_col])
    return joined_df.withColumn(
        output_col, F.col(output_col) + F.sum(amount).over(running_window)
    )
