"""Bucket the scores of hot keys into ranges to avoid sorting them in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.operators.hot_keys import HotKeys

_MAX_SCORE_RANGES = 10_000


def with_score_range(
    score_counts_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add a `range` bucket ID to `score_counts_df` that increases with `prob` (0 for non-hot keys).

    Bucket boundaries are approximate quantiles of `prob` over the hot key rows of `reference_df`.
    """
    is_hot = hot.condition(keys)
    if is_hot is None:
        return score_counts_df.withColumn("range", F.lit(0))
    num_buckets = min(hot.most_slices(keys), _MAX_SCORE_RANGES)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = reference_df.filter(is_hot).approxQuantile(
        "prob", probabilities, relativeError=0.25 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="prob", outputCol="range"
    ).transform(score_counts_df)
    return bucketed_df.withColumn(
        "range", F.when(is_hot, F.col("range")).otherwise(0).cast("int")
    )
