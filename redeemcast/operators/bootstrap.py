"""Bootstrap confidence intervals for a mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.operators.running_totals import with_running_total
from redeemcast.session import materialize, get_shuffle_partitions


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    unit: str,
    value: str,
    confidence: float = 0.95,
    replicates: int = 1000,
    block_size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return each key's `units` count, `mean` of `value`, and confidence interval (`low`, `high`).

    `df` must have one row per key and `unit`. Each replicate samples as many units as the key has,
    with replacement, in two stages: it allocates draws to blocks of `block_size` units, then
    samples within each block. This is equivalent to the standard bootstrap for any block size.
    Sampling is hash-based, so the interval is independent of row order and task retries.
    """
    df = materialize(df.select(*keys, unit, value))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    sample_expr = (
        f"pool[int(pmod(xxhash64({seed}, block, replicate, draw), size(pool)))]"
    )
    means_df = (
        _draws_per_block(df, keys, replicates, block_size, seed)
        .repartition(parallelism, *keys, "block")
        .join(_blocks(df, keys, unit, value, block_size), [*keys, "block"])
        .selectExpr("*", "explode(sequence(1, draws)) AS draw")
        .groupBy(*keys, "block", "replicate", "draws")
        # Cast block totals to decimal so that their sum is independent of summation order.
        .agg(F.expr(f"CAST(sum({sample_expr}) AS DECIMAL(38, 18)) AS total"))
        .groupBy(*keys, "replicate")
        .agg(F.expr("double(sum(total)) / sum(draws) AS resampled"))
    )
    tail_prob = (1 - confidence) / 2
    bounds_df = means_df.groupBy(*keys).agg(
        F.expr(
            f"percentile_disc({tail_prob}) WITHIN GROUP (ORDER BY resampled) AS low"
        ),
        F.expr(
            f"percentile_disc({1 - tail_prob}) WITHIN GROUP (ORDER BY resampled) AS high"
        ),
    )
    observed_df = df.groupBy(*keys).agg(
        F.count("*").alias("units"),
        F.avg(value).alias("mean"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    # Clamp to the observed range: rounding can push the mean of identical values just outside it.
    clamped = (
        f"least(greatest({bound}, lowest), highest) AS {bound}"
        for bound in ("low", "high")
    )
    return observed_df.join(bounds_df, list(keys)).selectExpr(
        *keys, "units", "mean", *clamped
    )


def _blocks(
    df: DataFrame, keys: Sequence[str], unit: str, value: str, block_size: int
) -> DataFrame:
    """Collect each key's values into a `pool` per `block`; all but the last hold `block_size`."""
    n_buckets = get_shuffle_partitions(df.sparkSession)
    hashed_df = df.withColumn("place", F.shiftrightunsigned(F.xxhash64(unit), 32))
    hashed_df = hashed_df.withColumn(
        "stretch", F.shiftright(F.col("place") * n_buckets, 32)
    )
    return (
        with_running_total(
            hashed_df, "rank", F.lit(1), keys, "stretch", ["place", unit]
        )
        .groupBy(*keys, F.expr(f"(rank - 1) DIV {block_size} AS block"))
        .agg(F.sort_array(F.collect_list(value)).alias("pool"))
    )


def _draws_per_block(
    df: DataFrame, keys: Sequence[str], replicates: int, block_size: int, seed: int
) -> DataFrame:
    """Count the multinomial `draws` per replicate and block, aggregating before the shuffle."""
    block_expr = (
        f"pmod(xxhash64({seed}, replicate, draw), count) DIV {block_size} AS block"
    )
    return (
        df.groupBy(*keys)
        .count()
        .selectExpr("*", f"explode(sequence(1, {replicates})) AS replicate")
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *keys, "replicate"
        )
        .selectExpr("*", f"explode(sequence(1, count, {block_size})) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {block_size - 1}, count))) AS draw",
        )
        .groupBy(*keys, "replicate", F.expr(block_expr))
        .agg(F.count("*").alias("draws"))
    )
