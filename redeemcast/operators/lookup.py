"""Many-to-one left joins that enrich each row with the profile for its join key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.operators.hot_keys import HotKeys, find_hot_keys
from redeemcast.session import materialize, get_shuffle_partitions

ROW_NO = "row_no"
JOIN_ROWS_CONF = "spark.redeemcast.joinRowsPerTask"
_DEFAULT_JOIN_ROWS = 1_000_000
_SALT = "_salt"
_SALT_COLUMNS = 7
_EXACT_TYPES = frozenset({"boolean", "int", "bigint", "date", "string"})
_MAX_BROADCAST_BYTES = 32 * 2**20


def join_profile(
    df: DataFrame,
    profile_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, float] | None = None,
    hot: HotKeys | None = None,
    count: int = 0,
) -> DataFrame:
    """Left join `df` to `profile_df`, which must have one row per key.

    Rows with an unmatched or null key get `defaults`. Each hot key is salted into a number of
    buckets based on its row count, and only the profile rows of hot keys are replicated. No join
    strategy is forced by default: profiles grow with the log, so Spark chooses based on their size.

    Pass `hot` to reuse hot key detection across joins. For wide rows and a profile too large to
    broadcast, pass the estimated row count of `df` as `count`. If a shuffle partition would exceed
    `spark.redeemcast.joinRowsPerTask` rows, both sides are shuffled into more partitions.
    """
    hot = hot or find_hot_keys(df, [keys])
    if hot.most_slices(keys) == 1:
        joined_df = _repartition_and_join(df, profile_df, keys, count)
    else:
        joined_df = _salted_join(df, profile_df, keys, hot.slices_of(keys), count)
    return joined_df.fillna(dict(defaults)) if defaults else joined_df


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Materialize `df` with a unique `row_no`, so salted joins distribute duplicates evenly."""
    return materialize(df.withColumn(ROW_NO, F.monotonically_increasing_id()))


def join_small_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join `lookup_df` if it is small enough, otherwise fall back to `join_profile`."""
    lookup_df = materialize(lookup_df)
    (size_bytes,) = lookup_df.selectExpr(
        "sum(octet_length(to_json(struct(*))))"
    ).first()
    if (size_bytes or 0) <= _MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return join_profile(df, lookup_df, keys)


def _repartition_and_join(
    df: DataFrame, profile_df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Left join, repartitioning first if the shuffle partitions would be too large.

    Each task sorts all its rows, and Spark may coalesce unskewed partitions but never splits them.
    """
    spark = df.sparkSession
    min_partitions = count / int(
        spark.conf.get(JOIN_ROWS_CONF, str(_DEFAULT_JOIN_ROWS))
    )
    if min_partitions > get_shuffle_partitions(spark):
        cores = spark.sparkContext.defaultParallelism
        num_partitions = math.ceil(min_partitions / cores) * cores
        df = df.repartition(num_partitions, *keys)
        profile_df = profile_df.repartition(num_partitions, *keys)
    return df.join(profile_df, list(keys), "left")


def _salted_join(
    df: DataFrame,
    profile_df: DataFrame,
    keys: Sequence[str],
    num_buckets: Column,
    count: int,
) -> DataFrame:
    df_types = dict(df.dtypes)
    profile_types = dict(profile_df.dtypes)
    if any(df_types[key] != profile_types[key] for key in keys):
        raise ValueError(
            f"The keys {list(keys)} must have the same types on both sides."
        )

    # The salt must be deterministic across task retries, which rules out random numbers and
    # floating-point sums. Hashing the partition ID preserves the existing spread of duplicate rows.
    exact_cols = [
        f"`{name}`" for name, dtype in df_types.items() if dtype in _EXACT_TYPES
    ]
    hash_cols = exact_cols[:_SALT_COLUMNS] + ([ROW_NO] if ROW_NO in df_types else [])
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_buckets).cast(
        "int"
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    df = df.withColumn(_SALT, row_salt)
    profile_df = profile_df.withColumn(_SALT, all_salts)
    return _repartition_and_join(df, profile_df, [*keys, _SALT], count).drop(_SALT)
