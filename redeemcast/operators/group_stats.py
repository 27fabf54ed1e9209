"""Add group-level aggregates to each row for multiple sets of grouping keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.operators.hot_keys import HotKeys, Keys, find_hot_keys
from redeemcast.operators.lookup import ROW_NO, join_profile, with_row_numbers
from redeemcast.operators.measures import (
    Measures,
    get_measure_defaults,
    aggregate_measures,
)

Groupings = Mapping[Keys, Measures]

WINDOW_ROWS_CONF = "spark.redeemcast.windowRowsPerTask"
_DEFAULT_WINDOW_ROWS = 300_000


def with_group_stats(
    df: DataFrame,
    partition_keys: Keys,
    groupings: Groupings,
    keep: str = "true",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each grouping's measures to the rows that match the `keep` predicate.

    Every key set in `groupings` must start with `partition_keys`, e.g. (user), (user, coupon) and
    (user, day). Non-hot keys then need a single shuffle for all groupings, which are computed with
    window functions. A window would send all rows of a hot key to one task, so those rows are
    aggregated map-side instead and the results are joined back with salted joins.

    Rows that fail `keep` contribute to the measures but are not returned. Rows with a hot partition
    key retain their `row_no` for salting downstream joins; it is null on all other rows.
    """
    if any(keys[: len(partition_keys)] != partition_keys for keys in groupings):
        raise ValueError(
            f"Every key set must start with {partition_keys}: {list(groupings)}"
        )
    hot = hot or find_hot_keys(df, [partition_keys, *groupings])
    is_hot = hot.condition(partition_keys)
    if is_hot is None:
        return _group_stats_via_windows(
            _repartition_by_owner(df, partition_keys, hot.rows), groupings, keep
        )
    non_hot_df = _group_stats_via_windows(
        _repartition_by_owner(df.filter(~is_hot), partition_keys, hot.rows),
        groupings,
        keep,
    )
    return non_hot_df.unionByName(
        _group_stats_via_joins(df.filter(is_hot), groupings, keep, hot)
    )


def _repartition_by_owner(
    df: DataFrame, partition_keys: Keys, estimated_rows: int
) -> DataFrame:
    """Shuffle about `count` rows so that a task gets `spark.redeemcast.windowRowsPerTask` at most.

    Spark would size the tasks by the narrow, compressed rows of the shuffle. But a task holds its
    rows once for each sort, wider every time, which takes many times that memory.
    """
    spark = df.sparkSession
    min_partitions = estimated_rows / int(
        spark.conf.get(WINDOW_ROWS_CONF, str(_DEFAULT_WINDOW_ROWS))
    )
    if min_partitions <= 1:
        return df.repartition(*partition_keys)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(min_partitions / cores) * cores, *partition_keys)


def _group_stats_via_windows(
    df: DataFrame, groupings: Groupings, keep: str
) -> DataFrame:
    # Groupings that only read rows matching `keep` run after the filter, to sort less data.
    post_filter = {
        keys: measures
        for keys, measures in groupings.items()
        if all(measure.where == keep for measure in measures.values())
    }
    pre_filter = {
        keys: measures
        for keys, measures in groupings.items()
        if keys not in post_filter
    }
    filtered_df = _with_window_aggregates(df, pre_filter).filter(keep)
    return _with_window_aggregates(filtered_df, post_filter).withColumn(
        ROW_NO, F.expr("bigint(NULL)")
    )


def _with_window_aggregates(df: DataFrame, groupings: Groupings) -> DataFrame:
    exprs_by_sort_keys = defaultdict(list)
    flag_cols = []
    for keys, measures in groupings.items():
        for name, measure in measures.items():
            flag_col = f"_first_for_{name}"
            exprs_by_sort_keys[keys].append(
                f"{measure.per_row(keys, flag_col)} AS {name}"
            )
            if measure.statistic == "distinct":
                sort_keys = (*keys, measure.value)
                exprs_by_sort_keys[sort_keys].append(
                    f"{measure.first_of_value(keys)} AS {flag_col}"
                )
                flag_cols.append(flag_col)
    # Reverse order runs longer sort keys before their prefixes, which reuse the ordering and flags.
    for sort_keys in sorted(exprs_by_sort_keys, reverse=True):
        df = df.selectExpr("*", *exprs_by_sort_keys[sort_keys])
    return df.drop(*flag_cols)


def _group_stats_via_joins(
    df: DataFrame, groupings: Groupings, keep: str, hot: HotKeys
) -> DataFrame:
    df = with_row_numbers(df)
    result_df = df.filter(keep)
    for keys, measures in groupings.items():
        profile_df = aggregate_measures(df, keys, measures)
        result_df = join_profile(
            result_df, profile_df, keys, get_measure_defaults(measures), hot
        )
    return result_df
