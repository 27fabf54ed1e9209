"""ROC AUC per group: the fraction of positive-negative pairs that the scores rank correctly.

Pairs are never materialized. Class counts are aggregated by score, and each positive is credited
with the cumulative count of lower-scored negatives plus half of the tied ones. The total, `wins`,
is the Mann-Whitney U statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemcast.functions.numbers import is_finite
from redeemcast.operators.hot_keys import find_hot_keys
from redeemcast.operators.score_ranges import with_score_range

_SKETCH_SHARDS = 64
_PAIR_COUNT_SQL = "double(positives) * negatives"
_AUC_SQL = f"try_divide(least(wins, {_PAIR_COUNT_SQL}), {_PAIR_COUNT_SQL}) AS auc"


def has_valid_label_and_score() -> Column:
    """Return a predicate for rows with a `label` of 0 or 1 and a finite `prob`."""
    return is_finite("prob") & F.expr("label IS NOT NULL AND label IN (0, 1)")


def count_classes_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per key and `prob`. Counts are additive across batches."""
    return merge_tallies(_to_class_counts(scored_df, keys), keys)


def merge_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum class counts by key and `prob`."""
    return tallies.groupBy(*keys, "prob").agg(*_sum_columns("positives", "negatives"))


def roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `positives`, `negatives` and the exact `auc` (null if a class is absent) per key.

    Rows with an invalid label or score are not counted, but keys with no valid rows still appear.
    """
    return roc_auc_from_counts(_to_class_counts(scored_df, keys), keys)


def roc_auc_from_counts(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `roc_auc` from class counts, which need not be merged first.

    A hot key's scores are partitioned into ranges of similar size. Pairs within a range are counted
    in that range's task, and pairs across ranges are derived from the range totals.
    """
    hot_keys = find_hot_keys(tallies, [keys])
    steps_df = _build_roc_steps(tallies, keys)
    if hot_keys.most_slices(keys) == 1:
        totals_df = _merge_roc_steps(steps_df, keys, order="prob")
    else:
        ranged_df = with_score_range(steps_df, tallies, keys, hot_keys)
        totals_df = _merge_roc_steps(
            _merge_roc_steps(ranged_df, [*keys, "range"], order="prob"),
            keys,
            order="range",
        )
    return totals_df.selectExpr(*keys, "positives", "negatives", _AUC_SQL)


def approx_roc_auc(
    scored_df: DataFrame, keys: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Approximate `roc_auc` to within `2 / n_quantiles` without shuffling the input rows.

    Intended for a few large groups. Each class is sketched as `n_quantiles` equally weighted
    quantiles, and the exact AUC of those is computed. The error per class is half a grid step plus
    the same amount from the sketch. Sketches are sharded so that no single task has to merge those
    of all partitions.
    """
    grid_sql = (
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches_df = (
        scored_df.filter(has_valid_label_and_score())
        .selectExpr("*", f"spark_partition_id() % {_SKETCH_SHARDS} AS shard")
        .groupBy(*keys, "label", "shard")
        .agg(
            F.count("*").alias("weight"),
            F.expr(
                f"percentile_approx(prob, {grid_sql}, {2 * n_quantiles}) AS quantiles"
            ),
        )
    )
    counts_df = sketches_df.selectExpr(
        *keys,
        "explode(quantiles) AS prob",
        "label * weight AS positives",
        "(1 - label) * weight AS negatives",
    )
    count_exprs = (
        f"{name} DIV {n_quantiles} AS {name}" for name in ("positives", "negatives")
    )
    return _merge_roc_steps(
        _build_roc_steps(counts_df, keys), keys, order="prob"
    ).selectExpr(*keys, *count_exprs, _AUC_SQL)


def _to_class_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored_df.withColumn("usable", has_valid_label_and_score()).selectExpr(
        *keys,
        "IF(usable, prob, 0) AS prob",
        "IF(usable, label, 0) AS positives",
        "IF(usable, 1 - label, 0) AS negatives",
    )


def _build_roc_steps(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one ROC step per key and score, with each tied pair adding 0.5 to `wins`."""
    return merge_tallies(tallies, keys).selectExpr(
        "*", "positives / 2 * negatives AS wins"
    )


def _merge_roc_steps(steps_df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Aggregate ROC steps by key, adding the concordant pairs across steps to `wins`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        steps_df.withColumn("below", F.sum("negatives").over(preceding_window))
        .withColumn("wins", F.expr("wins + double(positives) * coalesce(below, 0)"))
        .groupBy(*keys)
        .agg(*_sum_columns("positives", "negatives", "wins"))
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]
