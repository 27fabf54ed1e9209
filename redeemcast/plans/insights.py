"""Reports on how coupons are received and redeemed. Each takes prepared receipts as input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.features.history import REDEEMED
from redeemcast.functions.dates import year_month
from redeemcast.functions.numbers import UNKNOWN_DISTANCE
from redeemcast.operators.measures import Measure, aggregate_measures

ALL_MONTHS = 0


def redemption_by_offer(receipts_df: DataFrame) -> DataFrame:
    """Compute reach, redemption rate and lag by discount type, minimum spend and distance."""
    return aggregate_measures(
        receipts_df,
        ["is_threshold", "min_spend", "distance"],
        {
            "received": Measure("count"),
            "users": Measure("distinct", "user_id"),
            "redeemed": Measure("count", where=REDEEMED),
            "redeemed_share": Measure("mean", "label"),
            "gap_mean": Measure("mean", "gap_days", REDEEMED, default=None),
        },
    )


def cumulative_redemption_curve(
    receipts_df: DataFrame, max_days: int = 30
) -> DataFrame:
    """Compute the cumulative redemption rate per discount type for horizons of 0 to `max_days`.

    Receipts are pre-aggregated by days to redemption, so only a few rows are exploded per horizon.
    """
    gap = F.expr(f"IF(gap_days <= {max_days}, greatest(gap_days, 0), NULL) AS gap")
    return (
        receipts_df.groupBy("is_threshold", gap)
        .count()
        .selectExpr("*", f"explode(sequence(0, {max_days})) AS horizon_days")
        .groupBy("is_threshold", "horizon_days")
        .agg(
            F.expr("sum(count) AS received"),
            F.expr("sum(IF(gap <= horizon_days, count, 0)) AS redeemed"),
        )
        .selectExpr("*", "redeemed / received AS redeemed_share")
    )


def known_distance_stats(receipts_df: DataFrame) -> DataFrame:
    """Compute each merchant's distance statistics over redemptions with a known distance."""
    is_known = f"distance <> {UNKNOWN_DISTANCE}"
    statistics = {
        f"distance_{statistic}": Measure(statistic, "distance", is_known, default=None)
        for statistic in ("min", "max", "mean", "median")
    }
    return aggregate_measures(
        receipts_df.filter(REDEEMED).groupBy("merchant_id", "distance").count(),
        ["merchant_id"],
        {
            "known_distances": Measure("count", where=is_known),
            "unknown_distances": Measure("count", where=f"NOT {is_known}"),
            **statistics,
        },
        weight="count",
    )


def approx_reach(receipts_df: DataFrame, precision: int = 13) -> DataFrame:
    """Count each merchant's receipts and approximate distinct users, per month and in total.

    Tasks shuffle HyperLogLog sketches instead of user IDs. The total, reported under `ALL_MONTHS`,
    is the union of the monthly sketches. The standard error is 1.2% at the default `precision`.
    """
    monthly = receipts_df.groupBy(
        "merchant_id", year_month(F.col("date_received")).alias("month")
    )
    return (
        monthly.agg(
            F.count("*").alias("received"),
            F.hll_sketch_agg("user_id", precision).alias("sketch"),
        )
        .selectExpr("*", f"explode(array(month, {ALL_MONTHS})) AS received_month")
        .groupBy("merchant_id", "received_month")
        .agg(
            F.sum("received").alias("received"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
    )
