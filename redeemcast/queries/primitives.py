"""Queries that apply a single feature expression or aggregation operator to the whole log.

Use them to inspect one step at a time, or as examples of how to declare custom aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from redeemcast.features.history import REDEEMED, null_propagating_distance
from redeemcast.functions import dates, discounts, numbers
from redeemcast.operators import lookup, measures
from redeemcast.operators.cleaning import IS_RECEIPT, RECEIPT_COLUMNS
from redeemcast.operators.group_stats import with_group_stats
from redeemcast.operators.measures import Measure, Measures, aggregate_measures
from redeemcast.queries.inputs import load_receipts, load_labelled_log, scoring_log
from redeemcast.sources.tables import read_table

_ID_COLUMNS = ("user_id", "merchant_id", "coupon_id")


def discount_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row's discount requires a minimum spend."""
    is_threshold = discounts.is_threshold("discount_spec")
    return _select_with_derived_columns(
        spark, data_dir, "discount_spec", is_threshold=is_threshold
    )


def discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the price payable after each row's discount."""
    rate = discounts.discount_rate("discount_spec")
    return _select_with_derived_columns(
        spark, data_dir, "discount_spec", discount_rate=rate
    )


def discount_min_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the minimum spend of each row's discount, or -1 if there is none."""
    min_spend = discounts.min_spend("discount_spec")
    return _select_with_derived_columns(
        spark, data_dir, "discount_spec", min_spend=min_spend
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both yyyyMMdd columns into dates, keeping the raw values."""
    parsed_dates = {
        "received": dates.parse_date("date_received"),
        "used": dates.parse_date("date_used"),
    }
    return _select_with_derived_columns(
        spark, data_dir, "date_received", "date_used", **parsed_dates
    )


def impute_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distances with -1 and add an unknown-distance flag."""
    imputed = numbers.imputed_distance("distance")
    is_unknown = numbers.is_unknown_distance("distance")
    return _select_with_derived_columns(
        spark, data_dir, "distance", imputed=imputed, distance_unknown=is_unknown
    )


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each receipt to its purchase, or null if there is no purchase."""
    return load_receipts(spark, data_dir).selectExpr(*RECEIPT_COLUMNS, "gap_days")


def weekday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the weekday (Monday = 0) and a weekend flag to each receipt."""
    flags = {
        "weekday": dates.weekday("date_received"),
        "is_weekend": dates.is_weekend("date_received"),
    }
    return (
        load_receipts(spark, data_dir).selectExpr(*RECEIPT_COLUMNS).withColumns(flags)
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each receipt's weekday into seven columns."""
    encoded_df = weekday_flags(spark, data_dir).withColumns(
        numbers.one_hot("weekday", dates.WEEKDAYS)
    )
    return encoded_df.drop("weekday", "is_weekend")


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each merchant's purchases that used a coupon, or 0 with no purchases."""
    aggregations = {
        "purchases": Measure("count", "date_used"),
        "coupon_purchases": Measure(
            "count", "date_used", where="coupon_id IS NOT NULL"
        ),
    }
    merchants = aggregate_measures(
        load_labelled_log(spark, data_dir), ["merchant_id"], aggregations
    )
    return merchants.withColumn(
        "coupon_share", numbers.safe_ratio("coupon_purchases", "purchases")
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts per merchant and coupon."""
    keys = ["merchant_id", "coupon_id"]
    return aggregate_measures(
        load_receipts(spark, data_dir), keys, {"received": Measure("count")}
    )


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used, redeemed and minimum-spend receipts per merchant."""
    aggregations = {
        "used": Measure("count", "date_used"),
        "redeemed": Measure("count", where=REDEEMED),
        "threshold_received": Measure("count", where="is_threshold = 1"),
    }
    return aggregate_measures(
        load_receipts(spark, data_dir), ["merchant_id"], aggregations
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users and redeemed coupons per merchant."""
    aggregations = {
        "users": Measure("distinct", "user_id"),
        "redeemed_coupons": Measure("distinct", "coupon_id", REDEEMED),
    }
    return aggregate_measures(
        load_receipts(spark, data_dir), ["merchant_id"], aggregations
    )


def conditional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean gap and rate of each coupon's redemptions, or -1 if none."""
    aggregations = {
        f"{name}_{statistic}": Measure(statistic, column, REDEEMED, default=-1)
        for name, column in (("gap", "gap_days"), ("rate", "discount_rate"))
        for statistic in ("min", "max", "mean")
    }
    return aggregate_measures(
        load_receipts(spark, data_dir), ["coupon_id"], aggregations
    )


def strict_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate redemption distances per merchant, using -1 if there are none or any is unknown."""
    return _distance_statistics(load_receipts(spark, data_dir), "min", "max", "mean")


def distance_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's exact median redemption distance; -1 if none or any is unknown."""
    return _distance_statistics(load_receipts(spark, data_dir), "median")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-merchant pairs that have a receipt."""
    return measures.distinct_keys(
        load_receipts(spark, data_dir), ["user_id", "merchant_id"]
    )


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled-log merchant profiles to scoring receipts, with defaults for unmatched rows."""
    aggregations = {
        "merchant_received": Measure("count"),
        "merchant_gap_mean": Measure("mean", "gap_days", REDEEMED, default=-1),
    }
    profile = aggregate_measures(
        load_receipts(spark, data_dir), ["merchant_id"], aggregations
    )
    receipts = scoring_log(spark, data_dir).filter(IS_RECEIPT)
    joined_df = lookup.join_profile(
        receipts, profile, ["merchant_id"], measures.get_measure_defaults(aggregations)
    )
    return joined_df.selectExpr(*RECEIPT_COLUMNS, *aggregations)


def group_count_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the receipt count by merchant and discount rate to each receipt, or 0 for a null rate."""
    keys = ("merchant_id", "discount_rate")
    counts_df = _receipts_with_group_stats(
        spark, data_dir, keys, {"received": Measure("count")}
    )
    return counts_df.selectExpr(*RECEIPT_COLUMNS, "discount_rate", "received")


def first_last_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag receipts that fall on their user's first or last receipt date in the whole log."""
    date_bounds = {
        bound: Measure(bound, "date_received", default=None) for bound in ("min", "max")
    }
    return _receipts_with_group_stats(
        spark, data_dir, ("user_id",), date_bounds
    ).select(
        *RECEIPT_COLUMNS,
        numbers.is_equal("date_received", "min").alias("is_first"),
        numbers.is_equal("date_received", "max").alias("is_last"),
    )


def repeat_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag receipts whose user received the same coupon more than once that day."""
    keys = ("user_id", "coupon_id", "date_received")
    counts_df = _receipts_with_group_stats(
        spark, data_dir, keys, {"received": Measure("count")}
    )
    return counts_df.select(
        *RECEIPT_COLUMNS, numbers.is_repeated("received").alias("is_repeat")
    )


def _select_with_derived_columns(
    spark: SparkSession, data_dir: str, *inputs: str, **results: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "coupon_log")
        .select(*_ID_COLUMNS, *inputs)
        .withColumns(results)
    )


def _distance_statistics(receipts: DataFrame, *statistics: str) -> DataFrame:
    counts_df = receipts.groupBy("merchant_id", "label", "distance").count()
    aggregations = {
        f"distance_{statistic}": null_propagating_distance(statistic)
        for statistic in statistics
    }
    return aggregate_measures(counts_df, ["merchant_id"], aggregations, weight="count")


def _receipts_with_group_stats(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...], wanted: Measures
) -> DataFrame:
    return with_group_stats(load_receipts(spark, data_dir), keys, {keys: wanted})
