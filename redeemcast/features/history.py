"""History-window features: outcomes of earlier receipts with the same ids.

A receipt is *used* if it has a purchase date, however late, and *redeemed* if its label is 1.
Statistics with no input values default to -1 for users and coupons. For merchants, distances
default to -1 and the rest to 0. Saved models depend on these defaults and on the `_dup` columns.
"""

from __future__ import annotations

from redeemcast.features.groups import FeatureGroup, alias_of, ratio
from redeemcast.functions.numbers import UNKNOWN_DISTANCE
from redeemcast.operators.folds import HISTORY
from redeemcast.operators.measures import Measure

REDEEMED = "label = 1"
UNREDEEMED = "label = 0"


def null_propagating_distance(statistic: str) -> Measure:
    """Define a distance statistic over redeemed receipts that is unknown if any input is unknown."""
    is_unknown = f"distance = {UNKNOWN_DISTANCE}"
    return Measure(
        statistic, "distance", REDEEMED, default=UNKNOWN_DISTANCE, void_if=is_unknown
    )


def _build_pair_group(first_entity: str, second_entity: str) -> FeatureGroup:
    received_col = f"h_{first_entity}_{second_entity}_received"
    redeemed_col = f"h_{first_entity}_{second_entity}_redeemed"
    return FeatureGroup(
        HISTORY,
        keys=(f"{first_entity}_id", f"{second_entity}_id"),
        measures={
            received_col: Measure("count"),
            redeemed_col: Measure("count", where=REDEEMED),
        },
        derived={f"{redeemed_col}_share": ratio(redeemed_col, received_col)},
    )


USER = FeatureGroup(
    HISTORY,
    keys=("user_id",),
    measures={
        "h_user_received": Measure("count"),
        "h_user_used": Measure("count", "date_used"),
        "h_user_unused": Measure("count", where="date_used IS NULL"),
        "h_user_coupons": Measure("distinct", "coupon_id"),
        "h_user_redeemed_coupons": Measure("distinct", "coupon_id", REDEEMED),
        "h_user_gap_min": Measure("min", "gap_days", REDEEMED, default=-1),
        "h_user_gap_mean": Measure("mean", "gap_days", REDEEMED, default=-1),
        "h_user_rate_min": Measure("min", "discount_rate", REDEEMED, default=-1),
        "h_user_rate_max": Measure("max", "discount_rate", REDEEMED, default=-1),
        "h_user_rate_mean": Measure("mean", "discount_rate", REDEEMED, default=-1),
        "h_user_distance_min": null_propagating_distance("min"),
        "h_user_distance_max": null_propagating_distance("max"),
        "h_user_distance_mean": null_propagating_distance("mean"),
    },
    derived={"h_user_used_share": ratio("h_user_used", "h_user_received")},
)

COUPON = FeatureGroup(
    HISTORY,
    keys=("coupon_id",),
    measures={
        "h_coupon_received": Measure("count"),
        "h_coupon_redeemed": Measure("count", where=REDEEMED),
        "h_coupon_unredeemed": Measure("count", where=UNREDEEMED),
        "h_coupon_gap_mean": Measure("mean", "gap_days", REDEEMED, default=-1),
    },
    derived={
        "h_coupon_redeemed_share": ratio("h_coupon_redeemed", "h_coupon_received"),
        "h_coupon_unredeemed_share": ratio("h_coupon_unredeemed", "h_coupon_received"),
    },
)

MERCHANT = FeatureGroup(
    HISTORY,
    keys=("merchant_id",),
    measures={
        "h_merchant_received": Measure("count"),
        "h_merchant_redeemed": Measure("count", where=REDEEMED),
        "h_merchant_unredeemed": Measure("count", where=UNREDEEMED),
        "h_merchant_users": Measure("distinct", "user_id"),
        "h_merchant_coupons": Measure("distinct", "coupon_id"),
        "h_merchant_redeemed_coupons": Measure("distinct", "coupon_id", REDEEMED),
        "h_merchant_distance_min": null_propagating_distance("min"),
        "h_merchant_distance_max": null_propagating_distance("max"),
        "h_merchant_distance_mean": null_propagating_distance("mean"),
        "h_merchant_distance_median": null_propagating_distance("median"),
        "h_merchant_rate_min": Measure("min", "discount_rate", REDEEMED),
        "h_merchant_rate_max": Measure("max", "discount_rate", REDEEMED),
        "h_merchant_rate_mean": Measure("mean", "discount_rate", REDEEMED),
        "h_merchant_gap_min": Measure("min", "gap_days", REDEEMED),
        "h_merchant_gap_mean": Measure("mean", "gap_days", REDEEMED),
    },
    derived={
        "h_merchant_redeemed_share": ratio(
            "h_merchant_redeemed", "h_merchant_received"
        ),
        "h_merchant_unredeemed_share": ratio(
            "h_merchant_unredeemed", "h_merchant_received"
        ),
        "h_merchant_coupons_per_redeemed": ratio(
            "h_merchant_coupons", "h_merchant_redeemed_coupons"
        ),
        "h_merchant_redeemed_coupon_share": ratio(
            "h_merchant_redeemed_coupons", "h_merchant_coupons"
        ),
        "h_merchant_unredeemed_dup": alias_of("h_merchant_unredeemed"),
        "h_merchant_users_dup": alias_of("h_merchant_users"),
    },
)

USER_MERCHANT = _build_pair_group("user", "merchant")
USER_COUPON = _build_pair_group("user", "coupon")
MERCHANT_COUPON = _build_pair_group("merchant", "coupon")

GROUPS = (USER, COUPON, MERCHANT, USER_MERCHANT, USER_COUPON, MERCHANT_COUPON)
