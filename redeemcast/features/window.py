"""Features aggregated over the receipts in the label window.

These features do not use redemption outcomes. They do look ahead within the window (totals, last
day), so their values are final only after the window closes.
"""

from __future__ import annotations

from redeemcast.features.groups import DerivedFeature, FeatureGroup, alias_of, ratio
from redeemcast.functions.numbers import is_equal, is_repeated
from redeemcast.operators.folds import LABEL
from redeemcast.operators.measures import Measure


def _coupon_type_counts(prefix: str) -> dict[str, Measure]:
    return {
        f"{prefix}_received": Measure("count"),
        f"{prefix}_plain": Measure("count", where="is_threshold = 0"),
        f"{prefix}_threshold": Measure("count", where="is_threshold = 1"),
    }


def _coupon_type_shares(prefix: str) -> dict[str, DerivedFeature]:
    return {
        f"{prefix}_plain_share": ratio(f"{prefix}_plain", f"{prefix}_received"),
        f"{prefix}_threshold_share": ratio(f"{prefix}_threshold", f"{prefix}_received"),
    }


def _date_range_measures(prefix: str) -> dict[str, Measure]:
    return {
        f"{prefix}_first_day": Measure("min", "date_received", default=None),
        f"{prefix}_last_day": Measure("max", "date_received", default=None),
    }


def _first_last_day_flags(prefix: str) -> dict[str, DerivedFeature]:
    """Build first-day and last-day flags. All receipts on those dates are flagged."""
    return {
        f"{prefix}_is_first": DerivedFeature(
            is_equal, ("date_received", f"{prefix}_first_day")
        ),
        f"{prefix}_is_last": DerivedFeature(
            is_equal, ("date_received", f"{prefix}_last_day")
        ),
    }


USER = FeatureGroup(
    LABEL,
    keys=("user_id",),
    measures={**_coupon_type_counts("w_user"), **_date_range_measures("w_user")},
    derived={
        **_coupon_type_shares("w_user"),
        **_first_last_day_flags("w_user"),
        "w_user_received_dup": alias_of("w_user_received"),
    },
)

MERCHANT = FeatureGroup(
    LABEL,
    keys=("merchant_id",),
    measures=_coupon_type_counts("w_merchant"),
    derived=_coupon_type_shares("w_merchant"),
)

COUPON = FeatureGroup(
    LABEL,
    keys=("coupon_id",),
    measures={
        "w_coupon_received": Measure("count"),
        "w_coupon_users": Measure("distinct", "user_id"),
        "w_coupon_merchants": Measure("distinct", "merchant_id"),
    },
)

RATE = FeatureGroup(
    LABEL,
    keys=("discount_rate",),
    measures={
        "w_rate_received": Measure("count"),
        "w_rate_coupons": Measure("distinct", "coupon_id"),
        "w_rate_merchants": Measure("distinct", "merchant_id"),
    },
)

USER_MERCHANT = FeatureGroup(
    LABEL,
    keys=("user_id", "merchant_id"),
    measures={
        **_coupon_type_counts("w_user_merchant"),
        **_date_range_measures("w_user_merchant"),
    },
    derived={
        **_coupon_type_shares("w_user_merchant"),
        **_first_last_day_flags("w_user_merchant"),
    },
)

USER_COUPON = FeatureGroup(
    LABEL,
    keys=("user_id", "coupon_id"),
    measures={
        "w_user_coupon_received": Measure("count"),
        **_date_range_measures("w_user_coupon"),
    },
    derived={
        **_first_last_day_flags("w_user_coupon"),
        "w_user_coupon_received_dup": alias_of("w_user_coupon_received"),
    },
)

USER_RATE = FeatureGroup(
    LABEL,
    keys=("user_id", "discount_rate"),
    measures={
        "w_user_rate_received": Measure("count"),
        "w_user_rate_coupons": Measure("distinct", "coupon_id"),
    },
)

USER_DAY = FeatureGroup(
    LABEL,
    keys=("user_id", "date_received"),
    measures={"w_user_day_received": Measure("count")},
)

# The `USER_DAY` keys are a prefix of these keys, so both groups share one sort.
USER_COUPON_DAY = FeatureGroup(
    LABEL,
    keys=("user_id", "date_received", "coupon_id"),
    measures={"w_user_coupon_day_received": Measure("count")},
    derived={
        "w_user_coupon_day_repeat": DerivedFeature(
            is_repeated, ("w_user_coupon_day_received",)
        )
    },
)

GROUPS = (
    USER,
    MERCHANT,
    COUPON,
    RATE,
    USER_MERCHANT,
    USER_COUPON,
    USER_RATE,
    USER_DAY,
    USER_COUPON_DAY,
)
