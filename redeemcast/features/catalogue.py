"""All feature names, in model input order."""

from __future__ import annotations

from redeemcast.functions.dates import WEEKDAYS

RECEIPT_FEATURES = (
    "distance",
    "is_threshold",
    "discount_rate",
    "min_spend",
    "distance_unknown",
)

HISTORY_FEATURES = (
    "h_user_received",
    "h_user_used",
    "h_user_used_share",
    "h_user_coupons",
    "h_user_redeemed_coupons",
    "h_user_gap_min",
    "h_user_gap_mean",
    "h_user_rate_max",
    "h_user_rate_mean",
    "h_coupon_received",
    "h_coupon_redeemed",
    "h_coupon_unredeemed_share",
    "h_coupon_unredeemed",
    "h_coupon_gap_mean",
    "h_merchant_received",
    "h_merchant_users",
    "h_merchant_redeemed",
    "h_merchant_redeemed_share",
    "h_merchant_unredeemed",
    "h_merchant_unredeemed_dup",
    "h_merchant_coupons",
    "h_merchant_redeemed_coupons",
    "h_merchant_coupons_per_redeemed",
    "h_merchant_users_dup",
    "h_merchant_distance_min",
    "h_merchant_distance_max",
    "h_merchant_distance_mean",
    "h_merchant_distance_median",
    "h_merchant_rate_mean",
    "h_merchant_rate_min",
    "h_merchant_rate_max",
    "h_merchant_gap_mean",
    "h_merchant_gap_min",
    "h_user_merchant_received",
    "h_user_merchant_redeemed",
    "h_user_merchant_redeemed_share",
    "h_user_coupon_received",
    "h_user_coupon_redeemed",
    "h_user_coupon_redeemed_share",
    "h_merchant_coupon_received",
    "h_merchant_coupon_redeemed",
    "h_merchant_coupon_redeemed_share",
)

WINDOW_FEATURES = (
    "constant_one",
    "w_user_received",
    "w_user_is_first",
    "w_user_is_last",
    "w_user_plain",
    "w_user_threshold",
    "w_merchant_received",
    "w_merchant_threshold",
    "w_merchant_plain",
    "w_merchant_plain_share",
    "w_merchant_threshold_share",
    "w_coupon_received",
    "w_rate_received",
    "w_user_merchant_received",
    "w_user_merchant_is_first",
    "w_user_merchant_is_last",
    "w_user_merchant_plain",
    "w_user_merchant_threshold",
    "w_user_coupon_received",
    "w_user_coupon_is_first",
    "w_user_coupon_is_last",
    "w_user_rate_received",
)

SAME_DAY_FEATURES = (
    "w_user_received_dup",
    "w_user_coupon_received_dup",
    "w_user_day_received",
    "w_user_coupon_day_received",
    "w_user_coupon_day_repeat",
)

CALENDAR_FEATURES = ("weekday", "is_weekend", *(f"weekday_{day}" for day in WEEKDAYS))

# The 83 features used by the main model.
STANDARD_FEATURES = (
    *RECEIPT_FEATURES,
    *HISTORY_FEATURES,
    *WINDOW_FEATURES,
    *SAME_DAY_FEATURES,
    *CALENDAR_FEATURES,
)

EXTRA_FEATURES = (
    "received_month",
    "h_user_unused",
    "h_user_distance_min",
    "h_user_distance_max",
    "h_user_distance_mean",
    "h_user_rate_min",
    "h_coupon_redeemed_share",
    "h_merchant_unredeemed_share",
    "h_merchant_redeemed_coupon_share",
    "w_user_plain_share",
    "w_user_threshold_share",
    "w_coupon_users",
    "w_coupon_merchants",
    "w_rate_coupons",
    "w_rate_merchants",
    "w_user_merchant_plain_share",
    "w_user_merchant_threshold_share",
    "w_user_rate_coupons",
)

# The 96 features left after adding the extras and dropping the constant and the duplicates.
FULL_FEATURES = (
    *(
        name
        for name in STANDARD_FEATURES
        if name != "constant_one" and not name.endswith("_dup")
    ),
    *EXTRA_FEATURES,
)

MIDDLE_FEATURES = (
    "m_user_purchases",
    "m_user_coupon_purchases",
    "m_user_coupon_share",
    "m_user_merchants",
    "m_user_days_since_purchase",
    "m_merchant_purchases",
    "m_merchant_coupon_purchases",
    "m_merchant_coupon_share",
    "m_merchant_buyers",
    "m_coupon_purchases",
    "m_user_merchant_purchases",
    "m_user_merchant_coupon_purchases",
    "m_user_merchant_days_since_purchase",
)

ALL_FEATURES = frozenset((*STANDARD_FEATURES, *EXTRA_FEATURES, *MIDDLE_FEATURES))

FEATURE_SETS = {
    "standard": STANDARD_FEATURES,
    "standard_with_middle": (*STANDARD_FEATURES, *MIDDLE_FEATURES),
    "full": FULL_FEATURES,
    "full_with_middle": (*FULL_FEATURES, *MIDDLE_FEATURES),
}
