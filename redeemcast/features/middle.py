"""Middle-window features: purchases made just before the label window starts.

These are the only features that include purchases made without a coupon. Rows are assigned to
this window by purchase date, so no data leaks in from the label period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from redeemcast.features.groups import DerivedFeature, FeatureGroup, ratio
from redeemcast.functions.dates import days_between
from redeemcast.operators.folds import MIDDLE
from redeemcast.operators.measures import Measure


def _days_since(last_purchase: str) -> Column:
    return F.coalesce(days_between(last_purchase, "date_received"), F.lit(-1))


USER = FeatureGroup(
    MIDDLE,
    keys=("user_id",),
    measures={
        "m_user_purchases": Measure("count"),
        "m_user_coupon_purchases": Measure("count", "coupon_id"),
        "m_user_merchants": Measure("distinct", "merchant_id"),
        "m_user_last_purchase": Measure("max", "date_used", default=None),
    },
    derived={
        "m_user_coupon_share": ratio("m_user_coupon_purchases", "m_user_purchases"),
        "m_user_days_since_purchase": DerivedFeature(
            _days_since, ("m_user_last_purchase",)
        ),
    },
)

MERCHANT = FeatureGroup(
    MIDDLE,
    keys=("merchant_id",),
    measures={
        "m_merchant_purchases": Measure("count"),
        "m_merchant_coupon_purchases": Measure("count", "coupon_id"),
        "m_merchant_buyers": Measure("distinct", "user_id"),
    },
    derived={
        "m_merchant_coupon_share": ratio(
            "m_merchant_coupon_purchases", "m_merchant_purchases"
        )
    },
)

COUPON = FeatureGroup(
    MIDDLE, keys=("coupon_id",), measures={"m_coupon_purchases": Measure("count")}
)

USER_MERCHANT = FeatureGroup(
    MIDDLE,
    keys=("user_id", "merchant_id"),
    measures={
        "m_user_merchant_purchases": Measure("count"),
        "m_user_merchant_coupon_purchases": Measure("count", "coupon_id"),
        "m_user_merchant_last_purchase": Measure("max", "date_used", default=None),
    },
    derived={
        "m_user_merchant_days_since_purchase": DerivedFeature(
            _days_since, ("m_user_merchant_last_purchase",)
        )
    },
)

GROUPS = (USER, MERCHANT, COUPON, USER_MERCHANT)
