"""Coupon-redemption analytics on Spark: from raw logs to features, models and predictions."""

__version__ = "0.1.0"
