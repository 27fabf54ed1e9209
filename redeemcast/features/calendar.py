"""Day-of-week features for the date a coupon was received."""

from __future__ import annotations

from pyspark.sql import DataFrame

from redeemcast.functions.dates import WEEKDAYS, is_weekend, weekday
from redeemcast.functions.numbers import one_hot


def with_calendar_features(receipts: DataFrame) -> DataFrame:
    """Add `weekday`, `is_weekend` and all seven one-hot columns, `weekday_0` to `weekday_6`."""
    return receipts.withColumns(
        {"weekday": weekday("date_received"), "is_weekend": is_weekend("date_received")}
    ).withColumns(one_hot("weekday", WEEKDAYS))
