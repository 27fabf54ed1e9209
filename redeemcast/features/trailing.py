"""Point-in-time features over a trailing window (75 days by default), as of each receipt date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.operators.cleaning import RECEIPT_COLUMNS
from redeemcast.operators.hot_keys import HotKeys, find_hot_keys
from redeemcast.operators.lookup import join_profile, with_row_numbers

_ENTITY_KEYS = {
    "user": ("user_id",),
    "merchant": ("merchant_id",),
    "user_merchant": ("user_id", "merchant_id"),
}

TRAILING_FEATURES = tuple(
    f"{entity}_{metric}"
    for entity in _ENTITY_KEYS
    for metric in ("received", "redeemed")
)


def compute_trailing_features(receipts: DataFrame, days: int = 75) -> DataFrame:
    """Return the IDs, date and `TRAILING_FEATURES` of each prepared receipt.

    Counts cover receipts from the `days` days before the row's date. A redemption is counted only
    if the purchase also precedes that date. Each count is the difference of two running totals,
    which avoids a self-join of receipts. Merchants and hot users are pre-aggregated by day, so a
    task sees at most one row per key per day for them.
    """
    daily_keys = [(*keys, "date_received") for keys in _ENTITY_KEYS.values()]
    hot_keys = find_hot_keys(receipts, [("user_id",), *daily_keys])
    is_hot = hot_keys.condition(["user_id"])
    events = _build_events(receipts, days)

    non_hot_events = (events if is_hot is None else events.filter(~is_hot)).repartition(
        "user_id"
    )
    for entity in ("user", "user_merchant"):
        non_hot_events = _with_running_counts(non_hot_events, entity, days)
    result = non_hot_events.filter("received = 1")
    if is_hot is not None:
        hot_events = with_row_numbers(events.filter(is_hot))
        hot_receipts = hot_events.filter("received = 1")
        for entity in ("user", "user_merchant"):
            hot_receipts = _with_daily_counts(
                hot_receipts, hot_events, entity, days, hot_keys
            )
        result = result.unionByName(hot_receipts, allowMissingColumns=True)
    result = _with_daily_counts(result, events, "merchant", days, hot_keys)
    return result.selectExpr(*RECEIPT_COLUMNS, *TRAILING_FEATURES)


def _build_events(receipts: DataFrame, days: int) -> DataFrame:
    """Emit an event on each receipt's date and another on the date its redemption becomes known."""
    known_date = (
        f"least(greatest(date_received, date_used), date_add(date_received, {days}))"
    )
    return receipts.selectExpr(
        "user_id",
        "merchant_id",
        "coupon_id",
        f"stack(2, date_received, 1, label, 0, {known_date}, 0, 0, label)"
        " AS (date_received, received, redeemed, became_known)",
    ).filter("received = 1 OR became_known = 1")


def _with_running_counts(events: DataFrame, entity: str, days: int) -> DataFrame:
    window_spec = (
        f"PARTITION BY {', '.join(_ENTITY_KEYS[entity])} ORDER BY date_received"
    )

    def cumsum(column: str, days_ago: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days_ago} PRECEDING"
        return f"coalesce(sum({column}) OVER ({window_spec} {frame}), 0)"

    return events.selectExpr(
        "*",
        f"{cumsum('received', 1)} - {cumsum('received', days + 1)} AS {entity}_received",
        f"{cumsum('became_known', 1)} - {cumsum('redeemed', days + 1)} AS {entity}_redeemed",
    )


def _with_daily_counts(
    df: DataFrame, events: DataFrame, entity: str, days: int, hot_keys: HotKeys
) -> DataFrame:
    keys = (*_ENTITY_KEYS[entity], "date_received")
    sums = (
        F.sum(name).alias(name) for name in ("received", "redeemed", "became_known")
    )
    daily = _with_running_counts(events.groupBy(*keys).agg(*sums), entity, days)
    counts = daily.filter("received > 0").select(
        *keys, f"{entity}_received", f"{entity}_redeemed"
    )
    return join_profile(df, counts, keys, hot=hot_keys)
