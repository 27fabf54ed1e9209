"""Compute features for the label-window receipts of any number of folds at once.

The features use ten grouping keys, but a receipt is shuffled only twice unless its user is a hot key:

* All keys that include the user share one shuffle by user.
* The other keys (merchant, coupon, rate) describe the *offer*. Their aggregates are combined at
  the much smaller offer level, then added to the receipts in a single join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.features import history, middle, window
from redeemcast.features.calendar import with_calendar_features
from redeemcast.features.catalogue import ALL_FEATURES, CALENDAR_FEATURES
from redeemcast.features.groups import FeatureGroup
from redeemcast.operators.folds import HISTORY, LABEL, role_condition
from redeemcast.operators.group_stats import Groupings, with_group_stats
from redeemcast.operators.hot_keys import HotKeys, Keys, find_hot_keys
from redeemcast.operators.lookup import join_profile
from redeemcast.operators.measures import (
    Measure,
    Measures,
    get_measure_defaults,
    distinct_keys,
    aggregate_measures,
)
from redeemcast.session import materialize

_GROUPS = (*history.GROUPS, *window.GROUPS, *middle.GROUPS)

# Excludes the fold so that the hot-user filter is pushed down to the scan, before rows are parsed.
_USER_KEYS = ("user_id",)
_OFFER_KEYS = ("merchant_id", "coupon_id", "rate_key", "fold")
# A receipt with an unparseable rate still has an offer, so the join key must not be null. Use a string,
# as joining on a double reshuffles regardless of partitioning. Adding 0 normalizes -0.0 to 0.0.
_RATE_KEY_EXPR = "coalesce(string(discount_rate + 0D), '') AS rate_key"


def get_required_window_roles(features: Collection[str]) -> list[str]:
    """Return the window roles required to compute `features`."""
    return sorted({LABEL, *(group.role for group in _select_feature_groups(features))})


def with_features(df: DataFrame, features: Collection[str]) -> DataFrame:
    """Return the label-window receipts from the output of `assign_folds`, with `features` added.

    Duplicate receipts are preserved without join fan-out. Only the aggregates required by
    `features` are computed, and feature columns already in `df` are reused.
    """
    if unknown := set(features) - ALL_FEATURES:
        raise ValueError(f"These are not in the feature catalogue: {sorted(unknown)}")
    missing = set(features) - set(df.columns)
    groups = _select_feature_groups(missing)
    receipts = (
        _with_aggregates(df, groups) if groups else df.filter(role_condition(LABEL))
    )

    derived = {
        name: column
        for group in groups
        for name, column in group.derived_columns().items()
    }
    if "constant_one" in missing:
        derived["constant_one"] = F.lit(1)
    if not missing.isdisjoint(CALENDAR_FEATURES):
        receipts = with_calendar_features(receipts)
    return receipts.withColumns(derived)


def aggregate_group(df: DataFrame, group: FeatureGroup) -> DataFrame:
    """Aggregate the measures of `group` for each fold and key in the group's window."""
    ((keys, measures),) = _group_by_keys([group]).items()
    return _aggregate_by_keys(df.filter(role_condition(group.role)), keys, measures)


def aggregate_for_label_keys(df: DataFrame, group: FeatureGroup) -> DataFrame:
    """Compute the features of `group` for each fold and label-window key, including unseen keys.

    Label-window rows are counted in the same aggregation, which avoids a join to find their keys.
    """
    ((keys, measures),) = _group_by_keys([group]).items()
    profile = _aggregate_by_keys(
        df, keys, {**measures, "wanted": Measure("count", where=role_condition(LABEL))}
    )
    return (
        profile.filter("wanted > 0")
        .drop("wanted")
        .fillna(get_measure_defaults(measures))
        .withColumns(group.derived_columns())
    )


def _select_feature_groups(features: Collection[str]) -> list[FeatureGroup]:
    pruned_groups = (group.narrowed_to(features) for group in _GROUPS)
    return [group for group in pruned_groups if group.measures]


def _group_by_keys(groups: Sequence[FeatureGroup]) -> Groupings:
    """Merge groups with the same keys into one aggregation, regardless of their windows."""
    groupings = defaultdict(dict)
    for group in groups:
        first_key, *other_keys = group.keys
        for name, measure in group.measures.items():
            groupings[first_key, "fold", *other_keys][name] = measure.restricted_to(
                role_condition(group.role)
            )
    return groupings


def _with_aggregates(df: DataFrame, groups: Sequence[FeatureGroup]) -> DataFrame:
    user_groupings = _group_by_keys(
        [group for group in groups if "user_id" in group.keys]
    )
    offer_groupings = _group_by_keys(
        [group for group in groups if "user_id" not in group.keys]
    )
    hot_keys = find_hot_keys(
        df.selectExpr("*", _RATE_KEY_EXPR),
        [_USER_KEYS, _OFFER_KEYS, *user_groupings, *offer_groupings],
    )

    if user_groupings:
        receipts = with_group_stats(
            df, _USER_KEYS, user_groupings, keep=role_condition(LABEL), hot=hot_keys
        )
    else:
        receipts = df.filter(role_condition(LABEL))
    if not offer_groupings:
        return receipts
    if len(offer_groupings) == 1:
        ((keys, measures),) = offer_groupings.items()
        profile = _aggregate_by_keys(df, keys, measures)
        return join_profile(
            receipts, profile, keys, get_measure_defaults(measures), hot_keys
        )
    offers = _aggregate_offers(df, offer_groupings, hot_keys)
    keyed_receipts = receipts.selectExpr("*", _RATE_KEY_EXPR)
    return join_profile(
        keyed_receipts, offers, _OFFER_KEYS, hot=hot_keys, count=hot_keys.rows
    ).drop("rate_key")


def _aggregate_offers(
    df: DataFrame, groupings: Groupings, hot_keys: HotKeys
) -> DataFrame:
    """Return one row per label-window offer, with the measures of all `groupings`."""
    offer_counts = materialize(_count_by_offer(df))
    offers = (
        offer_counts.filter(role_condition(LABEL))
        .selectExpr("fold", "merchant_id", "coupon_id", "discount_rate")
        .distinct()
    )
    # Only a hot key can have many offers, but not every one does, so recheck skew at offer level.
    if any(hot_keys.most_slices(keys) > 1 for keys in groupings):
        hot_keys = find_hot_keys(offers, groupings)
    for keys, measures in groupings.items():
        profile = _aggregate_by_keys(df, keys, measures, offer_counts)
        offers = join_profile(
            offers, profile, keys, get_measure_defaults(measures), hot_keys
        )
    return offers.selectExpr("* EXCEPT (discount_rate)", _RATE_KEY_EXPR)


def _count_by_offer(df: DataFrame) -> DataFrame:
    """Pre-aggregate row counts by the columns that offer features use, dropping user and date."""
    is_redeemed = f"{role_condition(HISTORY)} AND {history.REDEEMED}"
    offer_attributes = df.selectExpr(
        "fold",
        "window_role",
        "merchant_id",
        "coupon_id",
        "discount_rate",
        "is_threshold",
        f"IF({is_redeemed}, 1, 0) AS label",
        f"IF({is_redeemed}, gap_days, NULL) AS gap_days",
        f"IF({is_redeemed}, distance, NULL) AS distance",
    )
    return offer_attributes.groupBy(*offer_attributes.columns).count()


def _aggregate_by_keys(
    df: DataFrame, keys: Keys, measures: Measures, offer_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate to one row per key, using `offer_counts` for offer keys where possible.

    For offer keys, distinct counts and medians would slow down the rest of the aggregation, so
    they are computed separately on only the rows they need, and the results are joined back.
    """
    if "user_id" in keys:
        return aggregate_measures(df, keys, measures)
    simple_measures = {}
    expensive_by_column = defaultdict(dict)
    for name, measure in measures.items():
        measure_group = (
            expensive_by_column[measure.value]
            if measure.statistic in ("distinct", "median")
            else simple_measures
        )
        measure_group[name] = measure
    if offer_counts is None and expensive_by_column.keys() - {"user_id"}:
        offer_counts = materialize(_count_by_offer(df))

    source_df, weight_col = (
        (df, None) if offer_counts is None else (offer_counts, "count")
    )
    profile = (
        aggregate_measures(source_df, keys, simple_measures, weight_col)
        if simple_measures
        else distinct_keys(source_df, keys)
    )
    for column, measure_group in expensive_by_column.items():
        predicate = " OR ".join(
            dict.fromkeys(measure.where for measure in measure_group.values())
        )
        filtered_df = (df if column == "user_id" else source_df).filter(predicate)
        profile = profile.join(
            aggregate_measures(filtered_df, keys, measure_group, weight_col),
            list(keys),
            "left",
        )
    return profile
