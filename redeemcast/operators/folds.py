"""Split a prepared log into time windows and assign the windows to folds."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.functions.dates import date_to_int
from redeemcast.operators.cleaning import IS_RECEIPT

HISTORY = "history"
MIDDLE = "middle"
LABEL = "label"


@dataclass(frozen=True)
class TimeWindow:
    """A range of `days` consecutive days starting on `first`, or unbounded if `days` is None.

    Selects receipts by default. With `by_purchase`, selects purchases, with or without a coupon.
    """

    first: date
    days: int | None
    by_purchase: bool = False

    @classmethod
    def before(cls, end_date: date, days: int, by_purchase: bool = False) -> TimeWindow:
        """Return the window of `days` days ending at `end_date` (exclusive)."""
        return cls(end_date - timedelta(days), days, by_purchase)

    def bounds(self) -> str:
        """Return a cheap SQL pre-filter on the raw integer date. Invalid dates can pass it."""
        if self.days is None:
            return "true"
        date_col = "used_ymd" if self.by_purchase else "received_ymd"
        last = self.first + timedelta(self.days - 1)
        return f"{date_col} >= {date_to_int(self.first)} AND {date_col} <= {date_to_int(last)}"

    def holds(self) -> Column:
        """Return a predicate matching the prepared rows in this window."""
        is_valid = "date_used IS NOT NULL" if self.by_purchase else IS_RECEIPT
        return F.expr(f"{self.bounds()} AND {is_valid}")


@dataclass(frozen=True)
class Fold:
    """A label window of receipts to train on or score, plus its lookback windows.

    The history window covers receipts in the `history_days` before `label_start`, and the middle
    window covers purchases in the `middle_days` before it. If `label_days` is None, the label
    window is the entire scoring log instead of a subset of the labelled log.
    """

    name: str
    label_start: date
    label_days: int | None = 31
    history_days: int = 75
    middle_days: int = 15

    @property
    def is_scored(self) -> bool:
        return self.label_days is None

    def window(self, role: str) -> TimeWindow:
        """Return the history, middle or label window."""
        return {
            HISTORY: TimeWindow.before(self.label_start, self.history_days),
            MIDDLE: TimeWindow.before(
                self.label_start, self.middle_days, by_purchase=True
            ),
            LABEL: TimeWindow(self.label_start, self.label_days),
        }[role]


# Default folds: the labelled log covers January to June 2016, and July is the scoring period.
TRAIN = Fold("train", date(2016, 5, 16))
VALIDATE = Fold("validate", date(2016, 3, 31))
TEST = Fold("test", date(2016, 7, 1), label_days=None)
LABELLED_FOLDS = (TRAIN, VALIDATE)
ALL_FOLDS = (TRAIN, VALIDATE, TEST)


def build_folds(scoring_start: date) -> tuple[Fold, ...]:
    """Return the default folds, shifted so that the scoring period begins on `scoring_start`."""
    shift = scoring_start - TEST.label_start
    return tuple(
        Fold(fold.name, fold.label_start + shift, fold.label_days) for fold in ALL_FOLDS
    )


def role_condition(role: str) -> str:
    """Return the SQL predicate that selects one window role from the output of `assign_folds`."""
    return f"window_role = '{role}'"


def assign_folds(
    log_df: DataFrame,
    folds: Sequence[Fold],
    scoring_df: DataFrame | None = None,
    roles: Collection[str] = (HISTORY, LABEL),
) -> DataFrame:
    """Return each prepared row once per matching window, tagged with `fold` and `window_role`.

    Each log is scanned once for all folds. Downstream steps treat `fold` as an additional key.
    """
    if len({fold.name for fold in folds}) < len(folds):
        raise ValueError("Folds need distinct names.")
    windows = [(fold, role) for fold in folds for role in roles]
    scoring_windows = [
        (fold, role) for fold, role in windows if fold.is_scored and role == LABEL
    ]
    if scoring_windows and scoring_df is None:
        raise ValueError(
            f"The fold {scoring_windows[0][0].name!r} needs a scoring log."
        )
    log_windows = [window for window in windows if window not in scoring_windows]
    tagged_dfs = [
        _tag_windows(df, df_windows)
        for df, df_windows in ((log_df, log_windows), (scoring_df, scoring_windows))
        if df_windows
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def label_start_column(folds: Sequence[Fold]) -> Column:
    """Return a column that maps each row's `fold` to the start date of its label window."""
    starts = (
        F.when(F.col("fold") == fold.name, fold.label_start.isoformat())
        for fold in folds
    )
    return F.coalesce(*starts).cast("date")


def mask_future_purchases(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Mask history purchases made on or after the label window's start to prevent leakage."""
    is_future = F.expr(role_condition(HISTORY)) & (
        F.col("date_used") >= label_start_column(folds)
    )
    mask_values = {
        "date_used": None,
        "used_ymd": None,
        "used_month": None,
        "gap_days": None,
        "label": 0,
    }
    return df.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in mask_values.items()
        }
    )


def _tag_windows(df: DataFrame, windows: Sequence[tuple[Fold, str]]) -> DataFrame:
    def build_tag(fold: Fold, role: str) -> Column:
        tag = F.struct(F.lit(fold.name).alias("fold"), F.lit(role).alias("window_role"))
        return F.when(fold.window(role).holds(), tag)

    return (
        df.filter(" OR ".join(fold.window(role).bounds() for fold, role in windows))
        .select(
            F.inline(F.array(*(build_tag(fold, role) for fold, role in windows))), "*"
        )
        .filter("fold IS NOT NULL")
    )
