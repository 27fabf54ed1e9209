"""Ratios, flags and imputation. None of these returns null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DISTANCE = -1


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def is_equal(left: str, right: str | int) -> Column:
    """Return 1 if a column equals another column or an integer literal, otherwise 0."""
    return F.expr(f"IF({left} = {right}, 1, 0)")


def is_repeated(count: str) -> Column:
    """Return 1 if the count is greater than one, otherwise 0."""
    return F.expr(f"IF({count} > 1, 1, 0)")


def is_finite(column: str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return F.expr(f"{column} IS NOT NULL AND abs({column}) < double('Infinity')")


def one_hot(column: str, categories: Iterable[int]) -> dict[str, Column]:
    """One-hot encode a column using fixed `categories`, so the schema never depends on the data."""
    return {
        f"{column}_{category}": is_equal(column, category) for category in categories
    }


def imputed_distance(distance: str) -> Column:
    """Fill null distances with `UNKNOWN_DISTANCE`."""
    return F.expr(f"coalesce({distance}, {UNKNOWN_DISTANCE})")


def is_unknown_distance(distance: str) -> Column:
    """Return 1 if the distance is null or `UNKNOWN_DISTANCE`, otherwise 0."""
    return F.expr(f"IF({distance} <> {UNKNOWN_DISTANCE}, 0, 1)")
