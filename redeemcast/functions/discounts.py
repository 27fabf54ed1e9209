"""Parse discount strings: a fraction of the price paid ("0.9") or spend and saving ("30:5")."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two valid formats. Surrounding spaces are allowed; the spend is nonzero, up to nine digits.
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_DISCOUNT_RATE_PATTERN = rf"\A *{_DECIMAL} *\z"
_THRESHOLD_DISCOUNT_PATTERN = rf"\A *(?!0+:)[0-9]{{1,9}}:{_DECIMAL} *\z"

NO_MIN_SPEND = -1


def is_threshold(spec: str) -> Column:
    """Return 1 if the string contains a colon (a threshold discount), or 0 if not or if null."""
    return F.expr(f"IF(contains({spec}, ':'), 1, 0)")


def discount_rate(spec: str) -> Column:
    """Return the fraction of the price paid, or null if the string is null or malformed.

    Rates are used as grouping keys. `(spend - saving) / spend` makes "100:10" and "0.9"
    bit-identical, which `1 - saving / spend` does not guarantee for every pair.
    """
    spend = f"CAST(substring_index({spec}, ':', 1) AS DOUBLE)"
    saving = f"CAST(substring_index({spec}, ':', -1) AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {spec} RLIKE r'{_THRESHOLD_DISCOUNT_PATTERN}' THEN ({spend} - {saving}) / {spend}"
        f" WHEN {spec} RLIKE r'{_DISCOUNT_RATE_PATTERN}' THEN CAST({spec} AS DOUBLE) END"
    )


def min_spend(spec: str) -> Column:
    """Return the minimum spend of a valid threshold discount, otherwise `NO_MIN_SPEND`."""
    spend = f"CAST(substring_index({spec}, ':', 1) AS INT)"
    return F.expr(
        f"IF({spec} RLIKE r'{_THRESHOLD_DISCOUNT_PATTERN}', {spend}, {NO_MIN_SPEND})"
    )
