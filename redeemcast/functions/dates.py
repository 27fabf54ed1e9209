"""Conversions for yyyyMMdd integer dates, and date arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = range(7)


def date_to_int(value: date) -> int:
    """Convert a date to the yyyyMMdd integer used in the logs, e.g. 2016-05-16 to 20160516."""
    return value.year * 10000 + value.month * 100 + value.day


def parse_date(column: str) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a date, returning null if it is invalid.

    An out-of-range day or month rolls over into another month and fails the month check. Unlike
    string parsing, this never raises and is independent of time zone, locale and parser policy.
    """
    year = f"{column} DIV 10000"
    month = f"{column} DIV 100 % 100"
    day = f"{column} % 100"
    month_start = f"add_months(DATE '0001-01-01', int({year} * 12 + {month} - 13))"
    candidate = f"date_add({month_start}, int({day} - 1))"
    is_valid = f"{column} >= 10000000 AND {column} <= 99999999 AND month({candidate}) = {month}"
    return F.expr(f"IF({is_valid}, {candidate}, NULL)")


def year_month(date_col: Column) -> Column:
    """Return the year and month of a date as a yyyyMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def days_between(start: str, end: str) -> Column:
    """Return days from `start` to `end`: negative if `end` is earlier, null if either is null."""
    return F.expr(f"datediff({end}, {start})")


def weekday(date_col: str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.expr(f"weekday({date_col})")


def is_weekend(date_col: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return F.expr(f"IF(weekday({date_col}) >= 5, 1, 0)")
