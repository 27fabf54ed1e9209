"""Conditional aggregates, declared once and usable per group, per window or on counted rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """One statistic of a group of rows. `value`, `where` and `void_if` are SQL expressions.

    Attributes:
        statistic: what to compute. Distinct counts and medians are exact.
        value: what to compute it of; nulls are skipped.
        where: which rows of the group take part.
        default: the result for a group without values, or a key without a group.
        void_if: a condition that, met by one row taking part, makes the result the default.
    """

    statistic: Literal["count", "distinct", "min", "max", "mean", "median"]
    value: str = "1"
    where: str | None = None
    default: int | None = 0
    void_if: str | None = None

    def restricted_to(self, condition: str) -> Measure:
        """The same measure over only the rows that also meet `condition`."""
        return replace(
            self, where=f"({condition}) AND ({self.where})" if self.where else condition
        )

    def per_group(self, weight: str | None = None) -> str:
        """The aggregate for a `groupBy`, where each row stands for `weight` rows if given."""
        value = self._selected(self.value)
        if self.statistic == "distinct":
            aggregate = f"count(DISTINCT {value})"
        elif weight is None or self.statistic in ("min", "max"):
            aggregate = f"{self.statistic}({value})"
        else:
            count = f"sum(IF({value} IS NULL, 0, {weight}))"
            aggregate = {
                "count": count,
                "mean": f"try_divide(sum(double({value}) * {weight}), {count})",
                "median": f"percentile({value}, 0.5, {weight})",
            }[self.statistic]
        return self._or_default(self._unless_void(aggregate, over=""))

    def first_of_value(self, keys: Sequence[str]) -> str:
        """A window that is true on one row, among those taking part, per group and value.

        It names no order, so it runs in one step with any other window over the same columns.
        """
        value = self._selected(self.value)
        equals = f"PARTITION BY {', '.join(keys)}, {self.value}"
        so_far = f"count({value}) OVER ({equals} ROWS UNBOUNDED PRECEDING)"
        return f"{value} IS NOT NULL AND {so_far} = 1"

    def per_row(self, keys: Sequence[str], first_flag: str) -> str:
        """The aggregate as a window over each row's group. Null keys form no group.

        A distinct count adds up the column `first_flag`, which must hold `first_of_value`.
        """
        value = self._selected(self.value)
        over = f" OVER (PARTITION BY {', '.join(keys)})"
        if self.statistic == "distinct":
            aggregate = f"count_if({first_flag}){over}"
        else:
            aggregate = f"{self.statistic}({value}){over}"
        aggregate = self._unless_void(aggregate, over)
        return self._or_default(f"IF({_keys_not_null_sql(keys)}, {aggregate}, NULL)")

    def _selected(self, expression: str) -> str:
        return (
            f"IF({self.where}, {expression}, NULL)" if self.where else f"({expression})"
        )

    def _unless_void(self, aggregate: str, over: str) -> str:
        if self.void_if is None:
            return aggregate
        return f"IF(max({self._selected(self.void_if)}){over}, NULL, {aggregate})"

    def _or_default(self, aggregate: str) -> str:
        return (
            aggregate
            if self.default is None
            else f"coalesce({aggregate}, {self.default})"
        )


Measures = Mapping[str, Measure]


def aggregate_measures(
    rows: DataFrame, keys: Sequence[str], measures: Measures, weight: str | None = None
) -> DataFrame:
    """One row per key with all `measures`, in one aggregation. Null keys form no group."""
    aggregates = [
        F.expr(f"{each.per_group(weight)} AS {name}") for name, each in measures.items()
    ]
    return rows.filter(_keys_not_null_sql(keys)).groupBy(*keys).agg(*aggregates)


def get_measure_defaults(measures: Measures) -> dict[str, int]:
    """The value of each measure for a key that has no rows."""
    return {
        name: each.default
        for name, each in measures.items()
        if each.default is not None
    }


def distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that a profile of `rows` has to cover."""
    return rows.filter(_keys_not_null_sql(keys)).selectExpr(*keys).distinct()


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)
