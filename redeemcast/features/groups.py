"""Dataclasses and helpers for defining features."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from redeemcast.functions.numbers import safe_ratio
from redeemcast.operators.hot_keys import Keys
from redeemcast.operators.measures import Measures


@dataclass(frozen=True)
class DerivedFeature:
    """A feature computed row by row from the named measures and receipt columns."""

    function: Callable[..., Column]
    inputs: tuple[str, ...]


def ratio(numerator: str, denominator: str) -> DerivedFeature:
    """Define a feature as the ratio of two measures, or 0 when the denominator is 0."""
    return DerivedFeature(safe_ratio, (numerator, denominator))


def alias_of(measure: str) -> DerivedFeature:
    """Define a feature as an alias of an existing measure."""
    return DerivedFeature(F.col, (measure,))


@dataclass(frozen=True)
class FeatureGroup:
    """Features aggregated over the rows in one window that match a receipt on `keys`."""

    role: str
    keys: Keys
    measures: Measures
    derived: Mapping[str, DerivedFeature] = field(default_factory=dict)

    def narrowed_to(self, features: Collection[str]) -> FeatureGroup:
        """Return a copy of this group pruned to what `features` require. It may be empty."""
        derived = {
            name: feature for name, feature in self.derived.items() if name in features
        }
        required = set(features).union(
            *(feature.inputs for feature in derived.values())
        )
        measures = {
            name: measure for name, measure in self.measures.items() if name in required
        }
        return replace(self, measures=measures, derived=derived)

    def derived_columns(self) -> dict[str, Column]:
        """Return the derived feature expressions for a DataFrame that already has the measures."""
        return {
            name: feature.function(*feature.inputs)
            for name, feature in self.derived.items()
        }
