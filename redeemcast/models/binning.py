"""Quantile binning of features, with a bin reserved for missing values."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_BIN = 0
_MAX_BINS = 254
# Veltkamp splitting with this factor rounds a double to 13 significant bits.
_VELTKAMP_FACTOR = f"{2**40 + 1}D"
_MAX_SPLITTABLE_VALUE = "1e290"


@dataclass(frozen=True)
class Binning:
    """Ascending cut points for each feature. Bins 1 to b hold the values below the b-th cut.

    Only null counts as missing; NaN sorts above all numbers, as in SQL. The first cut is the
    lowest finite double, so a split there can separate missing values from all others.
    """

    features: Sequence[str]
    cuts: Sequence[np.ndarray]

    @property
    def widths(self) -> np.ndarray:
        """The number of bins for each feature, including the missing-value bin."""
        return np.array([len(cuts) + 2 for cuts in self.cuts])

    def threshold(self, feature_idx: int, last_bin: int) -> float:
        """Return the exclusive upper bound of `last_bin` for the given feature."""
        return float(self.cuts[feature_idx][last_bin - 1])

    def bins_of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a uint8 bin index per row and feature. Feature columns must come first."""
        bins = np.empty((batch.num_rows, len(self.cuts)), np.uint8)
        for feature_idx, (cuts, column) in enumerate(zip(self.cuts, batch.columns)):
            values = column.cast(pa.float64(), safe=False).to_numpy(
                zero_copy_only=False
            )
            value_bins = 1 + cuts.searchsorted(values, side="right")
            bins[:, feature_idx] = np.where(column.is_null(), MISSING_BIN, value_bins)
        return bins


def fit_binning(matrix: DataFrame, features: Sequence[str], max_bins: int) -> Binning:
    """Compute each feature's quantile cut points over all rows, midway between adjacent values.

    Low-cardinality features get one bin per value, and very frequent values get their own bin.
    Values are counted exactly after rounding to about four significant digits. Unlike a quantile
    sketch, this is independent of row order, and the rounding still bounds the number of counts.
    """
    if not features or not 2 <= max_bins <= _MAX_BINS:
        raise ValueError(f"Binning needs a feature, and from 2 to {_MAX_BINS} bins.")
    cast_exprs = ", ".join(f"double({name})" for name in features)
    clamped_expr = (
        f"greatest(least(value, {_MAX_SPLITTABLE_VALUE}), -{_MAX_SPLITTABLE_VALUE})"
    )
    counts_df = (
        matrix.selectExpr(f"posexplode(array({cast_exprs})) AS (feature, value)")
        .filter("value IS NOT NULL")
        .selectExpr("feature", f"{clamped_expr} AS value")
        .selectExpr(
            "feature",
            f"value * {_VELTKAMP_FACTOR} - (value * {_VELTKAMP_FACTOR} - value) AS value",
        )
        .groupBy("feature", "value")
        .count()
    )
    feature_window = "OVER (PARTITION BY feature)"
    running_window = "OVER (PARTITION BY feature ORDER BY value)"
    # Cap a frequent value's weight at two bins' worth of rows to leave bins for the other values.
    weight_expr = f"least(count, ceil(2 * sum(count) {feature_window} / {max_bins}))"
    quantile_expr = f"floor({max_bins} * (sum(weight) {running_window} - weight / 2) / sum(weight) {feature_window})"
    bin_expr = f"IF(count(*) {feature_window} <= {max_bins}, count(*) {running_window}, {quantile_expr})"
    cuts_by_feature = dict(
        counts_df.selectExpr("*", f"{weight_expr} AS weight")
        .selectExpr("*", f"{bin_expr} AS bin")
        .selectExpr(
            "*",
            f"lag(bin) {running_window} AS bin_before",
            f"lag(value) {running_window} AS before",
        )
        .filter("bin > bin_before")
        .groupBy("feature")
        .agg(F.expr("sort_array(collect_list((before + value) / 2))"))
        .collect()
    )
    cuts = [
        np.array([-sys.float_info.max, *cuts_by_feature.get(i, [])])
        for i in range(len(features))
    ]
    return Binning(list(features), cuts)
