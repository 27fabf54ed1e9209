"""Exact AUC over a dataset's margins, using one shuffle of compact counts per boosting round.

This is a sample sort of per-margin class counts. Each block sorts its margins locally and range
partitions them on shared bounds. Pairs within a range are counted in that range's task, and pairs
across ranges are derived from the range totals. Blocks pre-aggregate by margin, so a very frequent
margin does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from redeemcast.models.blocks import ExampleBlock
from redeemcast.models.examples import BinnedDataset

_CLASS_COUNTS_DTYPE = np.dtype(
    [("margin", np.float64), ("positives", np.int64), ("negatives", np.int64)]
)
_RANGE_TOTALS_SCHEMA = (
    "range long, positives long, negatives long, half_wins decimal(38, 0)"
)


def margin_auc(dataset: BinnedDataset) -> float | None:
    """Return the fraction of positive-negative pairs ranked correctly, or None if no pairs exist.

    Ties count as half. Counting uses integer arithmetic, so the same ranking gives an identical AUC
    under any partitioning, and a tree that changes no ranks cannot appear to be an improvement.
    """
    runs = dataset.map(
        partial(_runs, dataset.margin_bounds()), "range long, tallies binary"
    )
    positives = negatives = half_wins = 0
    for totals in sorted(
        runs.groupBy("range")
        .applyInArrow(_compute_range_totals, _RANGE_TOTALS_SCHEMA)
        .collect()
    ):
        half_wins += int(totals.half_wins) + 2 * totals.positives * negatives
        positives += totals.positives
        negatives += totals.negatives
    return half_wins / (2 * positives * negatives) if positives and negatives else None


def _runs(
    bounds: np.ndarray, blocks: Iterator[ExampleBlock]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's class counts as serialised sorted runs, one row per non-empty range."""
    for block in blocks:
        positives = block.copies * block.labels
        counts = _count_by_margin(block.margins, positives, block.copies - positives)
        range_ids, offsets = np.unique(
            bounds.searchsorted(counts["margin"]), return_index=True
        )
        runs = [run.tobytes() for run in np.split(counts, offsets[1:])]
        yield pa.record_batch({"range": range_ids, "tallies": runs})


def _compute_range_totals(runs: pa.Table) -> pa.Table:
    """Return a range's class totals and `half_wins` (2 per concordant pair, 1 per tied pair)."""
    partial_counts = np.frombuffer(
        b"".join(runs["tallies"].to_pylist()), _CLASS_COUNTS_DTYPE
    )
    counts = _count_by_margin(
        *(partial_counts[name] for name in _CLASS_COUNTS_DTYPE.names)
    )
    positives = counts["positives"]
    negatives = counts["negatives"]
    # With billions of rows the pair count can overflow int64; fall back to slower Python integers.
    dtype = (
        np.int64 if 2 * int(positives.sum()) * int(negatives.sum()) < 2**63 else object
    )
    half_wins = int(
        positives.astype(dtype) @ (2 * negatives.cumsum() - negatives).astype(dtype)
    )
    return pa.table(
        {
            "range": runs["range"][:1],
            "positives": [positives.sum()],
            "negatives": [negatives.sum()],
            "half_wins": pa.array([half_wins], pa.decimal128(38)),
        }
    )


def _count_by_margin(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Sum class counts by margin, ascending. As in SQL, -0.0 equals 0.0 and NaN sorts last."""
    unique_margins, inverse_indices = np.unique(margins, return_inverse=True)
    counts = np.zeros(len(unique_margins), _CLASS_COUNTS_DTYPE)
    counts["margin"] = unique_margins
    np.add.at(counts["positives"], inverse_indices, positives)
    np.add.at(counts["negatives"], inverse_indices, negatives)
    return counts
