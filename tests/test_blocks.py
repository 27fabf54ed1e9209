"""Tests for block histograms against reference NumPy sums on synthetic data."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from redeemcast.models import blocks
from redeemcast.models.blocks import ExampleBlock, Frontier, Split

WIDTHS = np.array([3, 256, 4, 66, 12, 3, 30])


@pytest.mark.parametrize("n_open", [1, 2])
@pytest.mark.parametrize(("rows", "sweeps"), [(5, 8), (3000, 5), (120_000, 4)])
def test_large_blocks_batch_features_into_fewer_passes_with_exact_sums(
    rows, sweeps, n_open
):
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(num_bins, size=rows) for num_bins in WIDTHS], np.uint8
    )
    gradients = rng.integers(-(2**30), 2**30, (2, rows)).astype(float)
    frontier = Frontier(
        {1: Split(3, 20, True)}, [2, 3], n_open, np.arange(len(WIDTHS)), WIDTHS, 0
    )
    with mock.patch.object(blocks, "_sums_by", wraps=blocks._sums_by) as sums_by_spy:
        actual = ExampleBlock(bins, np.zeros(rows), None, None, None).measure(
            frontier, gradients
        )

    leaf_masks = [bins[3] <= 20, bins[3] > 20]
    for sums, weights in zip(actual, gradients, strict=True):
        expected = [weights[mask].sum() for mask in leaf_masks]
        for mask in leaf_masks[:n_open]:
            for feature_bins, num_bins in zip(bins, WIDTHS):
                expected.extend(
                    np.bincount(feature_bins[mask], weights[mask], num_bins)
                )
        assert sums.tolist() == expected
    assert sums_by_spy.call_count == sweeps
