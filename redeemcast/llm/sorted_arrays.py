"""Batched collision counting: how many of each query's windows contain each item.

Each sorted array is split into runs, and the items before each run boundary are stored as a prefix
bitset. The items in a window of any width are then the difference of two bitsets, and bitsets are
summed with bitwise operations that process many items at once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

_RUNS = 256
_WORD_BITS = 64


class SortedArrays:
    """An index of items (columns of `values`) sorted by each of their projections (rows).

    Uses about `_RUNS` bits of memory per value.
    """

    def __init__(self, values: np.ndarray) -> None:
        n_projections, self._size = values.shape
        run_length = math.ceil(self._size / _RUNS)
        starts = np.arange(0, self._size, run_length)
        order = values.argsort(axis=1)
        self._firsts = np.take_along_axis(values, order[:, starts], axis=1)
        self._lasts = np.take_along_axis(
            values, order[:, [*starts[1:] - 1, -1]], axis=1
        )

        shape = n_projections, len(starts) + 1, math.ceil(self._size / _WORD_BITS)
        self._before = np.zeros(shape, "<u8")
        next_boundary = np.arange(self._size) // run_length + 1
        for prefix_bitsets, items in zip(self._before, order.astype(np.uint64)):
            word, bit = np.divmod(items, _WORD_BITS)
            np.add.at(
                prefix_bitsets.ravel(),
                next_boundary * shape[2] + word.astype(np.intp),
                1 << bit,
            )
            prefix_bitsets.cumsum(axis=0, out=prefix_bitsets)

    def collisions(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Count how many windows of each query (rows) contain each item (columns).

        The bounds are inclusive, with one row per projection and one column per query. A window is
        expanded to fully cover every run it overlaps, so there are no false negatives.
        """
        window_bitsets = (
            prefix_bitsets.take(run_mins.searchsorted(upper, "right"), axis=0)
            ^ prefix_bitsets.take(run_maxes.searchsorted(lower), axis=0)
            for prefix_bitsets, run_mins, run_maxes, lower, upper in zip(
                self._before, self._firsts, self._lasts, lower_bounds, upper_bounds
            )
        )
        counts = np.zeros(
            (lower_bounds.shape[1], self._size), np.min_scalar_type(len(lower_bounds))
        )
        for weight, bits in _carry_save_sum(window_bitsets):
            unpacked = np.unpackbits(
                bits.view(np.uint8), axis=1, count=self._size, bitorder="little"
            )
            counts += unpacked * counts.dtype.type(weight)
        return counts


def _carry_save_sum(bitsets: Iterable[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Reduce `bitsets` to a few weighted bitsets with the same sum at every bit position.

    Any three bitsets of equal weight are replaced by their sum (XOR) at that weight and their carry
    (majority) at twice the weight.
    """
    by_weight = defaultdict(list)
    for carry in bitsets:
        weight = 1
        while len(by_weight[weight]) == 2:
            first, second = by_weight[weight]
            half_sum = first ^ second
            by_weight[weight], carry = [half_sum ^ carry], (first & second) | (
                half_sum & carry
            )
            weight *= 2
        by_weight[weight].append(carry)
    return ((weight, bits) for weight, group in by_weight.items() for bits in group)
