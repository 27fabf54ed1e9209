"""Fingerprint word n-grams in a shard of documents, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every value modulo its
period. Two copies of a passage therefore reach a covered position at the same word within one
period, regardless of their offsets (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array
Construction and Checking", 2003). An anchor is the n-gram at a covered position. Its length is the
worst-case remainder of a window, `window - period + 1` words.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}
MAX_ID = np.iinfo(np.int64).max

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 16
_SPACE_PADDING = np.uint64(int.from_bytes(b" " * 8, "little"))
# Masks that select the padding bytes of a 64-bit value, indexed by data length in bytes.
_PADDING_MASKS = np.array([2**64 - 256**length for length in range(9)], np.uint64)


class WordNgrams(NamedTuple):
    """Fixed-length word n-grams and their distinct fingerprints.

    Attributes:
        starts: shard-level index of each n-gram's first word.
        entries: index of each n-gram's fingerprint in `prints`.
        is_later: whether each n-gram also occurs in a document with a lower ID in this shard.
        prints: fingerprints, as one row of uint32 values per distinct n-gram.
        least_ids: minimum document ID for each distinct n-gram.
    """

    starts: np.ndarray
    entries: np.ndarray
    is_later: np.ndarray
    prints: np.ndarray
    least_ids: np.ndarray

    def in_several_documents(self) -> np.ndarray:
        """Return a mask of the n-grams that occur under multiple document IDs in this shard."""
        is_shared = np.zeros(len(self.prints), bool)
        is_shared[self.entries[self.is_later]] = True
        return is_shared[self.entries]


class Shard:
    """A batch of documents split into words, indexed consecutively in a deterministic order."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        self._docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._window = window
        # A longer period gives fewer but shorter anchors, which are more likely to match by chance.
        self._period = max(
            period for period in DIFFERENCE_COVERS if 2 * period - 1 <= window
        )

        self._texts = self._docs["text"].cast(pa.large_binary()).to_pylist()
        joined = b" ".join(
            [b"", *(text or b"" for text in self._texts), b" " * _SHORT_WORD_BYTES]
        )
        codes = np.frombuffer(joined, np.uint8)
        is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        starts, ends = (
            (np.flatnonzero(is_space[:-1] != is_space[1:]) + 1).reshape(-1, 2).T
        )
        self._hashes = _hash_words(joined, starts, ends)

        text_starts = np.cumsum([1, *(len(text or b"") + 1 for text in self._texts)])
        first_word_indices = starts.searchsorted(text_starts)
        self._n_words = np.diff(first_word_indices)
        self._rows = np.repeat(np.arange(len(docs)), self._n_words)
        self._offsets = starts - text_starts[self._rows]
        self._places = np.arange(len(starts)) - first_word_indices[self._rows]
        self._to_end = self._n_words[self._rows] - self._places

    def anchors(self) -> WordNgrams:
        """Return the anchor n-grams with 64-bit fingerprints."""
        length = self._window - self._period + 1
        is_covered = np.isin(np.arange(self._period), DIFFERENCE_COVERS[self._period])
        return self._runs(is_covered[self._places % self._period], length, lanes=1)

    def windows_around(self, anchor_starts: np.ndarray) -> WordNgrams:
        """Expand anchors at the given word indices to full windows with 128-bit fingerprints."""
        is_candidate = np.zeros(len(self._rows), bool)
        for offset in range(self._period):
            is_candidate[np.maximum(anchor_starts - offset, 0)] = True
        return self._runs(is_candidate, self._window, lanes=2)

    def without(self, window_starts: np.ndarray) -> pa.Table:
        """Remove windows at the given word indices and return the documents and removed spans."""
        is_removed = np.zeros(len(self._rows), bool)
        for offset in range(self._window):
            is_removed[window_starts + offset] = True
        is_span_start = is_removed & ((self._places == 0) | ~np.roll(is_removed, 1))
        is_span_end = is_removed & ((self._to_end == 1) | ~np.roll(is_removed, -1))
        starts = self._places[is_span_start]
        ends = self._places[is_span_end] + 1
        bounds = self._rows[is_span_start].searchsorted(np.arange(len(self._docs) + 1))

        # Remove each word together with its trailing whitespace.
        byte_starts = self._offsets[is_span_start]
        byte_ends = np.where(
            self._to_end == 1, sys.maxsize, np.roll(self._offsets, -1)
        )[is_span_end]
        texts = list(self._texts)
        for row in np.flatnonzero(np.diff(bounds)):
            doc_spans = slice(bounds[row], bounds[row + 1])
            retained_ranges = zip(
                [0, *byte_ends[doc_spans]], [*byte_starts[doc_spans], None]
            )
            texts[row] = b"".join(
                texts[row][start:end] for start, end in retained_ranges
            )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return pa.table(
            {
                "doc_id": self._docs["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": self._n_words,
                "n_removed": np.bincount(
                    self._rows[is_removed], minlength=len(self._docs)
                ),
                "spans": pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
            }
        )

    def _runs(self, start_mask: np.ndarray, length: int, lanes: int) -> WordNgrams:
        starts = np.flatnonzero(start_mask & (self._to_end >= length))
        hashes = np.empty((len(starts), lanes), np.uint64)
        for lane in range(lanes):
            word_hashes = self._hashes[lane]
            acc = np.zeros(len(starts), np.uint64)
            for offset in range(length):
                acc = (acc ^ (acc >> 29)) * _HASH_MULTIPLIER + word_hashes[offset:][
                    starts
                ]
            hashes[:, lane] = acc
        doc_ids = self._docs["doc_id"].fill_null(MAX_ID).to_numpy()[self._rows[starts]]
        entries, fingerprints = deduplicate_rows(hashes.view(np.uint32))
        min_ids = min_id_per_entry(doc_ids, entries)
        return WordNgrams(
            starts, entries, doc_ids > min_ids[entries], fingerprints, min_ids
        )


def deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's entry among the distinct rows, and those in the order of their first coming."""
    width = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix)]
    arrow_type = {4: pa.uint32(), 8: pa.uint64()}.get(width, pa.binary(width))
    encoded = pa.Array.from_buffers(
        arrow_type, len(matrix), buffers
    ).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    distinct = np.empty((len(encoded.dictionary), matrix.shape[1]), matrix.dtype)
    distinct[inverse_indices] = matrix
    return inverse_indices, distinct


def min_id_per_entry(ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
    min_ids = np.full(entries.max(initial=-1) + 1, MAX_ID)
    np.minimum.at(min_ids, entries, ids)
    return min_ids


def _hash_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word into two 64-bit lanes. Short words use a reversible mix of their bytes."""
    unaligned_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    lengths = ends - starts
    lanes = np.empty((2, len(starts)), np.uint64)
    for lane_idx, lane in enumerate(lanes):
        # Words never contain spaces, so space padding is unambiguous.
        pad_mask = _PADDING_MASKS.take(lengths - 8 * lane_idx, mode="clip")
        lane[:] = (
            unaligned_view[starts + 8 * lane_idx] & ~pad_mask
            | _SPACE_PADDING & pad_mask
        )
    for round_idx in range(3):
        mixed = lanes[1 - round_idx % 2] * _HASH_MULTIPLIER
        mixed = (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER
        lanes[round_idx % 2] ^= mixed ^ (mixed >> 29)

    long_idx = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    words = map(
        text.__getitem__, map(slice, starts[long_idx].tolist(), ends[long_idx].tolist())
    )
    digests = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64)
    lanes[:, long_idx] = digests.reshape(-1, 2).T
    return lanes
