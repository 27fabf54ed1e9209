"""Byte-level byte-pair encoding (BPE) using the vocabulary from a `tokenizers` JSON file.

Text is split on added tokens, then pre-tokenized into pieces such as words. Starting from a piece's
bytes, the adjacent pair with the lowest rank is merged until no merges apply. Each Python worker
caches the pieces it has encoded. No shuffle is required.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from redeemcast.llm.batches import map_values
from redeemcast.llm.pieces import pretokenize

# Limits the cache to about 130 MB per worker.
_MAX_CACHE_ENTRIES = 1_000_000
_MAX_CACHE_KEY_CHARS = 32


class BytePairTokenizer:
    """Column functions for encoding and decoding, compatible with the `tokenizers` library.

    Special tokens are never inserted, but those in the input are recognized and preserved when
    decoding. Null strings and null arrays are treated as empty. Null and unknown IDs are skipped,
    and invalid UTF-8 decodes to U+FFFD. Text is never truncated. Only the given column is read, so
    extra columns, duplicate rows and empty tables need no special handling. Pairs of equal rank
    are merged left to right.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(definition, path)
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs, without truncation."""
        broadcast = self._shared

        def bpe_encode(value: pa.Scalar) -> np.ndarray:
            return _get_worker_codec(broadcast).encode(value.as_py())

        return map_values(text, bpe_encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text."""
        broadcast = self._shared

        def bpe_decode(value: pa.Scalar) -> str:
            if not value.is_valid:
                return ""
            return _get_worker_codec(broadcast).decode(
                value.values.drop_null().to_numpy()
            )

        return map_values(ids, bpe_decode, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of `ids` and `decoded`."""
        broadcast = self._shared

        def bpe_round_trip(value: pa.Scalar) -> tuple[np.ndarray, str]:
            ids = _get_worker_codec(broadcast).encode(value.as_py())
            return ids, _get_worker_codec(broadcast).decode(ids)

        return map_values(
            text, bpe_round_trip, "struct<ids: array<int>, decoded: string>"
        )


def merge_symbols(
    symbols: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Merge adjacent pairs by ascending rank, leftmost first. Rank r produces `merged_ids[r]`.

    Symbols are stored in a doubly linked list and candidate pairs in a priority queue. Stale queue
    entries are skipped when popped, so merging n symbols takes O(n log n) time.
    """
    queue = [
        (ranks[pair], idx)
        for idx, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(queue)
    # None marks removed symbols. The trailing None is a sentinel for both ends, via index -1.
    symbols = [*symbols, None]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols)))
    while queue:
        rank, idx = heappop(queue)
        second_idx = next_idx[idx]
        if ranks.get((symbols[idx], symbols[second_idx])) != rank:
            continue
        merged = merged_ids[rank]
        left = prev_idx[idx]
        right = next_idx[second_idx]
        symbols[idx], symbols[second_idx] = merged, None
        next_idx[idx], prev_idx[right] = right, idx
        if (rank := ranks.get((symbols[left], merged))) is not None:
            heappush(queue, (rank, left))
        if (rank := ranks.get((merged, symbols[right]))) is not None:
            heappush(queue, (rank, idx))
    return [symbol for symbol in symbols if symbol is not None]


class _Codec(dict):
    """BPE lookup tables for a vocabulary. The dict itself caches each piece's packed token IDs."""

    def __init__(self, definition: dict) -> None:
        super().__init__()
        vocabulary = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self._results = [vocabulary[a + b] for a, b in pairs]
        alphabet = _build_byte_alphabet()
        self._byte_ids = [vocabulary[character] for character in alphabet]

        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        self._strings = np.full(
            max((vocabulary | self._added).values()) + 1, b"", object
        )
        for token, token_id in vocabulary.items():
            if token not in self._added:
                self._strings[token_id] = token.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        for token, token_id in self._added.items():
            self._strings[token_id] = token.encode()

    def __missing__(self, piece: str) -> bytes:
        symbols = [self._byte_ids[byte] for byte in piece.encode()]
        ids = merge_symbols(symbols, self._ranks, self._results)
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(piece) <= _MAX_CACHE_KEY_CHARS:
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        packed: list[bytes] = []
        for index, part in enumerate(self._added_pattern.split(text or "")):
            if index % 2:
                packed.append(struct.pack("<i", self._added[part]))
            else:
                packed += map(self.__getitem__, pretokenize(part))
        return np.frombuffer(b"".join(packed), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._strings))]
        return b"".join(self._strings.take(valid_ids).tolist()).decode(errors="replace")


def _get_worker_codec(broadcast: Broadcast) -> _Codec:
    """Return this worker's codec, cached in the broadcast value for reuse across tasks."""
    if "codec" not in broadcast.value:
        broadcast.value["codec"] = _Codec(broadcast.value.pop("definition"))
    return broadcast.value["codec"]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    latin1 = map(chr, range(256))
    fallbacks = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in latin1
    ]


def _check_supported(definition: dict, path: str) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = definition["added_tokens"]
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or definition.get("normalizer")
        or any(model.get(option) for option in model_options)
        or any(token.get(option) for token in added_tokens for option in token_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
