"""Remove passages from each document that also occur in a document with a smaller id.

Documents are hash-partitioned into shards, and fingerprints into the same number of buckets:

1. Shards emit their difference-cover anchors, and buckets flag those that occur in another shard.
2. Shards expand their shared anchors to full windows, and buckets flag the windows that occur in
   another shard under a smaller id.
3. Shards remove the duplicate windows.

The first step only generates candidates for the second, so short fingerprints are sufficient. Each
shard deduplicates its fingerprints before emitting them, so even a passage found in a third of all
documents does not skew a bucket. No document pairs are generated, and all steps reuse a single
shuffle of the texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.anchors import WordNgrams, Shard, deduplicate_rows, min_id_per_entry
from redeemcast.llm.columns import or_empty
from redeemcast.operators.lookup import ROW_NO, with_row_numbers
from redeemcast.session import get_shuffle_partitions

# Data exchanged between a shard and a bucket is shuffled as packed arrays in a single row.
_FINGERPRINT_LIST_SCHEMA = (
    "shard long, bucket long, size long, prints binary, least_ids binary"
)
_FLAGS_SCHEMA = "shard long, bucket long, on_windows boolean, flags binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " spans array<struct<start: long, end: long>>"
)
_ROW_BYTES = 32
_SHARD_BYTES_RANGE = (4 * 2**20, 64 * 2**20)
# Target bytes of text per shard and bucket. With less, the lists are too short to be worth packing.
_BYTES_PER_LIST = 256


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_words` before removal,
    `n_removed`, and the removed `spans` as zero-based word offsets from `start` up to `end`.
    Words are split on ASCII whitespace and are not normalized. Windows are compared by a 96-bit
    fingerprint within their bucket. Duplicates are detected on the original input, and the
    remaining text keeps its whitespace.

    Null text stays null and, like empty text, has no words. Long texts are never truncated.
    Rows with the same id, such as duplicate rows, are not deduplicated against each other, and a
    null id is treated as the largest possible id. Other columns are ignored, and empty input
    returns no rows.

    `shard_bytes` is the approximate amount of text a task holds at once; memory usage is twenty
    times that. By default it scales from 4 to 64 MB with the corpus. It does not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    sharded_docs, num_shards = _assign_shards(
        docs.select(F.col("doc_id").cast("long"), "text"), shard_bytes
    )

    def emit_anchors(rows: pa.Table) -> pa.Table:
        return _build_fingerprint_lists(
            Shard(rows, window).anchors(), rows["shard"][0], num_shards, with_ids=False
        )

    def emit_candidate_windows(rows: pa.Table, flag_table: pa.Table) -> pa.Table:
        windows = _expand_shared_anchors(Shard(rows, window), flag_table, num_shards)
        return _build_fingerprint_lists(
            windows, rows["shard"][0], num_shards, with_ids=True
        )

    def remove_duplicate_windows(rows: pa.Table, flag_table: pa.Table) -> pa.Table:
        shard = Shard(rows, window)
        on_windows = pc.field("on_windows")
        windows = _expand_shared_anchors(
            shard, flag_table.filter(~on_windows), num_shards
        )
        is_duplicate = windows.is_later | _get_ngram_flags(
            windows, flag_table.filter(on_windows), num_shards
        )
        return shard.without(windows.starts[is_duplicate])

    shards = sharded_docs.groupBy("shard")
    anchors = shards.applyInArrow(emit_anchors, _FINGERPRINT_LIST_SCHEMA)
    anchor_flags = anchors.groupBy("bucket").applyInArrow(
        _flag_shared_anchors, _FLAGS_SCHEMA
    )
    windows = shards.cogroup(anchor_flags.groupBy("shard")).applyInArrow(
        emit_candidate_windows, _FINGERPRINT_LIST_SCHEMA
    )
    window_flags = windows.groupBy("bucket").applyInArrow(
        _flag_duplicate_windows, _FLAGS_SCHEMA
    )
    flags_by_shard = anchor_flags.unionByName(window_flags).groupBy("shard")
    return shards.cogroup(flags_by_shard).applyInArrow(
        remove_duplicate_windows, _RESULT_SCHEMA
    )


def _assign_shards(docs: DataFrame, shard_bytes: int | None) -> tuple[DataFrame, int]:
    """Return the documents with a `shard` column, and the number of shards.

    Rows are hash-partitioned by id, or by row number if rows sharing an id would overflow a shard.
    """
    sizes = docs.select(
        "doc_id", (F.octet_length(or_empty("text")) + _ROW_BYTES).alias("size")
    )
    sizes_by_id = sizes.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.max("size").alias("largest")
    )
    total_bytes, max_extra_bytes = (
        sizes_by_id.selectExpr("sum(size)", "max(size - largest)").fillna(0).first()
    )
    shard_bytes = shard_bytes or np.clip(
        math.isqrt(total_bytes * _BYTES_PER_LIST), *_SHARD_BYTES_RANGE
    )
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / shard_bytes)
    )
    docs, shard_key = (
        (with_row_numbers(docs), ROW_NO)
        if max_extra_bytes > shard_bytes
        else (docs, "doc_id")
    )
    return (
        docs.withColumn("shard", F.pmod(F.xxhash64(shard_key), F.lit(num_shards))),
        num_shards,
    )


def _flag_shared_anchors(lists: pa.Table) -> pa.Table:
    entries, _ = deduplicate_rows(
        _deserialize_rows(lists["prints"], np.uint32).reshape(-1, 1)
    )
    return _build_flag_table(lists, np.bincount(entries)[entries] > 1, on_windows=False)


def _flag_duplicate_windows(lists: pa.Table) -> pa.Table:
    ids = _deserialize_rows(lists["least_ids"], np.int64)
    entries, _ = deduplicate_rows(
        _deserialize_rows(lists["prints"], np.uint32).reshape(len(ids), -1)
    )
    return _build_flag_table(
        lists, ids > min_id_per_entry(ids, entries)[entries], on_windows=True
    )


def _expand_shared_anchors(
    shard: Shard, flag_table: pa.Table, num_buckets: int
) -> WordNgrams:
    anchors = shard.anchors()
    is_shared = anchors.in_several_documents() | _get_ngram_flags(
        anchors, flag_table, num_buckets
    )
    return shard.windows_around(anchors.starts[is_shared])


def _build_fingerprint_lists(
    ngrams: WordNgrams, shard_id: pa.Scalar, num_buckets: int, with_ids: bool
) -> pa.Table:
    """Bucket the distinct n-grams by the first 32 fingerprint bits and serialize the rest."""
    order, bucket_ids = _sort_by_bucket(ngrams, num_buckets)
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    ids = (
        _serialize_rows(ngrams.least_ids[order], sizes)
        if with_ids
        else pa.nulls(len(used_buckets), pa.binary())
    )
    return pa.table(
        {
            "shard": pa.repeat(shard_id, len(used_buckets)),
            "bucket": used_buckets,
            "size": sizes,
            "prints": _serialize_rows(ngrams.prints[order, 1:], sizes),
            "least_ids": ids,
        }
    )


def _build_flag_table(lists: pa.Table, flags: np.ndarray, on_windows: bool) -> pa.Table:
    """Return one row of serialized flags per fingerprint list, omitting lists with no flag set."""
    sizes = lists["size"].to_numpy()
    return (
        lists.select(["shard", "bucket"])
        .append_column("on_windows", pa.repeat(on_windows, len(lists)))
        .append_column("flags", _serialize_rows(flags, sizes))
        .filter(np.logical_or.reduceat(flags, sizes.cumsum() - sizes))
    )


def _get_ngram_flags(
    ngrams: WordNgrams, flag_table: pa.Table, num_buckets: int
) -> np.ndarray:
    """Return each n-gram's flag. Relies on buckets preserving the order of the fingerprints."""
    (order, bucket_ids), flags = _sort_by_bucket(ngrams, num_buckets), np.zeros(
        len(ngrams.prints), bool
    )
    matched_indices = order[np.isin(bucket_ids, flag_table["bucket"].to_numpy())]
    flags[matched_indices] = _deserialize_rows(
        flag_table.sort_by("bucket")["flags"], np.bool_
    )
    return flags[ngrams.entries]


def _sort_by_bucket(
    ngrams: WordNgrams, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the distinct n-grams by bucket, and the sorted bucket ids."""
    bucket_ids = (ngrams.prints[:, 0].astype(np.int64) * num_buckets) >> 32
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    return order, bucket_ids[order]


def _serialize_rows(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize consecutive groups of rows, with lengths `sizes`, into one binary value each."""
    row_bytes = rows.itemsize * math.prod(rows.shape[1:])
    offsets = np.append(0, sizes.cumsum() * row_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _deserialize_rows(serialized: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(serialized.to_pylist()), dtype)
