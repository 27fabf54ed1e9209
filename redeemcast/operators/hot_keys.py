"""Detect hot keys: skewed key values with too many rows for a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.session import get_shuffle_partitions

Keys = tuple[str, ...]

MIN_HOT_ROWS_CONF = "spark.redeemcast.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_HOT_KEYS_PER_PARTITION = 4
_MIN_SLICES = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot values of each key set. `slices` maps their hashes to salt bucket counts.

    Hot keys only affect how rows are partitioned. Results are the same whichever keys are listed,
    so neither sampling error nor a hash collision can change them. The same applies to `rows`, the
    estimated total row count, which is 0 if there are too few rows for any key to be hot.
    """

    slices: Mapping[Keys, Mapping[int, int]]
    rows: int = 0

    def condition(self, keys: Sequence[str]) -> Column | None:
        """Return a predicate matching rows whose `keys` are hot, or None if no value is hot."""
        hashes = self.slices.get(tuple(keys))
        return F.expr(_key_hash_filter_sql(keys, hashes)) if hashes else None

    def most_slices(self, keys: Sequence[str]) -> int:
        """Return the largest salt bucket count for `keys`, or 1 if no value is hot."""
        return max(self.slices.get(tuple(keys), {}).values(), default=1)

    def slices_of(self, keys: Sequence[str]) -> Column:
        """Return a column with the salt bucket count of each row's key (1 for non-hot keys)."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.slices.get(tuple(keys), {}).items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = (
            F.when(F.expr(_key_hash_filter_sql(keys, hashes)), n)
            for n, hashes in hashes_by_bucket_count.items()
        )
        return F.coalesce(*cases, F.lit(1))


def find_hot_keys(df: DataFrame, key_sets: Iterable[Sequence[str]]) -> HotKeys:
    """Estimate the hot values of each key set in a single pass over a sample.

    A value is hot if it has at least `spark.redeemcast.minHotRows` rows and would fill a quarter of
    a shuffle partition on its own. A key set therefore has at most four hot values per partition,
    regardless of data size. Salt bucket counts scale with a value's row count, in powers of two, so
    their total is bounded in the same way.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_CONF, str(_DEFAULT_MIN_HOT_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)

    # The empty key set puts all rows in one group, so the maximum count is the sample size.
    candidates = [(), *dict.fromkeys(map(tuple, key_sets))]
    counts_df = (
        df.sample(fraction=fraction, seed=0)
        .selectExpr(
            f"posexplode(array({', '.join(map(_key_hash_sql, candidates))})) AS (key_set, hash)"
        )
        .groupBy("key_set", "hash")
        .count()
    )
    threshold = counts_df.selectExpr(
        f"greatest(max(count) / {max_hot_keys}, {min_rows * fraction})"
    ).scalar()
    skew_df = counts_df.select(
        "key_set", "hash", "count", (F.col("count") / threshold).alias("heat")
    )
    bucket_counts, sample_size = defaultdict(dict), 0
    for key_set_index, key_hash, count, skew_ratio in skew_df.filter(
        "heat >= 1"
    ).collect():
        bucket_counts[candidates[key_set_index]][key_hash] = (
            _MIN_SLICES * 2 ** math.ceil(math.log2(skew_ratio))
        )
        sample_size = max(sample_size, count)
    return HotKeys(dict(bucket_counts), round(sample_size / fraction))


def _key_hash_filter_sql(keys: Sequence[str], hashes: Iterable[int]) -> str:
    return (
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"
