"""Hash-bucket clustering that enables data skipping for key lookups.

Rows are clustered by a hash bucket of their key, and a lookup filters on the buckets of the
requested keys. Parquet then skips row groups with no matching bucket. Partitioning by bucket
would do the same, but would create thousands of small files on every write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "bucket"
_NUM_BUCKETS = 4096


def cluster_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `BUCKET`, then rebalance and sort by it for writing. Spark splits skewed buckets."""
    bucketed_df = df.withColumn(BUCKET, _bucket_id(keys))
    return bucketed_df.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)


def lookup_by_keys(
    bucketed_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `bucketed_df` that match the distinct keys in `keys_df`.

    `bucketed_df` must have been written using `cluster_by_bucket` with the same `keys`.
    """
    bucket_ids = [
        str(bucket_id)
        for (bucket_id,) in keys_df.select(_bucket_id(keys)).distinct().collect()
    ]
    pruned_df = bucketed_df.filter(
        f"{BUCKET} IN ({', '.join(bucket_ids) or 'NULL'})"
    ).drop(BUCKET)
    return pruned_df.join(keys_df, list(keys), "semi")


def _bucket_id(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).cast("int")
