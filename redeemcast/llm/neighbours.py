"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Vectors are sorted along each of many random projections. A vector collides with a query on a
projection if it falls in a window centred on the query's projected value. Its exact distance is
computed once it reaches the collision threshold. Widening the windows replaces rehashing at a
larger radius (Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest
Neighbor Search", 2015).

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one tile (a
shard and block pair), so its memory use is independent of data size and duplicate count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemcast.llm.sorted_arrays import SortedArrays
from redeemcast.session import materialize, get_shuffle_partitions

_TILE_KEYS = ("dimensions", "shard", "block")
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_INITIAL_RADIUS_FRACTION = 1 / 8
_QUERY_BATCH_SIZE = 96


@dataclass(frozen=True)
class LshSearchConfig:
    """Parameters for building and searching the LSH index.

    Attributes:
        projections: number of random projections. More are slower but give fewer false positives.
        half_width: half-width of the collision window, as a multiple of the search radius.
        miss_chance: probability that a vector exactly at the radius stays below the collision
            threshold. Closer vectors are missed less often, so recall exceeds 1 - miss_chance.
        growth: factor by which the radius grows on each iteration.
        shard_rows, block_rows: approximate number of vectors and queries per task.
    """

    projections: int = 128
    half_width: float = 1.4
    miss_chance: float = 0.05
    growth: float = 1.4
    shard_rows: int = 8192
    block_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.growth <= 1 or self.half_width <= 0 or not 0 < self.miss_chance < 1:
            raise ValueError(f"The search would not end: {self}")

    @property
    def collisions_needed(self) -> int:
        """The `miss_chance` quantile of the binomial collision count at the search radius."""
        trials = self.projections
        prob = math.erf(self.half_width / math.sqrt(2))
        pmf = (
            math.comb(trials, count) * prob**count * (1 - prob) ** (trials - count)
            for count in range(trials + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: LshSearchConfig = LshSearchConfig(),
) -> DataFrame:
    """Return the approximate `k` nearest `vectors` for each query.

    Both inputs need `vec_id` and `embedding`. The output has `query_id`, `rank`, `vec_id` and
    `score`, the exact Euclidean distance in double precision. Ties go to the smaller id. A query
    is compared with vectors of the same dimension, excluding the one with its own id. If there
    are fewer than `k`, all of them are returned.

    Rows are dropped if the id is null or the vector is null, empty, zero, or has a null or
    non-finite component. Vectors are deduplicated by id and dimension, keeping the
    lexicographically smallest. Other columns are ignored. If either input is empty, so is the
    result.
    """

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and block.num_rows:
            index = ShardIndex(*_as_arrays(shard), config)
            query_ids, query_vectors = _as_arrays(block)
            for query_id, (ids, distances) in zip(
                query_ids, index.nearest(query_ids, query_vectors, k)
            ):
                matches.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )

    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    counts = {
        "shard": max(1, math.ceil(vectors.count() / config.shard_rows)),
        "block": max(1, math.ceil(queries.count() / config.block_rows)),
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        # Pin the partition count: Spark coalesces partitions by size, but tiles are CPU-bound.
        return (
            df.withColumn(
                hash_col,
                F.pmod(F.xxhash64("vec_id"), F.lit(counts[hash_col])).cast("int"),
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(counts[replica_col] - 1))),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        tiles.applyInArrow(search_tile, _MATCH_SCHEMA)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


class ShardIndex:
    """LSH index over one shard's vectors, sorted along each projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: LshSearchConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._search = config
        self._needed = config.collisions_needed
        rng = np.random.default_rng(config.seed)
        self._directions = rng.standard_normal((config.projections, vectors.shape[1]))
        self._arrays = SortedArrays(self._directions @ vectors.T)
        distances = np.linalg.norm(np.diff(vectors, axis=0), axis=1)
        median_distance = (
            np.median(distances[distances > 0]) if distances.any() else np.inf
        )
        self._first_radius = _INITIAL_RADIUS_FRACTION * median_distance

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and distances of the `k` nearest candidates for each query, in order."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            distances = self.measure(query_ids[batch], queries[batch], k)
            for row, kth_distance in zip(
                distances, np.fmin(_kth_smallest(distances, k), np.inf)
            ):
                candidates = np.flatnonzero(row <= kth_distance)
                top_k = candidates[
                    np.lexsort((self._ids[candidates], row[candidates]))[:k]
                ]
                yield self._ids[top_k], row[top_k]

    def measure(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Compute exact distances from each query to its candidate vectors.

        A query's radius grows until it contains `k` candidates or every vector has been scored.
        Returns a matrix with one row per query and one column per vector, with NaN for vectors
        that stayed below the collision threshold.
        """
        pending = self._ids != query_ids[:, None]
        distances = np.full(pending.shape, np.nan)
        active = np.arange(len(queries))
        radii = np.full(len(queries), self._first_radius)
        centres = self._directions @ queries.T
        while len(active):
            half_widths = self._search.half_width * radii
            collisions = self._arrays.collisions(
                centres - half_widths, centres + half_widths
            )
            is_candidate = pending[active] & (
                (collisions >= self._needed) | np.isinf(radii)[:, None]
            )
            for query_idx, candidates in zip(active, map(np.flatnonzero, is_candidate)):
                diffs = self._vectors.take(candidates, axis=0)
                diffs -= queries[query_idx]
                distances[query_idx, candidates] = np.sqrt(
                    np.einsum("ij,ij->i", diffs, diffs)
                )
            pending[active] ^= is_candidate
            kth_distances = _kth_smallest(distances[active], k)
            still_active = pending[active].any(axis=1) & ~(kth_distances <= radii)
            radii = np.fmin(kth_distances, radii * self._search.growth)[still_active]
            active = active[still_active]
            centres = centres[:, still_active]
        return distances


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th smallest value, or NaN if it has fewer than `k` non-NaN values."""
    non_nan_rows = (row[~np.isnan(row)] for row in distances)
    return np.array(
        [
            np.partition(row, k - 1)[k - 1] if len(row) >= k else np.nan
            for row in non_nan_rows
        ]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors as NumPy arrays, deduplicated and sorted by id."""
    ids = table["vec_id"].to_numpy()
    flat = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = flat.astype(np.float64).reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort(vectors.T[::-1])
        ids, vectors = ids[order], vectors[order]
    ids, first_indices = np.unique(ids, return_index=True)
    return ids, vectors[first_indices]
