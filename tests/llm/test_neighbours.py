"""Tests for collision-counting LSH nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from redeemcast.llm import queries
from redeemcast.llm.neighbours import (
    LshSearchConfig,
    ShardIndex,
    find_nearest_neighbours,
)
from redeemcast.llm.sorted_arrays import SortedArrays
from redeemcast.session import create_literal_df
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(actual, vectors) -> float:
    """Return recall@10, also asserting that neighbours are ranked by exact distance."""
    rows = vectors.collect()
    ids = np.array([row.vec_id for row in rows])
    matrix = np.array([row.embedding for row in rows])
    hits = []
    for query_id in ids[ids % 100 == 0]:
        distances = dict(
            zip(ids, np.linalg.norm(matrix - matrix[ids == query_id], axis=1))
        )
        expected_ids = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        neighbours = sorted(row[1:] for row in actual if row.query_id == query_id)
        ranks, neighbour_ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbour_ids], rel=1e-12
        )
        hits += [vec_id in expected_ids for vec_id in neighbour_ids]
    return np.mean(hits)


def test_query_meets_recall_target(spark, medium_dir):
    actual = queries.embedding_neighbours(spark, medium_dir).collect()
    assert (
        compute_recall(actual, queries.read_table(spark, medium_dir, "embeddings"))
        >= 0.9
    )


def test_handles_many_blocks_mixed_scales_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 24)) * rng.choice([0.001, 1, 1000], (3000, 1))
    matrix[::3] = matrix[0]
    vectors = create_literal_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    config = LshSearchConfig(shard_rows=1000, block_rows=8)
    actual = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), 10, config
    ).collect()
    assert compute_recall(actual, vectors) >= 0.95
    assert [row.vec_id for row in sorted(actual) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_computes_distances_for_small_fraction_of_shard():
    matrix = np.random.default_rng(2).standard_normal((8000, 32))
    index = ShardIndex(np.arange(8000), matrix, LshSearchConfig())
    candidate_counts = np.isfinite(index.measure(np.arange(40), matrix[:40], 10)).sum(
        axis=1
    )
    recalls = []
    for query_id, (ids, _) in enumerate(
        index.nearest(np.arange(200), matrix[:200], 10)
    ):
        expected_ids = np.linalg.norm(matrix - matrix[query_id], axis=1).argsort()[1:11]
        recalls.append(np.isin(expected_ids, ids).mean())
    assert (
        len(recalls) == 200
        and np.mean(candidate_counts) < 800
        and np.mean(recalls) >= 0.95
    )


@pytest.mark.parametrize(
    ("projections", "size"), [(1, 1), (3, 65), (128, 256), (300, 200)]
)
def test_collision_counts_are_exact_for_short_arrays(projections, size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 20, (projections, size)).astype(float)
    lows = rng.integers(-3, 22, (projections, 9)) - np.array([0] * 8 + [50.0])
    highs = lows + [0, 0, 1, 2, 3, 5, 8, 13, 100]
    in_range = (lows[:, :, None] <= values[:, None]) & (
        values[:, None] <= highs[:, :, None]
    )
    assert (SortedArrays(values).collisions(lows, highs) == in_range.sum(axis=0)).all()


def test_collision_counts_are_tight_upper_bounds_for_long_arrays():
    rng = np.random.default_rng(3)
    values = rng.standard_normal((128, 5001))
    centres = rng.standard_normal((128, 7))
    exact = (np.abs(values[:, None] - centres[:, :, None]) <= 0.5).sum(axis=0)
    overcount = SortedArrays(values).collisions(centres - 0.5, centres + 0.5) - exact
    assert overcount.min() == 0 and overcount.mean() < 1


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (1, [1.0, -3.0]),
        (1, [9.0, 9.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows += [*enumerate(invalid, 10), (None, [1.0, 0.1])]
    vectors = with_conflicting_columns(create_literal_df(spark, rows, VECTOR_SCHEMA))
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert find_nearest_neighbours(vectors, vectors.limit(0)).collect() == []
