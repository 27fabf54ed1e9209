"""Tests for signatures, connected components and near-duplicate clusters against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from redeemcast.llm import near_duplicates, queries
from redeemcast.llm.components import merge_components
from redeemcast.llm.darts import Shingles, compute_signature
from redeemcast.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from redeemcast.llm.tiles import SimilaritySettings, verified_links
from redeemcast.session import create_literal_df
from tests.llm.corpus import make_documents, make_edge_case_documents, prose


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i, pos in enumerate(rng.sample(range(len(words)), num_edits)):
        words[pos] = f"edit{seed}x{i}"
    return " ".join(words)


def cluster_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    """Compare all pairs sharing a shingle and map each document to its cluster's minimum ID."""
    weights, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        counts = Counter(
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        )
        weights[doc_id] = {
            shingle: 1 + math.log(count) for shingle, count in counts.items()
        }
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    labels = {doc_id: doc_id for doc_id in texts}
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in groups for pair in combinations(ids, 2)}:
        left, right = weights[a], weights[b]
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if overlap >= (0.8 - 1e-12) * (
            sum(left.values()) + sum(right.values()) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 9), (5, 40), (300, 1), (20_000, 3)]
)
def test_signature_agreement_approximates_weighted_similarity(elements, heaviest):
    rng = np.random.default_rng(elements)
    ids = np.unique(rng.integers(0, 2**64, elements + elements // 4, np.uint64))
    subsets = ids[:elements], ids[-elements:]
    left, right = (
        Shingles(subset, rng.uniform(1, heaviest, elements)) for subset in subsets
    )
    agreement = np.mean(compute_signature(left, 4096) == compute_signature(right, 4096))
    assert agreement == pytest.approx(left.similarity(right), abs=0.03)


def test_finds_connected_components_of_shuffled_path_and_star(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((leaf, 200) for leaf in range(100, 150)), (7, 7)]
    initial_forest = create_literal_df(spark, [(300, 149)], "node long, root long")
    forest = merge_components(
        initial_forest, create_literal_df(spark, edges, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 200, 300], 100
    )
    assert dict(forest.collect()) == expected


def test_borderline_clusters_and_chains_match_brute_force_with_small_blocks(
    spark, as_if_large
):
    texts = [apply_edits(prose(0, 200), 1 + seed % 6, seed) for seed in range(120)]
    chain = [prose(1, 200)]
    for seed in range(12):
        chain.append(apply_edits(chain[-1], 3, 500 + seed))
    texts += chain + [prose(2)] * 40 + [prose(2).upper().replace(" ", "\n ")]
    texts += [f"{prose(3, 100)} {prose(seed, seed % 40)}" for seed in range(1000, 1080)]
    actual = find_duplicate_clusters(
        make_documents(spark, texts), SimilaritySettings(block_texts=8)
    ).collect()
    expected = cluster_by_brute_force(dict(enumerate(texts)))
    sizes = Counter(expected.values())
    assert sorted(actual) == [
        (doc_id, label, sizes[label]) for doc_id, label in expected.items()
    ]
    assert 20 < len(sizes) < 150


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each group submitted for verification."""
    pair_counts = []

    def spy_verified_links(groups, texts, settings):
        flags = groups.selectExpr("`group`", "int(probe) probe", "int(member) member")
        totals = flags.groupBy("group").sum("probe", "member").collect()
        pair_counts.extend(probes * members for _, probes, members in totals)
        return verified_links(groups, texts, settings)

    monkeypatch.setattr(near_duplicates, "verified_links", spy_verified_links)
    return pair_counts


def test_comparison_count_is_linear_for_large_clusters_and_shared_passages(
    spark, comparisons
):
    texts = [apply_edits(prose(0, 200), 1, seed) for seed in range(1500)]
    texts += [f"{prose(1, 60)} {prose(seed, 60)}" for seed in range(2000, 3500)]
    assert drop_near_duplicates(make_documents(spark, texts)).count() == 1 + 1500
    assert sum(comparisons) <= len(texts)


def test_shared_boilerplate_yields_few_candidates_and_no_duplicates(spark, comparisons):
    unique_text_sql = (
        "array_join(transform(sequence(1, 60), at -> concat(id, 'x', at)), ' ')"
    )
    docs = spark.range(160_000).selectExpr(
        "id AS doc_id", f"'{prose(1, 60)} ' || {unique_text_sql} AS text"
    )
    assert find_duplicate_clusters(docs).filter("class_size = 1").count() == 160_000
    assert sum(comparisons) < 100


def test_query_matches_brute_force(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    result = queries.near_duplicate_classes(spark, medium_dir).select(
        "doc_id", "class_id"
    )
    expected = cluster_by_brute_force(dict(docs.select("doc_id", "text").collect()))
    assert dict(result.collect()) == expected


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = [(1, 1, 2)] * 2 + [(2, 2, 1)] * 2 + [(None, None, 1), (8, 8, 1)]
    expected += [(doc_id, 5, 4) for doc_id in (5, 6, 7, None)]
    assert Counter(map(tuple, find_duplicate_clusters(docs).collect())) == Counter(
        expected
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 2, 2, None, 5, 8]
    )


def test_handles_empty_input(spark):
    assert find_duplicate_clusters(make_documents(spark, [])).collect() == []
