"""Tests for language mixture estimation on synthetic languages and held-out documents."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from redeemcast.llm import queries
from redeemcast.llm.languages import (
    fit_language_model,
    identify_languages,
    infer_mixture,
)
from redeemcast.session import create_literal_df
from tests.llm.corpus import make_documents, make_edge_case_documents

# Synthetic languages; "aa" and "bb" share an alphabet.
SYLLABLES = {"aa": "ka lo mi tu", "bb": "ak ol im ut", "cc": "жа пе ры шо"}


def make_language_sample(lang: str, length: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(length)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_language_sample(lang, 500, seed))
        for lang in SYLLABLES
        for seed in (1, 2)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123")]
    return fit_language_model(
        create_literal_df(spark, rows, "lang string, text string")
    )


def test_recovers_languages_and_proportions(spark, model):
    texts = [
        make_language_sample("bb", 100).upper(),
        f"{make_language_sample('aa', 70)} {make_language_sample('bb', 30)}",
        f"{make_language_sample('cc', 50)}\n{make_language_sample('aa', 30)}, {make_language_sample('bb', 20)}",
        f"{make_language_sample('aa', 300)} ol",
    ]
    actual = (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        {"bb": 1},
        {"aa": 0.7, "bb": 0.3},
        {"cc": 0.5, "aa": 0.3, "bb": 0.2},
        {"aa": 1},
    ]
    assert model.languages == ("aa", "bb", "cc")
    for row, proportions in zip(actual, expected, strict=True):
        assert [component.lang for component in row.mixture] == list(proportions)
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.03)
        assert (row.lang_pred, row.score) == row.mixture[0]


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = rng.dirichlet(np.full(50, 0.5), 2).T
    counts = rng.multinomial(20_000, likelihoods @ [0.35, 0.65])
    grid = np.linspace(0, 1, 1001)
    best = grid[(counts @ np.log(likelihoods @ [grid, 1 - grid])).argmax()]
    proportions = infer_mixture(likelihoods, counts, penalty=1)
    assert proportions == pytest.approx([best, 1 - best], abs=0.01)
    assert infer_mixture(likelihoods, counts, penalty=1e6).tolist() == [0, 1]


@pytest.mark.parametrize("seed", range(12))
def test_language_selection_matches_exhaustive_subset_search(seed):
    rng = np.random.default_rng(seed)
    likelihoods = rng.dirichlet(np.full(200, 0.5), 6).T
    counts = rng.multinomial(3000, likelihoods @ rng.dirichlet(np.full(6, 0.4)))

    def compute_penalised_log_likelihood(subset: tuple[int, ...]) -> float:
        table = likelihoods[:, subset]
        weights = np.full(len(subset), 1 / len(subset))
        for _ in range(300):
            joint = table * weights
            weights = counts @ (joint / joint.sum(axis=1, keepdims=True)) / counts.sum()
        return counts @ np.log(table @ weights) - 8 * np.log(counts.sum()) * len(subset)

    subsets = (
        subset for size in range(1, 7) for subset in combinations(range(6), size)
    )
    selected = np.flatnonzero(infer_mixture(likelihoods, counts, penalty=8))
    assert tuple(selected) == max(subsets, key=compute_penalised_log_likelihood)


def test_scales_to_hundreds_of_languages(spark):
    def make_cjk_sample(lang_index: int, seed: int) -> str:
        letters = [chr(0x4E00 + 3 * lang_index + offset) for offset in range(5)]
        return "".join(random.Random(seed).choices([*letters, " "], k=200))

    rows = [
        (f"l{lang_index}", make_cjk_sample(lang_index, 1)) for lang_index in range(300)
    ]
    large_model = fit_language_model(
        create_literal_df(spark, rows, "lang string, text string").coalesce(2)
    )
    result = identify_languages(
        make_documents(spark, (make_cjk_sample(n, 2) for n in range(300))), large_model
    )
    assert {row[:2] for row in result.collect()} == {(n, f"l{n}") for n in range(300)}
    assert len(large_model.shares) < 300 * 1000


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    rows = queries.document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = identify_languages(docs, fit_language_model(docs)).collect()
    assert sorted(row[1:3] for row in actual) == [("en", 1.0)] * 6 + [("und", 0.0)] * 4


def test_ties_break_by_name_and_texts_without_letters_are_undetermined(spark):
    rows = [("y", "same"), ("x", "same")]
    tied_model = fit_language_model(
        create_literal_df(spark, rows, "lang string, text string")
    )
    result = identify_languages(
        make_documents(spark, ["same", "語", "12 + 3!"]), tied_model
    ).orderBy("doc_id")
    assert [row.lang_pred for row in result.collect()] == ["x", "x", "und"]


def test_handles_empty_input(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), empty_model).collect() == []
    assert identify_languages(
        make_documents(spark, ["word"]), empty_model
    ).collect() == [(0, "und", 0, [])]
