"""Tests for licence notice detection on synthetic documents."""

from __future__ import annotations

import random
import textwrap
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from redeemcast.llm import queries
from redeemcast.llm.licence_templates import TEMPLATES, LicenceTemplate
from redeemcast.llm.licences import scan_licences
from tests.llm.corpus import (
    make_documents,
    is_native,
    make_edge_case_documents,
    get_executed_plan,
    prose,
)


def run_licence_scan(spark, texts, *scan_args):
    return (
        scan_licences(make_documents(spark, texts), *scan_args)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_every_template_embedded_in_text(spark):
    rows = run_licence_scan(
        spark,
        [f"{prose(1, 9)} {template.text} {prose(2, 9)}" for template in TEMPLATES],
    )
    assert [row[1:4] for row in rows] == [
        (template.licence, template.category, 1.0) for template in TEMPLATES
    ]
    assert all([notice.first_word for notice in row.notices] == [10] for row in rows)


def test_handles_spelling_variants_adjacent_notices_and_near_misses(spark):
    cases = {
        " * LICENCED under the\n * Apache Licence v2": ["Apache-2.0"],
        "Provided under the MIT license.": ["MIT"],
        "All rights reserved. Licensed under CC BY-NC 4.0. Icons released under CC BY 4.0.": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
            "CC-BY-4.0",
        ],
        "Distributed under the terms of the MIT license": ["MIT"],
        "Licensed under the GPLv3": ["GPL-3.0"],
        "SPDX-License-Identifier: (MIT OR GPL-3.0-only)\nNeither this or ISC": [
            "MIT",
            "GPL-3.0",
        ],
        "Licensed under the Imaginary License.": [],
        "SPDX-License-Identifier: Imaginary": [],
        "They compared the MIT license with a driving licence, and all rights were equal.": [],
    }
    actual = [
        [notice.licence for notice in row.notices]
        for row in run_licence_scan(spark, cases)
    ]
    assert actual == list(cases.values())


def test_identifies_original_rewrapped_and_edited_system_licences(spark):
    files = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    spdx_ids = {
        "Artistic": "Artistic-1.0",
        "BSD": "BSD-3-Clause",
        **dict(zip(files, files)),
    }
    spdx_ids |= {
        file: f"{file}.0" for file in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()
    }
    paths = [
        path
        for path in Path("/usr/share/common-licenses").glob("*")
        if path.name in spdx_ids
    ]
    if not paths:
        pytest.skip("This system keeps no licence texts.")
    originals = [path.read_text() for path in paths]
    rewrapped = [textwrap.fill(text, 47, subsequent_indent=" * ") for text in originals]
    edited = [
        " ".join(
            "edit" if pos % 60 == 59 else word for pos, word in enumerate(text.split())
        )
        for text in originals
    ]
    actual = [
        row.licence for row in run_licence_scan(spark, originals + rewrapped + edited)
    ]
    assert actual == [spdx_ids[path.name] for path in paths] * 3


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_size_bounded_search_matches_brute_force(spark, threshold):
    template_words = prose(7, 24).split()
    rng = random.Random(0)
    texts = []
    for seed in range(80):
        words = list(template_words)
        for edit in range(rng.randrange(9)):
            pos = rng.randrange(len(words))
            replacement = prose(seed * 10 + edit + 100, rng.randrange(3))
            words[pos : pos + rng.randrange(3)] = replacement.split()
        texts.append(" ".join([prose(seed, 5), *words, prose(-seed, 5)]))

    def compute_best_dice(text: str) -> float | None:
        bigrams = list(pairwise(text.split()))
        target = set(pairwise(template_words))
        passages = (
            set(bigrams[a:b]) for a, b in combinations(range(len(bigrams) + 1), 2)
        )
        best = max(
            2 * len(passage & target) / (len(passage) + len(target))
            for passage in passages
        )
        return best if best >= threshold else None

    rows = run_licence_scan(
        spark,
        texts,
        [LicenceTemplate("Own", "restricted", " ".join(template_words))],
        threshold,
    )
    expected = list(map(compute_best_dice, texts))
    assert [row.dice for row in rows] == expected
    assert 0 < expected.count(None) < 70


def test_query_detects_notices_natively_without_shuffle(spark, medium_dir):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "Public License, version 3": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "All-Rights-Reserved",
    }
    result = queries.licence_notices(spark, medium_dir)
    assert is_native(result) and "Exchange" not in get_executed_plan(result)
    for row in result.join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect():
        expected = {
            licence
            for phrase, licence in licence_by_phrase.items()
            if phrase in row.text
        }
        assert {notice.licence for notice in row.notices} == expected


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert [row[1:] for row in scan_licences(docs).collect()] == [
        (None, None, None, [])
    ] * 10
    assert scan_licences(docs.limit(0)).collect() == []
    (row,) = run_licence_scan(
        spark, [prose(0, 50_000) + " Released under the MIT License." * 500]
    )
    assert len(row.notices) == 500 and row.notices[-1].last_word == 52_500
