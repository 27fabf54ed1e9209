"""Tests for byte-pair encoding against the tokenizers library and a brute-force reference."""

from __future__ import annotations

import os
import random
import struct
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from redeemcast.llm import queries
from redeemcast.llm.bpe import BytePairTokenizer, merge_symbols
from redeemcast.llm.pieces import pretokenize
from redeemcast.llm.sql import TEXT_CHECKSUMS_SQL
from redeemcast.session import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    run_duckdb_query,
    make_edge_case_documents,
    get_executed_plan,
)

MERGE_RANKS = {
    (0, 0): 0,
    (1, 0): 1,
    (2, 2): 2,
    (0, 1): 3,
    (2, 3): 4,
    (5, 1): 5,
    (2, 0): 6,
}
MERGED_TOKEN_IDS = range(2, 9)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def tokenizer(spark) -> BytePairTokenizer:
    return queries.load_tokenizer(spark)


@settings(max_examples=300)
@given(st.lists(st.integers(0, 1), max_size=40))
def test_merge_symbols_matches_brute_force(symbols):
    expected = list(symbols)
    while candidates := [
        (MERGE_RANKS[pair], index)
        for index, pair in enumerate(pairwise(expected))
        if pair in MERGE_RANKS
    ]:
        rank, index = min(candidates)
        expected[index : index + 2] = [MERGED_TOKEN_IDS[rank]]
    assert merge_symbols(symbols, MERGE_RANKS, MERGED_TOKEN_IDS) == expected


def test_pretokenize_matches_library_for_all_code_points(library):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 1024):
        text = "".join(
            f"a{char}1{char}!{char}" for char in characters[start : start + 1024]
        )
        expected = [
            text[slice(*span)]
            for _, span in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pretokenize(text) == expected


def test_encode_matches_library_for_edge_case_texts(spark, tokenizer, library):
    fragments = [*" \t\n\r\x00\x1c\x85\xa0 ​﻿́½٣é語😀", "  ", "'s", "'LL", "a", "42"]
    fragments += [
        "<|endoftext|>",
        "<|endoftext",
        "...",
        "the",
        "\u088f",
        "\U00011de0",
        "\U000323b0",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)] + [
        "a" * 100_001,
        " " * 999,
    ]
    docs_df = make_documents(spark, texts).coalesce(1)
    for row in docs_df.select("text", tokenizer.encode("text").alias("ids")).collect():
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(300), *[50_256, 60_000] * 20], k=20) for _ in range(200)
    ]
    ids_df = create_literal_df(
        spark, zip([*id_sequences, [], None, [None, -1, 64]]), "ids array<int>"
    )
    decoded = [
        text for (text,) in ids_df.coalesce(1).select(tokenizer.decode("ids")).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


def test_token_digests_query_matches_library(spark, medium_dir, library):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    text_checksums = dict(run_duckdb_query(TEXT_CHECKSUMS_SQL, documents=docs_df))
    expected = []
    for doc in docs_df.collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        token_checksum = sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.append(
            (doc.doc_id, len(ids), token_checksum, text_checksums[doc.doc_id])
        )
    actual_df = queries.token_digests(spark, medium_dir)
    assert get_executed_plan(actual_df).count(
        "bpe_round_trip"
    ) == 1 and "Exchange" not in get_executed_plan(actual_df)
    assert_same_rows(actual_df.collect(), expected)


def test_round_trip_handles_edge_cases_and_empty_input(spark, tokenizer):
    docs_df = make_edge_case_documents(spark).coalesce(1)
    rows = docs_df.select("text", tokenizer.decode(tokenizer.encode("text"))).collect()
    assert len(rows) == 10 and all(decoded == (text or "") for text, decoded in rows)
    assert docs_df.limit(0).select(tokenizer.round_trip("text")).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
