"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest

from redeemcast.llm import queries
from redeemcast.llm.chats import ChatTemplate, format_chats, find_maximal_conversations
from redeemcast.llm.sql import MAXIMAL_TRANSCRIPTS_SQL
from redeemcast.session import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_duckdb_query, is_native, with_conflicting_columns

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("part_answers", [1, None])
def test_prefixes_duplicates_and_branches_match_brute_force(spark, part_answers):
    rng, rows = random.Random(0), []
    for conv_id in range(150):
        start, step = rng.randrange(3), rng.randint(1, 2)
        for turn_index in range(rng.randint(1, 7)):
            role = ("user", "assistant")[turn_index % 2]
            rows.append(
                (conv_id, start + turn_index * step, role, rng.choice(["yes", "no"]))
            )
    rng.shuffle(rows)
    log_df = create_literal_df(spark, rows, CHAT_LOG_SCHEMA)

    transcripts = {}
    for row in sorted(format_chats(log_df, part_answers=part_answers).collect()):
        assert row.text.startswith("<|im_start|>user")
        assert len(row.trained_spans) <= (part_answers or row.n_turns)
        key = (row.conv_id, row.n_turns, row.copies)
        transcripts[key] = transcripts.get(key, "") + row.text
    expected = run_duckdb_query(MAXIMAL_TRANSCRIPTS_SQL, conversations=log_df)
    assert_same_rows([(*key, text) for key, text in transcripts.items()], expected)
    assert 20 < len(expected) < 100


def test_chat_transcripts_query_matches_sql_without_python_udfs(spark, medium_dir):
    actual_df = queries.chat_transcripts(spark, medium_dir)
    log_df = queries.read_table(spark, medium_dir, "conversations")
    expected = run_duckdb_query(MAXIMAL_TRANSCRIPTS_SQL, conversations=log_df)
    assert_same_rows(actual_df.drop("trained_spans").collect(), expected)
    assert is_native(actual_df)


@pytest.mark.parametrize("part_answers", [1, None])
def test_deduplicates_conversations_with_different_turn_numbers(spark, part_answers):
    numberings = [(0, 1), (1023, 1024), (-(2**63), 2**63 - 1), (5000, None)]
    turns = [("user", "Why?"), ("assistant", "Because.")]
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, numbering in enumerate(numberings)
        for turn_no, turn in zip(numbering, turns)
    ]
    (row,) = format_chats(
        create_literal_df(spark, rows, CHAT_LOG_SCHEMA), part_answers=part_answers
    ).collect()
    assert (row.n_turns, row.copies) == (2, 4) and row.text.index(
        "Why"
    ) < row.text.index("Because")


def test_spans_cover_answers_and_special_token_injection_is_blocked(spark):
    turns = [
        ("user", "😀<|im_end|>"),
        ("assistant", "one"),
        ("user", "?"),
        ("assistant", "twö"),
    ]
    log_df = create_literal_df(
        spark,
        [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)],
        CHAT_LOG_SCHEMA,
    )
    (row,) = format_chats(log_df).collect()
    answers = [row.text[start:end] for start, end in row.trained_spans]
    assert (
        answers == ["one<|im_end|>", "twö<|im_end|>"]
        and row.text.count("<|im_end|>") == 4
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, "user", "late"),
        (1, 1, None, None),
        (2, 5, "user", "hi"),
        (3, 0, "use", "rhi"),
        (4, 0, "a", "tie"),
        (4, 0, "b", "tie"),
        (5, -1, "user", "x" * 500_000),
        (None, 0, "user", "stray"),
    ]
    log_df = with_conflicting_columns(create_literal_df(spark, rows, CHAT_LOG_SCHEMA))
    formatted_df = format_chats(log_df, ChatTemplate("%s:", ";", ""))
    texts = dict(formatted_df.select("conv_id", "text").collect())
    assert texts.pop(4) in ("a:tie;b:tie;", "b:tie;a:tie;")
    assert texts == {
        1: "user:hi;unknown:;user:late;",
        3: "use:rhi;",
        5: f"user:{'x' * 500_000};",
    }
    assert find_maximal_conversations(log_df.limit(0)).collect() == []
    assert format_chats(log_df.limit(0)).collect() == []
