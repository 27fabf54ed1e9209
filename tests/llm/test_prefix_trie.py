"""Tests for the prefix trie against a recursive reference, using synthetic chat turns."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from redeemcast.llm import queries
from redeemcast.llm.prefix_trie import build_prefix_trie
from redeemcast.session import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def make_chat_log(spark, chats: dict[int, list]):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_literal_df(spark, rows, CHAT_LOG_SCHEMA)


def build_reference_trie(chats: dict[int, list]) -> tuple[list[tuple], dict]:
    nodes, ends = [], {}

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, tokens: int
    ) -> tuple[int, int]:
        branches = defaultdict(list)
        for conv_id in conv_ids:
            branches[
                chats[conv_id][depth] if depth < len(chats[conv_id]) else None
            ].append(conv_id)
        if ended_ids := branches.pop(None, []):
            ends[conv_ids[0], depth] = ended_ids
        child_stats = [
            visit(branch, depth + 1, conv_ids[0], len(text.encode()))
            for (_, text), branch in branches.items()
        ]
        leaf_count = sum(leaves for leaves, _ in child_stats) or 1
        saved_tokens = (len(conv_ids) - 1) * tokens + sum(
            saved for _, saved in child_stats
        )
        counts = len(conv_ids), len(ended_ids), len(branches), leaf_count, saved_tokens
        nodes.append((conv_ids[0], depth, parent, tokens, *counts))
        return leaf_count, saved_tokens

    visit(sorted(chats), 0, None, 0)
    return nodes, ends


def assert_matches_reference(trie, chats: dict[int, list]) -> None:
    expected_nodes, expected_ends = build_reference_trie(chats)
    assert_same_rows(trie.nodes.collect(), expected_nodes)
    actual_ends = defaultdict(list)
    for conv_id, depth, members in sorted(trie.ends.collect()):
        actual_ends[conv_id, depth] += members
    assert actual_ends == expected_ends


@pytest.mark.parametrize(
    ("shard", "band"), [(10**6, 4096), (40, 999), (150, 8), (60, 3), (90, 1)]
)
def test_branching_conversations_match_reference_trie(spark, shard, band):
    rng, chats = random.Random(band), {}
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "grüß dich"), ("use", "rhi")]
    for conv_id in rng.sample(range(-500, 500), 150):
        base_chat = rng.choice([[], *chats.values()])
        prefix = base_chat[
            : rng.choice([8, 16, len(base_chat), rng.randint(0, len(base_chat))])
        ]
        chats[conv_id] = prefix + rng.choices(turns, k=rng.choice([0, 0, 1, 2, 8, 20]))
    conv_ids = create_literal_df(
        spark, [(conv_id,) for conv_id in chats], "conv_id long"
    )
    assert_matches_reference(
        build_prefix_trie(make_chat_log(spark, chats), conv_ids, None, shard, band),
        chats,
    )


def test_duplicate_conversations_are_split_across_shards_and_merged(spark, as_if_large):
    prefix = [("system", "Be brief."), ("user", "Hello")]
    chats = {
        conv_id: prefix + [("assistant", "Hi")] * (conv_id % 7 == 3)
        for conv_id in range(900)
    }
    trie = build_prefix_trie(make_chat_log(spark, chats))
    assert_matches_reference(trie, chats)
    assert trie.ends.agg(F.max(F.size("members"))).first()[0] < 250


def test_handles_skewed_conversation_lengths(spark):
    long_chat = [("user", str(i % 5)) for i in range(20_000)]
    chats = {
        1: long_chat,
        2: long_chat[:12_345] + [("user", "other")],
        3: long_chat[:4096],
    }
    chats |= {conv_id: [("user", f"short {conv_id}")] for conv_id in range(4, 2000)}
    nodes = build_prefix_trie(make_chat_log(spark, chats)).nodes
    assert nodes.count() == 1 + 20_000 + 1 + 1996
    selected_nodes = nodes.filter("conv_id = 1 AND depth IN (0, 4096, 12345)").orderBy(
        "depth"
    )
    assert [row[4:] for row in selected_nodes.collect()] == [
        (1999, 0, 1997, 1998, 4096 + 12_345),
        (3, 1, 1, 2, 2 + 12_345 - 4096),
        (2, 0, 2, 2, 1),
    ]


def test_supports_custom_token_count_expression(spark):
    log = make_chat_log(spark, {1: [("user", "two words")], 2: [("user", "two words")]})
    nodes = build_prefix_trie(log, tokens=F.size(F.split("text", " "))).nodes
    assert [row.saved_tokens for row in nodes.collect()] == [2, 2]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    rows = [
        *[(1, 5, "user", long_text)] * 2,
        (1, None, None, None),
        (2, -4, "", ""),
        (2, 0, "user", long_text + "!"),
        (None, 0, "user", "lost"),
    ]
    log = with_conflicting_columns(create_literal_df(spark, rows, CHAT_LOG_SCHEMA))
    log = log.withColumns(
        dict.fromkeys(["step", "path", "tokens", "depth"], F.lit("extra"))
    )
    chats = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text + "!")],
    }
    assert_matches_reference(build_prefix_trie(log, log), chats)
    empty_trie = build_prefix_trie(log.limit(0))
    assert empty_trie.nodes.collect() == empty_trie.ends.collect() == []


def test_orders_tied_turns_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    nodes = build_prefix_trie(create_literal_df(spark, rows, CHAT_LOG_SCHEMA)).nodes
    assert [row.n_convs for row in nodes.collect()] == [2, 2, 2]


def test_query_matches_reference_trie(spark, small_dir):
    chats = defaultdict(list)
    for row in (
        queries.read_table(spark, small_dir, "conversations").orderBy("turn").collect()
    ):
        chats[row.conv_id].append((row.role, row.text))
    expected_nodes, _ = build_reference_trie(chats)
    assert_same_rows(
        queries.shared_beginnings(spark, small_dir).collect(), expected_nodes
    )
