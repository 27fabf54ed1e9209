"""Tests for passage deduplication against a brute-force window search, using synthetic texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from redeemcast.llm import queries, sql
from redeemcast.llm.anchors import DIFFERENCE_COVERS, MAX_ID, Shard
from redeemcast.llm.passages import remove_repeated_passages
from redeemcast.session import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    run_duckdb_query,
    make_edge_case_documents,
    get_executed_plan,
    prose,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_reference_rows(rows, window: int) -> list[tuple]:
    docs = [(row.doc_id, split_words(row.text)) for row in rows]
    ranks = [MAX_ID if doc_id is None else doc_id for doc_id, _ in docs]
    min_ranks = {}
    for rank, (_, words) in zip(ranks, docs):
        for pos in range(len(words) - window + 1):
            ngram = tuple(words[pos : pos + window])
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    expected = []
    for rank, (doc_id, words) in zip(ranks, docs):
        starts = range(len(words) - window + 1)
        duplicate_starts = (
            pos for pos in starts if min_ranks[tuple(words[pos : pos + window])] < rank
        )
        removed = {pos + offset for pos in duplicate_starts for offset in range(window)}
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (doc_id, len(words), len(removed), remaining_text, str(sorted(removed)))
        )
    return expected


def assert_matches_reference(docs, window: int = 13, **options) -> None:
    actual = []
    for row in remove_repeated_passages(docs, window, **options).collect():
        removed = [pos for span in row.spans for pos in range(*span)]
        remaining_text = " ".join(split_words(row.text))
        actual.append(
            (row.doc_id, row.n_words, row.n_removed, remaining_text, str(removed))
        )
    assert_same_rows(actual, compute_reference_rows(docs.collect(), window))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_only_three_in_seven_positions_are_anchors():
    anchors = Shard(pa.table({"doc_id": [1], "text": [prose(1, 706)]}), 13).anchors()
    assert anchors.starts.tolist() == [
        pos for pos in range(700) if pos % 7 in (0, 1, 3)
    ]


def test_removes_full_window_at_any_offset_and_ignores_shorter_matches(spark):
    texts = []
    for length in (13, 12):
        for offsets in ((first, second) for first in range(7) for second in range(7)):
            passage = prose(10_000 + len(texts), length)
            for offset in offsets:
                texts.append(f"{prose(len(texts), offset)} {passage}")
    result = (
        remove_repeated_passages(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result] == [0, 13] * 49 + [0, 0] * 49


@pytest.mark.parametrize("window", [1, 4, 6, 13, 30, 62])
def test_spliced_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    pool = rng.choices(["a", "b", "A", "é", "a\N{NO-BREAK SPACE}b", "\0"], k=1500)

    def make_spliced_text() -> str:
        starts = rng.sample(range(len(pool)), rng.randint(0, 4))
        words = [
            word
            for pos in starts
            for word in pool[pos : pos + rng.randint(1, 2 * window)]
        ]
        return "".join(
            rng.choice([" ", "\n", " \t", "\v\f\r"]) + word for word in words
        )

    rows = [
        (doc_id, make_spliced_text())
        for doc_id in rng.sample(range(-(2**62), 2**62, 2**50), 200)
    ]
    assert_matches_reference(
        create_literal_df(spark, rows, "doc_id long, text string"),
        window,
        shard_bytes=900,
    )


def test_distinguishes_words_differing_by_one_byte_or_length():
    base_words = ["x" * length for length in range(1, 20)]
    edits = [(pos, char) for pos in range(20) for char in "\0y"]
    variants = (
        word[:pos] + char + word[pos + 1 :]
        for word in base_words
        for pos, char in edits
    )
    words = sorted({*base_words, *variants})
    anchors = Shard(
        pa.table({"doc_id": [1], "text": [" ".join(words + words)]}), 1
    ).anchors()
    assert anchors.entries.tolist() == list(range(len(words))) * 2


def test_keeps_common_passage_only_in_first_document(spark):
    texts = [
        f"{prose(seed, seed % 9)} {prose(9999, 60)} end{seed}" for seed in range(1500)
    ]
    assert_matches_reference(make_documents(spark, texts))


def test_duplicate_rows_do_not_skew_partitions(spark, fixed_partitions):
    docs = spark.range(3000).selectExpr(
        "least(id, 1) AS doc_id", f"'{prose(1, 20)}' AS text"
    )
    result = remove_repeated_passages(docs, shard_bytes=5000)
    rows = result.selectExpr("n_removed", "spark_partition_id() AS task").collect()
    assert Counter(row.n_removed for row in rows) == {0: 1, 20: 2999}
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    passage = prose(1, 20)
    texts = [f"{passage}\n{passage}\n", f" Title\n\n{passage}\nLast\tline {passage}"]
    first, second = (
        remove_repeated_passages(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.spans) == (texts[0], [])
    assert (second.text, second.spans) == (" Title\n\nLast\tline ", [(1, 21), (23, 43)])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert_matches_reference(
        docs.unionByName(docs.withColumn("doc_id", 7 - docs.doc_id)).union(
            docs.fillna(3)
        )
    )
    (row,) = remove_repeated_passages(docs.filter("doc_id = 5")).collect()
    assert tuple(row) == (5, None, 0, 0, [])
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_query_scans_documents_once(spark, small_dir):
    result = queries.unrepeated_texts(spark, small_dir)
    result.collect()
    assert (
        get_executed_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_query_matches_reference_sql(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    result = queries.repeated_passages(spark, medium_dir).collect()
    assert_same_rows(result, run_duckdb_query(sql.PASSAGE_DEDUP_SQL, documents=docs))
    assert any(0 < row.n_removed < row.n_words for row in result)
