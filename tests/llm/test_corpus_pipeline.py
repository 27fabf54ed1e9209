"""Tests for the pipeline stages from documents to tokens. All PII is synthetic."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from redeemcast.llm.mixing import plan_mix
from redeemcast.llm.queries import PSEUDONYM_SECRET_CONF, MIX_CONFIG, load_tokenizer
from redeemcast.session import create_literal_df
from redeemcast.sources.outputs import PUBLISH_BY_CONF
from tests.conftest import configured
from tests.failures import SimulatedCrash
from tests.llm.corpus import make_documents, make_edge_case_documents, prose


def run_stages(spark, data_dir, docs_df, labels):
    """Run the pipeline and return each stage's output DataFrame, in order."""
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = [f"{prose(seed)} jo@example.com" for seed in range(20)]
    texts += [texts[0], f"{texts[1]} more", "too short"]
    texts += [prose(seed).replace(" ", "$$$ ") for seed in range(100, 120)]
    labels = [(doc_id, int(doc_id < 23)) for doc_id in range(0, len(texts), 2)]
    *stage_dfs, tokens_df = run_stages(
        spark, tmp_path, make_documents(spark, texts), labels
    )
    filtered, deduplicated, pseudonymized, mixed = (df.collect() for df in stage_dfs)

    assert sorted(row.doc_id for row in filtered) == list(range(22))
    assert sorted(row.doc_id for row in deduplicated) == list(range(20))
    (email,) = {row.text.split()[-1] for row in pseudonymized}
    assert len(pseudonymized) == 20 and email != "jo@example.com"
    assert Counter(Counter(row.doc_id for row in mixed).values()) == {1: 10, 2: 10}
    decoded = tokens_df.select(
        "doc_id", load_tokenizer(spark).decode("token_ids")
    ).collect()
    assert sorted(decoded) == sorted((row.doc_id, row.text) for row in mixed)


@pytest.mark.parametrize(("rows", "counts"), [(10, [6, 5, 5]), (0, [0, 0, 0])])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows, counts):
    *stage_dfs, mixed_df, tokens_df = run_stages(
        spark, tmp_path, make_edge_case_documents(spark).limit(rows), []
    )
    assert [df.count() for df in stage_dfs] == counts
    assert tokens_df.filter("lossless").count() == mixed_df.count() >= bool(rows)


def test_positions_preserve_fair_queue_order_across_files(spark, fixed_partitions):
    docs_df = make_documents(spark, [prose(seed, 5 + seed % 90) for seed in range(400)])
    docs_df = docs_df.withColumn("source", (docs_df.doc_id % 3).cast("string"))
    tokens_df = corpus_pipeline.tokenize(
        spark, corpus_pipeline.mix_sources(spark, docs_df, ""), ""
    )
    ordered_rows = plan_mix(docs_df, MIX_CONFIG).stream.orderBy("position").collect()
    expected = list(enumerate(row.document.doc_id for row in ordered_rows))
    assert sorted(tokens_df.select("position", "doc_id").collect()) == expected
    assert len(tokens_df.inputFiles()) == 8


@pytest.mark.parametrize("publishing", ["rename", "manifest"])
def test_failed_run_resumes_after_completed_stages(
    spark, tmp_path, small_dir, monkeypatch, publishing
):
    first_stage = mock.Mock(
        side_effect=lambda spark, docs_df, _: docs_df.filter("doc_id < 7")
    )
    second_stage = mock.Mock(side_effect=SimulatedCrash)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with configured(spark, {PUBLISH_BY_CONF: publishing}):
        with pytest.raises(SimulatedCrash):
            corpus_pipeline.run(spark, small_dir, str(tmp_path))
        second_stage.side_effect = lambda spark, docs_df, _: docs_df
        actual_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert (actual_df.count(), len(actual_df.columns), first_stage.call_count) == (
        7,
        5,
        1,
    )
    with configured(spark, {PSEUDONYM_SECRET_CONF: "made up"}), pytest.raises(
        FileExistsError
    ):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
