"""Tests for fair-queueing source mixing against hand-computed targets and a reference sort."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from redeemcast.llm import queries
from redeemcast.llm.mixing import MixConfig, plan_mix
from redeemcast.session import create_literal_df
from tests.llm.corpus import is_native, make_edge_case_documents

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, tokens long"


def make_sized_documents(spark, counts):
    rng = random.Random(0)
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(1, 20)) for doc_id, source in enumerate(sources)
    ]
    return create_literal_df(spark, rows, SIZED_DOCUMENT_SCHEMA)


def compute_reference_targets(sizes, weights, budget, max_epochs):
    """Compute source targets by capping and redistributing until none exceeds its epoch limit."""
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            src: remaining * weights[src] / sum(map(weights.get, uncapped))
            for src in uncapped
        }
        newly_capped = {
            src: max_epochs * sizes[src]
            for src in uncapped
            if targets[src] > max_epochs * sizes[src]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize(
    ("recipe", "targets"),
    [
        (MixConfig((3, 1, 2), 1.5, 2), {"B": 20, "a": 1345, "é": 200, None: 400}),
        (
            MixConfig({"a": 1, None: 3}, 0.1, 1),
            {"B": 0, "a": 32.75, "é": 0, None: 98.25},
        ),
        (MixConfig((1,), 5, 2), {"B": 20, "a": 2000, "é": 200, None: 400}),
        (MixConfig({"absent": 1}), {"B": 0, "a": 0, "é": 0, None: 0}),
    ],
)
def test_computes_targets_per_source(spark, recipe, targets):
    docs = create_literal_df(
        spark,
        [(1, "B", 10), (2, "a", 1000), (3, "é", 100), (4, None, 200)],
        SIZED_DOCUMENT_SCHEMA,
    )
    result = plan_mix(docs, recipe, F.col("tokens")).targets.select(
        "queue.source", "target"
    )
    assert dict(result.collect()) == pytest.approx(targets)


def test_stream_follows_fair_queue_order_and_stops_at_budget(spark):
    docs = make_sized_documents(spark, {"hot": 2000, "mid": 500, "rare": 30})
    config = MixConfig({"hot": 1, "mid": 1, "rare": 1}, budget=0.6, max_epochs=2)
    mix = plan_mix(docs, config, F.col("tokens"))
    tokens_by_doc = {row.doc_id: row.tokens for row in docs.collect()}
    targets = dict(mix.targets.select("queue.source", "target").collect())
    stream = mix.stream.orderBy("finish", "document.source").collect()

    positions = list(
        accumulate(tokens_by_doc[sample.document.doc_id] for sample in stream)
    )
    assert [sample.position for sample in stream] == positions
    assert 0 <= 0.6 * sum(tokens_by_doc.values()) - positions[-1] < 20
    emitted = Counter()
    for (doc_id, source), _, finish_time, position in stream:
        emitted[source] += tokens_by_doc[doc_id]
        assert finish_time == emitted[source] / targets[source]
        assert all(
            abs(emitted[src] - targets[src] * position / positions[-1]) < 40
            for src in emitted
        )
    sampled_ids = [row.doc_id for row in mix.draw(docs).collect()]
    assert sampled_ids == [sample.document.doc_id for sample in stream]


def test_sampling_depends_on_seed_but_not_partitioning(spark, fixed_partitions):
    docs = make_sized_documents(spark, {"a": 200, "b": 200})

    def collect_stream(df, seed):
        mix = plan_mix(df, MixConfig((2, 1), 0.5, seed=seed), F.col("tokens"))
        return sorted(mix.stream.collect())

    assert (
        collect_stream(docs, 0)
        == collect_stream(docs.repartition(5), 0)
        != collect_stream(docs, 1)
    )


def test_query_samples_each_source_close_to_target(spark, medium_dir):
    result = queries.source_mix(spark, medium_dir)
    rows = result.collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = compute_reference_targets(sizes, weights, 1.5, 2)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in rows if row.source == source
        )
    assert is_native(result) and len(rows) == 1000


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = plan_mix(docs, MixConfig((1,), budget=2, max_epochs=2))
    amounts = sorted((row.size, row.taken) for row in mix.amounts().collect())
    assert amounts == [(0, 0)] * 4 + [(120, 240)] * 5 + [(60_000, 120_000)]
    sampled_docs = mix.draw(docs)
    assert sampled_docs.columns == docs.columns and sampled_docs.count() == 12
    assert plan_mix(docs.limit(0), queries.MIX_CONFIG).amounts().collect() == []


@pytest.mark.parametrize(
    "settings", [((),), ((-1,),), ((1,), float("nan")), ((1,), 1, 0)]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixConfig(*settings)
