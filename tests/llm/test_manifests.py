"""Tests for Merkle manifests against a level-by-level reference, using synthetic documents."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from redeemcast.llm import queries
from redeemcast.llm.manifests import (
    DOCUMENT_FIELDS,
    audit_copy,
    build_manifest,
    leaf_digest,
    verify_leaves,
)
from redeemcast.llm.sweeps import TreeShape
from redeemcast.session import materialize, create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def hash_texts(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    values = (row[name] for name in DOCUMENT_FIELDS)
    return hash_texts(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list]]:
    level, proofs, height = leaves, [[] for _ in leaves], 0
    while len(level) > 1:
        groups = [
            level[start : start + fan_out] for start in range(0, len(level), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent, slot = divmod(leaf_index // fan_out**height, fan_out)
            proof.append(
                ("".join(groups[parent][:slot]), "".join(groups[parent][slot + 1 :]))
            )
        level, height = [hash_texts(*group) for group in groups], height + 1
    return level[0], proofs


def build_reference_manifest(rows, fan_out: int = 8) -> list[tuple]:
    """Return the expected (row, leaf hash, subroot, root, proof) for each row."""
    partitions = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (row.doc_id is not None, row.doc_id, compute_leaf_hash(row)),
    ):
        partitions[row.lang is not None, (row.lang or "").encode()].append(row)
    partitions = [partitions[lang] for lang in sorted(partitions)]
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in partition], fan_out)
        for partition in partitions
    ]
    root, suffixes = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, compute_leaf_hash(row), subroot, root, proof + suffix)
        for partition, (subroot, proofs), suffix in zip(partitions, trees, suffixes)
        for row, proof in zip(partition, proofs)
    ]


def assert_matches_reference(manifest, docs, fan_out: int = 8) -> None:
    actual = [
        (*row[:-1], str([tuple(step) for step in row.proof]))
        for row in manifest.collect()
    ]
    expected = build_reference_manifest(docs.collect(), fan_out)
    assert_same_rows(
        actual, [(row.doc_id, *hashes, str(proof)) for row, *hashes, proof in expected]
    )


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(3, 4)])
def test_manifest_matches_reference_across_tree_sizes(spark, shape):
    langs = [None, "", "Z", "a", "de", "en", "é", "￮", "\U0001f600", "zh"]
    sizes = dict(zip(langs, [1, 2, 8, 9, 64, 65, 512, 513, 82, 1030]))
    rows = [
        (37 * i % 1031 - 500, f"tëxt {i}", lang, "web", i)
        for lang, size in sizes.items()
        for i in range(size)
    ]
    docs = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    assert_matches_reference(build_manifest(docs, shape=shape), docs, shape.fan_out)


def test_single_leaf_is_its_own_root(spark):
    (row,) = verify_leaves(
        build_manifest(make_documents(spark, ["é"])), "leaf"
    ).collect()
    assert (
        row.leaf
        == row.subroot
        == row.root
        == hash_texts("1:0", "3:web", "2:en", "1:1", "2:é")
    )
    assert row.proof == [] and row.verified


def test_handles_edge_case_rows(spark, as_if_large):
    docs = make_edge_case_documents(spark)
    assert_matches_reference(build_manifest(docs), docs)
    assert build_manifest(docs.limit(0)).collect() == []


def test_stored_manifest_detects_modified_rows(spark, tmp_path, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    queries.document_manifest(spark, small_dir).write.parquet(f"{tmp_path}/manifest")
    manifest = spark.read.parquet(f"{tmp_path}/manifest")
    assert_matches_reference(manifest, docs)

    # Deliberately corrupt one text, one source and one ID (to a value not in the manifest).
    corrupted_docs = docs.withColumns(
        {
            "text": F.expr("IF(doc_id = 3, text || ' ', text)"),
            "source": F.expr("IF(doc_id = 5, NULL, source)"),
            "doc_id": F.expr("IF(doc_id = 7, -7, doc_id)"),
        }
    )
    result = verify_leaves(
        corrupted_docs.join(manifest, "doc_id", "left"), leaf_digest()
    )
    assert {row.doc_id for row in result.filter("NOT verified").collect()} == {3, 5, -7}


def test_audit_reports_status_per_document(spark):
    def make_df(*rows):
        return create_literal_df(
            spark, [(*row, "en", "web", 1) for row in rows], DOCUMENT_SCHEMA
        )

    docs = make_df(
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (4, "d"),
        (5, None),
        (6, "f"),
        (None, "g"),
    )
    manifest = materialize(build_manifest(docs))
    # Deliberately corrupt the copy. Also forge document 6's manifest entry, with a matching root.
    corrupted_docs = make_df(
        (1, "a"), (2, "B"), (4, "d"), (5, ""), (6, "F"), (7, "h"), *[(None, "g")] * 2
    )
    forged = manifest.filter("doc_id = 6").withColumn(
        "leaf", F.lit(compute_leaf_hash(corrupted_docs.collect()[4]))
    )
    forged = verify_leaves(forged, "leaf").withColumn("root", F.col("folded_root"))
    tampered_manifest = manifest.filter("doc_id IS DISTINCT FROM 6").union(
        forged.select(manifest.columns)
    )
    audit = audit_copy(
        with_conflicting_columns(corrupted_docs),
        tampered_manifest,
        manifest.first().root,
    )
    assert {row.doc_id: row[1:] for row in audit.collect()} == {
        1: (1, 0, 1, 1, "intact"),
        2: (1, 0, 1, 0, "changed"),
        3: (1, 0, 0, 0, "missing"),
        4: (2, 0, 1, 1, "missing"),
        5: (1, 0, 1, 0, "changed"),
        6: (1, 1, 1, 0, "unproven"),
        7: (0, 0, 1, 0, "added"),
        None: (1, 0, 2, 1, "added"),
    }


def test_audit_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    manifest = materialize(build_manifest(docs))
    root = manifest.first().root

    def get_statuses(*audit_args) -> set[str]:
        return {row.status for row in audit_copy(*audit_args).collect()}

    assert get_statuses(docs, manifest, root) == {"intact"}
    assert get_statuses(docs, manifest, hash_texts("another root")) == {"unproven"}
    assert get_statuses(docs.limit(0), manifest, root) == {"missing"}
    assert get_statuses(docs, manifest.limit(0), root) == {"added"}
    assert get_statuses(docs.limit(0), manifest.limit(0), root) == set()


def test_supports_passthrough_columns_and_custom_partition_column(spark):
    docs = make_documents(spark, ["a", "bb", "cc"]).withColumn("tree", F.lit(1))
    rows = build_manifest(docs, ["text"], by="n_chars", keep=["text", "tree"]).collect()
    assert {(row.text, row.tree, row.subroot) for row in rows} == {
        ("a", 1, hash_texts("1:a")),
        *(
            (text, 1, hash_texts(hash_texts("2:bb"), hash_texts("2:cc")))
            for text in ("bb", "cc")
        ),
    }
