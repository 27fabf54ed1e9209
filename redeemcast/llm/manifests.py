"""Merkle manifests: a root digest for a dataset and an inclusion proof for each row.

Given the published root, any row can be verified from its proof without reading the other rows.
All digests are lowercase hex SHA-256, and a parent node hashes its children's digests as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.sweeps import PROOF_TYPE, MerkleForest, TreeShape

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as "<UTF-8 byte length>:<value>", or "-" if it is null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    by: str = "lang",
    keep: Sequence[Column | str] = (),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return `doc_id`, the `keep` columns, `leaf`, `subroot`, `root` and `proof` for each row.

    Rows are grouped on `by` and sorted by `doc_id`. Each level hashes batches of `fan_out` nodes
    into parents, including a final partial or single-node batch, until only the group's subroot
    remains. Subroots are combined into the root the same way, in byte order of `by` cast to string.
    A proof has one step per level, from the leaf up, with the `left` and `right` sibling digests.

    Nulls hash differently from empty strings and sort first in both orderings. Texts of any length
    are hashed in full without being shuffled. Ties on id are broken by leaf digest, and duplicate
    rows each get a leaf. Other columns are ignored. Empty input yields no rows and no root.
    """
    tree_key = F.coalesce(F.concat(F.lit(":"), F.col(by).cast("string")), F.lit(""))
    leaves = docs.select(tree_key, leaf_digest(fields), F.struct("doc_id", *keep))
    subtrees = MerkleForest(
        leaves.toDF("tree", "digest", "row"), ["row.doc_id", "digest"], shape
    )
    root_tree = MerkleForest(
        subtrees.tops.selectExpr("'' AS tree", "digest", "tree AS row"), ["row"], shape
    )

    roots = root_tree.tops.selectExpr(
        "tree", "digest AS note", f"CAST(array() AS {PROOF_TYPE}) AS proof"
    )
    subroots = root_tree.proofs(roots).selectExpr(
        "row AS tree", "named_struct('subroot', digest, 'root', note) AS note", "proof"
    )
    return subtrees.proofs(subroots).selectExpr(
        "row.*", "digest AS leaf", "note.*", "proof"
    )


def verify_leaves(manifest: DataFrame, leaf: Column | str) -> DataFrame:
    """Add `folded_root`, recomputed from `leaf` and `proof`, and `verified`, true if it is `root`.

    To verify specific rows, join them to their manifest and pass `leaf_digest()`. To verify a full
    copy of the dataset, see `audit_copy`.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["left"], digest, step["right"]), 256)

    recomputed = manifest.withColumn(
        "folded_root", F.aggregate("proof", leaf, hash_parent)
    )
    return recomputed.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))


def audit_copy(
    copy_df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Reconcile `copy_df` with `manifest`, trusting only entries that verify against `root`.

    Returns row counts for each `doc_id` in either table: `n_listed` (in the manifest), `n_unproven`
    (listed but failing verification), `n_found` (in the copy) and `n_intact` (matched one-to-one
    with a verified entry). `status` is the first that applies of "unproven", "intact", "missing"
    (all found rows are intact), "added" (all listed rows are intact) and "changed".

    A proof establishes membership, not multiplicity. A row dropped from or duplicated in both
    tables can only be detected by building a manifest of the copy and comparing roots.

    Null ids are grouped together and duplicate rows are counted. Texts are hashed in full before
    the shuffle, which carries only per-digest counts. Other columns are ignored, and either table
    may be empty.
    """
    entries = manifest.select("doc_id", "leaf", "proof", F.lit(root).alias("root"))
    expected = verify_leaves(entries, "leaf").select("doc_id", "leaf", "verified")
    actual = copy_df.select("doc_id", leaf_digest(fields).alias("leaf"))
    leaf_counts = (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(
            F.expr("count(verified) AS n_listed"),
            F.expr("count_if(NOT verified) AS n_unproven"),
            F.expr("count_if(verified IS NULL) AS n_found"),
        )
        .selectExpr(
            "* EXCEPT (leaf)", "least(n_listed - n_unproven, n_found) AS n_intact"
        )
    )
    status = (
        F.when(F.expr("n_unproven > 0"), "unproven")
        .when(F.expr("n_intact = n_found AND n_intact = n_listed"), "intact")
        .when(F.expr("n_intact = n_found"), "missing")
        .when(F.expr("n_intact = n_listed"), "added")
        .otherwise("changed")
    )
    totals = (F.sum(name).alias(name) for name in leaf_counts.columns[1:])
    return leaf_counts.groupBy("doc_id").agg(*totals).withColumn("status", status)
