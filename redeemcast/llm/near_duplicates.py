"""Cluster exact and near-duplicate documents.

Two texts share an edge if their DartMinHash signatures match in an LSH band and their exact shingle
similarity meets the threshold. Clusters are the connected components of this graph. Buckets are
neither capped nor expanded into all pairs:

1. Collapse exact duplicates into one node.
2. Prune nodes that share no band, or too few MinHash values, with all other nodes combined. This
   removes the many texts that only have a passage in common.
3. Compare each remaining node with one hub node, which resolves large groups of duplicates in
   linear time.
4. In buckets that still span several clusters, compare the nodes outside the largest cluster with
   the whole bucket. This step alone would find every edge; step 3 only reduces its cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemcast.llm.batches import map_values
from redeemcast.llm.columns import digest, or_empty
from redeemcast.llm.components import merge_components, flatten, with_root
from redeemcast.llm.darts import (
    compute_dart_minhash,
    extract_shingles,
    compute_signature,
)
from redeemcast.llm.groups import join_aggregate
from redeemcast.llm.tiles import SimilaritySettings, verified_links
from redeemcast.operators.lookup import join_small_table
from redeemcast.session import materialize


def find_duplicate_clusters(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's `doc_id` with its cluster's `class_id` (minimum id) and `class_size` (rows).

    Case and whitespace are ignored. Texts shorter than a shingle are duplicates only if all their
    words match, so null, empty and blank texts form one cluster. Rows are clustered by text even
    if their id is null or duplicated; a cluster with only null ids has a null `class_id`. Texts of
    any length are compared in full, other columns are ignored, and empty input returns no rows.
    """
    sketches = _compute_sketches(docs, settings)
    nodes = _cluster_nodes(docs, sketches, settings)
    clusters = nodes.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = join_aggregate(
        nodes.select("digest", "root"), clusters, ["root"]
    ).drop("root")
    return join_aggregate(
        sketches.select("doc_id", "digest"), clusters_by_digest, ["digest"]
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest id in each cluster, with all its columns.

    See `find_duplicate_clusters` for how clusters are formed. Rows are filtered by id; content is
    compared only when an id belongs to both retained and dropped rows.
    """
    sketches = _compute_sketches(docs, settings)
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    clusters = _cluster_nodes(docs, sketches, settings).groupBy("root").agg(first_doc)
    representatives = clusters.select("first.doc_id", "first.digest")
    representatives = materialize(representatives.withColumn("id", _null_safe_id_key()))
    dropped_ids = materialize(
        sketches.select(_null_safe_id_key())
        .exceptAll(representatives.select("id"))
        .distinct()
    )
    retained_by_id = (
        _flag_matching_ids(docs, dropped_ids).filter("listed IS NULL").select("row.*")
    )
    return retained_by_id.union(
        _fetch_documents(docs, representatives.join(dropped_ids, "id", "semi")).select(
            "row.*"
        )
    )


def _compute_sketches(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def compute_text_signature(text: pa.Scalar) -> np.ndarray:
        return compute_signature(
            extract_shingles(text.as_py(), settings.shingle_words), settings.coordinates
        )

    return materialize(
        docs.select(
            "doc_id",
            digest("text").alias("digest"),
            F.length(or_empty("text")).alias("chars"),
            map_values("text", compute_text_signature, "array<smallint>").alias(
                "signature"
            ),
        )
    )


def _cluster_nodes(
    docs: DataFrame, sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the `digest`, minimum `doc_id`, `copies` count and cluster `root` per distinct text."""
    nodes = materialize(
        sketches.groupBy("digest", "chars", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    band_hashes = _compute_lsh_buckets(F.col("signature"), settings)
    colliding_nodes = _filter_by_shared_keys(nodes, band_hashes, settings.bands, 1)
    colliding_docs = _fetch_documents(docs.select("doc_id", "text"), colliding_nodes)
    texts = materialize(colliding_docs.select("node", "chars", "signature", "row.text"))
    minhashes = _compute_full_minhash("text", settings)
    candidates = _filter_by_shared_keys(
        texts, minhashes, settings.coordinates, settings.min_agreement
    )
    texts = texts.drop("chars")
    buckets = F.posexplode(band_hashes).alias("band", "group")
    members = candidates.select("node", "chars", "shared", buckets)

    hub_edges = verified_links(_group_by_hub(members), texts, settings)
    forest = flatten(hub_edges.toDF("node", "root"))
    remaining_edges = verified_links(
        _find_unresolved_buckets(members, forest), texts, settings
    )
    clustered = with_root(nodes, merge_components(forest, remaining_edges))
    return materialize(clustered.select("digest", "doc_id", "copies", "root"))


def _compute_lsh_buckets(signature: Column, settings: SimilaritySettings) -> Column:
    size = settings.band_size
    bands = (
        F.slice(signature, band * size + 1, size) for band in range(settings.bands)
    )
    return F.array(
        *(F.xxhash64(F.lit(band_idx), band) for band_idx, band in enumerate(bands))
    )


def _compute_full_minhash(text: str, settings: SimilaritySettings) -> Column:
    """Recompute MinHash values at full width, since 16-bit values collide in a large corpus."""

    def compute_minhash(value: pa.Scalar) -> np.ndarray:
        shingles = extract_shingles(value.as_py(), settings.shingle_words)
        return compute_dart_minhash(shingles, settings.coordinates)

    return map_values(text, compute_minhash, "array<bigint>")


def _filter_by_shared_keys(
    nodes: DataFrame, keys: Column, num_keys: int, min_shared: int
) -> DataFrame:
    """Keep nodes that share at least `min_shared` of their `num_keys` keys with other nodes.

    Adds that count as `shared`. It is derived from the keys that occur only once, which avoids a
    join on hot keys.
    """
    unique_key_counts = (
        nodes.select("node", F.explode(keys).alias("key"))
        .groupBy("key")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    shared_count = num_keys - F.coalesce("own", F.lit(0))
    nodes_with_counts = (
        nodes.join(unique_key_counts, "node", "left")
        .withColumn("shared", shared_count)
        .drop("own", "text")
    )
    return materialize(nodes_with_counts.filter(F.col("shared") >= min_shared))


def _group_by_hub(members: DataFrame) -> DataFrame:
    """Group each node under the most frequent hub among its buckets.

    A bucket's hub is its node with the highest `shared` count. A hub always ranks above the nodes
    assigned to it, so edges to hubs cannot form a cycle.
    """
    hubs = members.groupBy("group").agg(
        F.max(F.struct("shared", "node")).node.alias("hub")
    )
    hub_assignments = (
        join_aggregate(members, hubs, ["group"])
        .filter("hub != node")
        .groupBy("node", "chars")
        .agg(F.mode("hub", deterministic=True).alias("group"))
    )
    stack_expr = (
        "stack(2, node, chars, false, `group`, 0, true) AS (node, chars, probe)"
    )
    group_members = hub_assignments.selectExpr("`group`", stack_expr).distinct()
    return group_members.selectExpr(
        "*", "NOT probe AS member", "node AS root", "int(NULL) AS band"
    )


def _find_unresolved_buckets(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Buckets with identical node sets are redundant, so only the one in the lowest band is kept.
    """
    members = materialize(with_root(members, forest))
    buckets = (
        members.groupBy("group", "band", "root")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("content"))
        .groupBy("group", "band")
        .agg(
            F.max(F.struct("size", "root")).root.alias("largest"),
            F.bit_xor("content").alias("content"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
        .groupBy("largest", "content")
        .agg(F.min_by("group", "band").alias("group"))
    )
    group_members = join_aggregate(members, buckets.drop("content"), ["group"])
    return group_members.selectExpr("*", "root != largest AS probe", "true AS member")


def _null_safe_id_key() -> Column:
    """Return `doc_id` as a null-safe join key."""
    return or_empty(F.col("doc_id").cast("string")).alias("id")


def _flag_matching_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each document as a `row` struct, with `listed` true if its id is in `ids`, else null."""
    keyed_docs = docs.select(_null_safe_id_key(), F.struct("*").alias("row"))
    return join_small_table(keyed_docs, ids.selectExpr("id", "true AS listed"), ["id"])


def _fetch_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join each row of `wanted` to one document on `doc_id` and `digest`, added as a `row` struct."""

    def build_join_key(text_digest: Column) -> Column:
        return F.concat(text_digest, _null_safe_id_key().cast("binary"))

    tie_break = F.xxhash64(F.col("row").cast("string"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(tie_break))
    return (
        _flag_matching_ids(docs, wanted.select(_null_safe_id_key()).distinct())
        .filter("listed")
        .select("row", "row.doc_id", "row.text")
        .select(build_join_key(digest("text")).alias("key"), "row")
        .withColumn("rank", rank)
        .filter("rank = 1")
        .join(wanted.withColumn("key", build_join_key(F.col("digest"))), "key")
    )
