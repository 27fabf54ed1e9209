"""Build a trie of shared conversation prefixes and count the tokens saved by prefix caching.

Conversations are range-partitioned into shards by their turn sequence, and each shard builds a
local trie. A node with many members, such as a common system prompt, can span several shards.
This only affects nodes on a shard's first and last path, and their partial results are merged.

Very long conversations are also split into bands of turns. Each band is rooted at a hash of all
preceding turns, and that root's subtree totals are propagated up through its minimum `conv_id`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.columns import digest, or_empty
from redeemcast.llm.turn_matrices import TURN_BYTES, trie_nodes
from redeemcast.operators.lookup import join_small_table
from redeemcast.operators.running_totals import with_range_buckets, with_running_total
from redeemcast.session import materialize, get_shuffle_partitions

_ATTRIBUTE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "tokens")
_SUM_COLUMNS = (
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "later_children",
)
_PARTIAL_NODE_SCHEMA = ", ".join(
    f"{name} long" for name in (*_ATTRIBUTE_COLUMNS, *_SUM_COLUMNS, "shard")
)
_PARTIAL_NODE_SCHEMA += ", members array<long>, prefix string"
_ZERO_LATER_COUNTS_EXPR = "(0L AS children, 0L AS leaves, 0L AS saved) AS later"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix, keyed by `depth` and its minimum member `conv_id`.

    Attributes:
        nodes: `conv_id`, `depth` (in turns), `parent_conv_id` (null for the root), `tokens` (in
            the last turn), `n_convs` (member conversations), `n_ends` (members that end here) and
            `n_children`. `n_leaves` and `saved_tokens` (the tokens of all members but one) are
            aggregated over the subtree, including the node itself.
        ends: `conv_id`, `depth` and the `members` that end at that node, in ascending order. Large
            member lists are split across rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    log: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 500_000,
    band_turns: int = 4096,
) -> PrefixTrie:
    """Build the trie for a `log` of `conv_id`, `turn`, `role` and `text`, without shuffling text.

    `conversations` can supply additional `conv_id`s; those without turns end at the root. `tokens`
    is the size of a turn and must be equal for identical turns. It defaults to the text's UTF-8
    byte length.

    A null role or text is treated as empty. Text is never truncated and is compared by a 128-bit
    hash. Null turn numbers sort first. Rows with the same turn number, including duplicates, are
    all kept and ordered deterministically by content. Rows with a null `conv_id` are dropped, and
    other columns are ignored. With no conversations, the trie is empty and has no root.

    A task holds at most `shard_turns` turns plus one band of `band_turns`, regardless of a
    conversation's length or duplicate count. Neither setting affects the result.
    """
    tokens = (
        F.octet_length(or_empty("text"))
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    step = F.struct(
        "turn", digest("role", "text").alias("id"), tokens.cast("long").alias("tokens")
    )
    steps = log.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id").distinct(), True)
    columns = (
        "bigint(conv_id) AS conv_id",
        "step",
        "monotonically_increasing_id() AS serial",
    )
    steps = materialize(steps.filter("conv_id IS NOT NULL").selectExpr(*columns))

    turn_counts = steps.groupBy("conv_id").agg(F.count("step").alias("n_turns"))
    long_convs = materialize(turn_counts.filter(F.col("n_turns") >= band_turns))
    steps = join_small_table(steps, long_convs, ["conv_id"])
    short_bands = _build_bands(
        steps.filter("n_turns IS NULL").selectExpr("*", "0L AS start")
    )
    paths = _prepend_prefixes(short_bands, F.lit(bytes(TURN_BYTES)))
    if not long_convs.isEmpty():
        turns = steps.filter("n_turns IS NOT NULL AND step IS NOT NULL")
        paths = paths.unionByName(_build_long_paths(turns, band_turns, shard_turns))
    nodes, ends = _build_forest(paths, shard_turns)
    return PrefixTrie(nodes.filter("depth = 0 OR parent_conv_id IS NOT NULL"), ends)


def _build_bands(steps: DataFrame) -> DataFrame:
    return (
        steps.groupBy("conv_id", "start")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .selectExpr(
            "conv_id",
            "start",
            "unhex(array_join(transform(steps, step -> hex(step.id)), '')) AS path",
            "steps.tokens AS tokens",
            "true AS has_end",
            _ZERO_LATER_COUNTS_EXPR,
        )
    )


def _prepend_prefixes(bands: DataFrame, prefix_hash: Column) -> DataFrame:
    tokens = F.expr("array_prepend(tokens, 0L)")
    return bands.withColumns({"path": F.concat(prefix_hash, "path"), "tokens": tokens})


def _build_long_paths(turns: DataFrame, band_turns: int, shard_turns: int) -> DataFrame:
    """Split long conversations into bands, each with the subtree totals from later bands."""
    sort_cols = ["step", "serial"]
    bucketed = with_range_buckets(turns, ["conv_id", *sort_cols])
    numbered = with_running_total(
        bucketed, "place", F.lit(1), ["conv_id"], "stretch", sort_cols
    )
    # A conversation ending on a band boundary belongs to the next root, so add an empty band.
    sentinels = numbered.filter("place = n_turns").selectExpr(
        "conv_id", "place + 1 AS place"
    )
    start_expr = f"(place - 1) DIV {band_turns} * {band_turns} AS start"
    bands = _build_bands(
        numbered.unionByName(sentinels, True).selectExpr("*", start_expr)
    )
    prefix_window = "(PARTITION BY conv_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    hash_exprs = (
        f"ifnull(bit_xor(xxhash64({salt}, start, path)) OVER {prefix_window}, 0)"
        for salt in (1, 2)
    )
    prefix_hash = F.concat(
        *(F.expr(f"unhex(lpad(hex({expr}), 16, '0'))") for expr in hash_exprs)
    )
    paths = materialize(_prepend_prefixes(bands, prefix_hash))

    roots = _build_forest(paths.filter("start > 0"), shard_turns)[0].filter(
        "parent_conv_id IS NULL"
    )
    roots = roots.selectExpr(
        "conv_id", f"depth - {band_turns} AS start", *_SUM_COLUMNS[:-1]
    )
    suffix_window = "OVER (PARTITION BY conv_id ORDER BY start DESC)"
    later_counts = F.struct(
        F.expr("ifnull(n_children, 0) AS children"),
        F.expr(f"ifnull(sum(n_leaves - 1) {suffix_window}, 0) AS leaves"),
        F.expr(f"ifnull(sum(saved_tokens) {suffix_window}, 0) AS saved"),
    )
    has_end = F.expr(
        f"size(tokens) > 1 AND count_if(size(tokens) > 1) {suffix_window} = 1"
    )
    joined = paths.join(roots, ["conv_id", "start"], "left")
    return joined.withColumns({"has_end": has_end, "later": later_counts}).select(
        paths.columns
    )


def _build_forest(paths: DataFrame, shard_turns: int) -> tuple[DataFrame, DataFrame]:
    """Build one trie per prefix hash in `paths` and return the nodes and ends DataFrames."""
    sort_cols = ["path", "conv_id"]
    path_length = F.size("tokens")
    bucketed = with_range_buckets(paths, sort_cols)
    total_length = bucketed.agg(F.sum(path_length)).first()[0] or 1
    shard_turns = min(
        shard_turns,
        math.ceil(total_length / get_shuffle_partitions(paths.sparkSession)),
    )
    with_offsets = with_running_total(
        bucketed, "cells", path_length, [], "stretch", sort_cols
    )
    shards = with_offsets.selectExpr("*", f"cells DIV {shard_turns} AS shard").groupBy(
        "shard"
    )
    partial_nodes = materialize(shards.applyInArrow(trie_nodes, _PARTIAL_NODE_SCHEMA))

    boundary_nodes = materialize(
        _with_cross_shard_metadata(
            partial_nodes.filter("prefix IS NOT NULL").drop("members")
        )
    )
    id_map = (
        boundary_nodes.filter("conv_id != least")
        .select("depth", "conv_id", "least")
        .distinct()
    )
    parent_id_map = id_map.selectExpr(
        "depth + 1 AS depth", "conv_id AS parent_conv_id", "least"
    )
    local_nodes = partial_nodes.filter("prefix IS NULL").select(
        *_ATTRIBUTE_COLUMNS, *_SUM_COLUMNS
    )
    nodes = _resolve_global_ids(
        local_nodes.unionByName(_merge_partial_nodes(boundary_nodes)),
        parent_id_map,
        "parent_conv_id",
    )
    nodes = nodes.withColumn("n_children", F.expr("n_children + later_children"))
    ends = partial_nodes.filter("n_ends > 0").select("conv_id", "depth", "members")
    return nodes.drop("later_children"), _resolve_global_ids(ends, id_map, "conv_id")


def _with_cross_shard_metadata(boundary_nodes: DataFrame) -> DataFrame:
    """Add each node's global minimum id and whether it also occurs in earlier or later shards."""
    node_window = "OVER (PARTITION BY prefix)"
    return boundary_nodes.selectExpr(
        "*",
        f"min(conv_id) {node_window} AS least",
        f"shard > min(shard) {node_window} AS resumes",
        f"shard < max(shard) {node_window} AS goes_on",
    )


def _merge_partial_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Aggregate partial nodes by prefix, correcting their counts at shard boundaries.

    Nodes continued from an earlier shard (`resumes`) form one path from the shard's root. Their
    tokens are saved one extra time, and each has already been counted as a child. Nodes continued
    in a later shard (`goes_on`) also form a path. If it ends in a leaf, that leaf is not counted,
    because a later shard holds it or its descendants.
    """
    suffix_window = "OVER (PARTITION BY shard ORDER BY depth DESC)"
    corrected = boundary_nodes.selectExpr(
        "* EXCEPT (saved_tokens, n_children, n_leaves)",
        f"saved_tokens + IF(resumes, sum(IF(resumes, tokens, 0)) {suffix_window}, 0) AS saved_tokens",
        f"n_leaves - int(goes_on AND bool_or(goes_on AND n_children = 0) {suffix_window}) AS n_leaves",
        f"n_children - int(resumes AND count_if(resumes) {suffix_window} > 1) AS n_children",
    )
    min_aggs = (F.min(name).alias(name) for name in _ATTRIBUTE_COLUMNS)
    sum_aggs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return corrected.groupBy("prefix").agg(*min_aggs, *sum_aggs).drop("prefix")


def _resolve_global_ids(df: DataFrame, id_map: DataFrame, column: str) -> DataFrame:
    """Map shard-local node ids to global ids. Rows per join key are bounded by the shard size."""
    joined = df.join(id_map, ["depth", column], "left")
    return joined.withColumn(column, F.coalesce("least", column)).select(df.columns)
