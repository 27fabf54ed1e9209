"""Verification of candidate duplicates within groups of any size, using bounded-size tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.batches import map_partitions
from redeemcast.llm.darts import extract_shingles
from redeemcast.llm.groups import join_aggregate
from redeemcast.session import materialize

_TILE_KEYS = ("group", "probe_block", "member_block")
_NUM_STD_DEVS = 4
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold is missed (no matching band, or too few
    matching coordinates) about once in 10,000; at similarity 0.85, about once in two million.

    Attributes:
        shingle_words, threshold: words per shingle, and the minimum weighted Jaccard similarity
            for two texts to be duplicates.
        bands, band_size: LSH signature dimensions. Candidates match on at least one full band.
        block_texts, block_chars: approximate number of texts and characters that one task holds.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    block_texts: int = 512
    block_chars: int = 8 * 2**20

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching coordinates for a pair to be compared exactly."""
        expected = self.coordinates * self.threshold
        return math.floor(
            expected - _NUM_STD_DEVS * math.sqrt(expected * (1 - self.threshold))
        )


def verified_links(
    groups: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compare each group's probes with its members and return edges between matching clusters.

    `groups` has `group`, `node`, `chars`, the node's cluster `root`, the `probe` and `member`
    flags, and `band`. A pair is compared only if `band` is null or is its first matching band.
    `texts` has `node`, `signature` and `text`.

    Probes and members are hash-partitioned into blocks, and each pair of blocks forms a tile. A
    tile emits only the edges needed to connect the duplicates it finds, each from a member's
    cluster `a` to a probe's cluster `b`.
    """

    def count_blocks(side: str) -> Column:
        block_fraction = F.greatest(
            F.lit(1 / settings.block_texts), F.col("chars") / settings.block_chars
        )
        n_blocks = F.ceil(F.sum(F.when(F.col(side), block_fraction)))
        return F.least(n_blocks, F.count_if(side)).cast("int").alias(f"{side}_blocks")

    def assign_tiles(side: str, other_side: str) -> Column:
        block_id = F.pmod(F.hash("node"), F.col(f"{side}_blocks"))

        def build_assignment(other_block_id: Column) -> Column:
            block_by_side = {side: block_id, other_side: other_block_id}
            return F.struct(
                block_by_side["probe"].alias("probe_block"),
                block_by_side["member"].alias("member_block"),
                F.lit(side == "member").alias("as_member"),
            )

        other_block_ids = F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        return F.when(
            F.col(side), F.transform(other_block_ids, build_assignment)
        ).otherwise(F.array())

    def verify_tiles(rows: Iterator[dict]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
            yield from _find_duplicate_pairs_in_tile(tile, settings)

    groups = materialize(groups)
    block_counts = groups.groupBy("group").agg(
        count_blocks("probe"), count_blocks("member")
    )
    tiles = (
        join_aggregate(groups, block_counts, ["group"])
        .join(texts, "node")
        .select(
            "*",
            F.inline(
                F.concat(
                    assign_tiles("probe", "member"), assign_tiles("member", "probe")
                )
            ),
        )
        .select(
            *_TILE_KEYS,
            "as_member",
            "probe",
            "band",
            "node",
            "root",
            "signature",
            "text",
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "as_member")
    )
    return map_partitions(tiles, verify_tiles, "a long, b long")


def _find_duplicate_pairs_in_tile(
    rows: Iterator[dict], settings: SimilaritySettings
) -> Iterator[tuple[int, int]]:
    """Yield one tile's cluster edges. Probes must come first and are buffered; members stream."""
    sides = groupby(rows, itemgetter("as_member"))
    only_members, first_side = next(sides)
    if only_members:
        return
    probes = list(first_side)
    signatures = np.array([probe["signature"] for probe in probes], np.int16)
    nodes = np.array([probe["node"] for probe in probes])
    # Track each probe's cluster after merges, and a representative probe for every cluster seen.
    probe_clusters = np.array([probe["root"] for probe in probes])
    representatives = {probe["root"]: index for index, probe in enumerate(probes)}
    get_probe_shingles = cache(
        lambda index: extract_shingles(probes[index]["text"], settings.shingle_words)
    )

    for member in (row for _, members in sides for row in members):
        root = member["root"]
        member_cluster = (
            probe_clusters[representatives[root]] if root in representatives else root
        )
        matches = signatures == np.array(member["signature"], np.int16)
        is_candidate = (matches.sum(axis=1) >= settings.min_agreement) & (
            probe_clusters != member_cluster
        )
        if member["probe"]:
            is_candidate &= nodes < member["node"]
        candidates = np.flatnonzero(is_candidate)
        if member["band"] is not None:
            band_matches = (
                matches[candidates]
                .reshape(-1, settings.bands, settings.band_size)
                .all(axis=2)
            )
            candidates = candidates[band_matches.argmax(axis=1) == member["band"]]
        if not len(candidates):
            continue
        shingles = extract_shingles(member["text"], settings.shingle_words)
        for index in candidates.tolist():
            if probe_clusters[index] == member_cluster:
                continue
            if (
                shingles.similarity(get_probe_shingles(index))
                >= settings.threshold - _FLOAT_TOLERANCE
            ):
                probe_clusters[probe_clusters == member_cluster] = probe_clusters[index]
                member_cluster, representatives[root] = probe_clusters[index], index
                yield root, probes[index]["root"]
