"""Time-forward processing of hash trees (Chiang et al., "External-Memory Graph Algorithms", 1995).

Nodes never look up their children. They are visited in id order, and each reads the messages from
earlier nodes off the head of a priority queue. In the forward pass, a node receives its children's
digests. In the backward pass, it receives its proof, which is a suffix of every descendant's proof.

A node is identified by its tier, tree, block, and level and index within the block. The queue is
external: it is materialized to shared storage as one table per tier, and Spark's shuffle sorts each
tier by tree and block. Only the current block's messages are held in memory, in a heap. Blocks in
the same tier are independent, so they are processed in parallel regardless of tree size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redeemcast.operators.running_totals import with_range_buckets, with_running_total
from redeemcast.session import materialize

PROOF_TYPE = "array<struct<left: string, right: string>>"
_ARROW_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_MESSAGE_SCHEMA = "tree string, position long, width long, digest string"

_NodeId = tuple[int, int]
_Proof = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with `fan_out` children per node and `block_levels` levels per block.

    `block_levels` does not affect the results.
    """

    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a block for one level."
            )

    @property
    def block_width(self) -> int:
        return self.fan_out**self.block_levels

    def blocks_in(self, width: int) -> int:
        return -(-width // self.block_width)


class MerkleForest:
    """One Merkle tree per `tree` value in `leaves`, which also has `digest` and `row` columns.

    The constructor runs the forward pass and stores each `tree` and its root `digest` in `tops`.
    """

    def __init__(
        self, leaves: DataFrame, order: Sequence[str], shape: TreeShape
    ) -> None:
        def compute_block_root(block: pa.Table) -> pa.Table:
            first_row = (
                block.select(["tree", "position", "width"]).slice(0, 1).to_pylist()[0]
            )
            root = {
                "position": first_row["position"] // shape.block_width,
                "width": shape.blocks_in(first_row["width"]),
                "digest": _hash_block(block, shape)[0],
            }
            return pa.Table.from_pylist([first_row | root])

        self._shape, self._tiers = shape, []
        # The Python UDF returns every field as nullable, so the input fields must be nullable too.
        tier = materialize(
            _with_leaf_positions(
                leaves.withColumn("row", _as_nullable(leaves, "row")), order
            )
        )
        max_width = tier.agg(F.max("width")).first()[0] or 0
        while max_width > 1 or not self._tiers:
            self._tiers.append(tier)
            blocks = self._blocks(tier.drop("row"))
            tier = materialize(blocks.applyInArrow(compute_block_root, _MESSAGE_SCHEMA))
            max_width = shape.blocks_in(max_width)
        self.tops = tier.select("tree", "digest")

    def proofs(self, roots: DataFrame) -> DataFrame:
        """Run the backward pass, propagating each `tree`'s root `proof` and `note` to its leaves.

        Returns each leaf's `row`, `digest`, `note` and `proof`.
        """
        shape = self._shape

        def propagate_proofs(block: pa.Table, parent: pa.Table) -> pa.Table:
            suffix = tuple(
                (step["left"], step["right"]) for step in parent["proof"][0].as_py()
            )
            proofs = dict(_generate_proofs(_hash_block(block, shape)[1], suffix, shape))
            proof_array = pa.array(
                [proofs[index] for index in _leaf_indices(block, shape)],
                _ARROW_PROOF_TYPE,
            )
            notes = parent["note"].take([0] * len(block))
            return (
                block.drop("block")
                .append_column("note", notes)
                .append_column("proof", proof_array)
            )

        messages = roots.withColumns(
            {"position": F.expr("0L"), "note": _as_nullable(roots, "note")}
        )
        for tier in reversed(self._tiers):
            parents = messages.selectExpr(
                "tree AS to_tree", "position AS to_block", "note", "proof"
            )
            schema = StructType([*tier.schema, *parents.schema[2:]]).toNullable()
            blocks = self._blocks(tier).cogroup(parents.groupBy("to_tree", "to_block"))
            messages = blocks.applyInArrow(propagate_proofs, schema)
        return messages.select("row", "digest", "note", "proof")

    def _blocks(self, tier: DataFrame) -> GroupedData:
        block_id = F.expr(f"position DIV {self._shape.block_width}")
        return tier.withColumn("block", block_id).groupBy("tree", "block")


def _as_nullable(df: DataFrame, name: str) -> Column:
    return F.col(name).cast(df.schema.toNullable()[name].dataType)


def _with_leaf_positions(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each leaf's zero-based `position` and its tree's leaf count, `width`."""
    # A unique tiebreaker lets range buckets split any number of leaves with equal sort keys.
    leaves = materialize(leaves.withColumn("serial", F.monotonically_increasing_id()))
    order = [*order, "serial"]
    bucketed = with_range_buckets(leaves, ["tree", *order])
    numbered = with_running_total(
        bucketed, "count", F.lit(1), ["tree"], "stretch", order
    )
    widths = materialize(leaves.groupBy("tree").agg(F.count("*").alias("width")))
    with_widths = numbered.join(widths, "tree")
    return with_widths.selectExpr(
        "tree", "count - 1 AS position", "width", "digest", "row"
    )


def _hash_block(
    block: pa.Table, shape: TreeShape
) -> tuple[str, dict[_NodeId, list[str]]]:
    """Return a block's root digest and the child digests of each of its internal nodes."""
    # Block height depends on the tree's width, even if the block reduces to one node earlier.
    span = min(block["width"][0].as_py(), shape.block_width)
    leaves = zip(_leaf_indices(block, shape), block["digest"].to_pylist())
    queue = [((1, index // shape.fan_out), index, digest) for index, digest in leaves]
    heapify(queue)
    child_digests = {}
    while True:
        level, index = node_id = queue[0][0]
        if shape.fan_out ** (level - 1) >= span:
            return queue[0][-1], child_digests
        children = child_digests[node_id] = []
        while queue and queue[0][0] == node_id:
            children.append(heappop(queue)[-1])
        digest = sha256("".join(children).encode()).hexdigest()
        heappush(queue, ((level + 1, index // shape.fan_out), index, digest))


def _generate_proofs(
    child_digests: dict[_NodeId, list[str]], suffix: _Proof, shape: TreeShape
) -> Iterator[tuple[int, _Proof]]:
    """Yield each leaf's index and proof. Node ids are negated to make the queue a max-heap."""
    root_level, _ = max(child_digests, default=(0, 0))
    queue = [((-root_level, 0), suffix)]
    while queue:
        negated_id, proof = heappop(queue)
        level, index = -negated_id[0], -negated_id[1]
        if level == 0:
            yield index, proof
            continue
        children = child_digests[level, index]
        for offset in range(len(children)):
            step = "".join(children[:offset]), "".join(children[offset + 1 :])
            heappush(
                queue, ((1 - level, -(index * shape.fan_out + offset)), (step, *proof))
            )


def _leaf_indices(block: pa.Table, shape: TreeShape) -> list[int]:
    return (block["position"].to_numpy() % shape.block_width).tolist()
