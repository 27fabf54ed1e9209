"""Connected components by hooking and pointer jumping.

A forest is a DataFrame with `node` and `root` columns and one row per non-root node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.session import materialize


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Set `output_col` to the root of `node_col`. A node missing from `forest` is its own root."""
    root_lookup = forest.select(
        F.col("node").alias(node_col), F.col("root").alias("listed_root")
    )
    joined = df.join(root_lookup, node_col, "left")
    return joined.withColumn(output_col, F.coalesce("listed_root", node_col)).drop(
        "listed_root"
    )


def flatten(parents: DataFrame) -> DataFrame:
    """Resolve acyclic `node` to `root` pointers to their final roots. Each pass halves every path."""
    forest = materialize(parents.select("node", "root"))
    while True:
        grandparents = materialize(with_root(forest, forest, "root", "further"))
        if grandparents.filter("further != root").count() == 0:
            return forest
        forest = grandparents.select("node", F.col("further").alias("root"))


def merge_components(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the trees of a flattened `forest` along `edges`, whose endpoints `a` and `b` are roots.

    Each root hooks to its smallest neighbour, if that is smaller than itself. Every tree merges
    with another within two passes, so the number of passes is logarithmic in the size of the
    largest component.
    """
    edges = materialize(edges.filter("a != b"))
    while edges.count():
        parent_links = edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        forest = flatten(forest.unionByName(parent_links).hint("rebalance"))
        relabelled_edges = with_root(
            with_root(edges, forest, "a", "a"), forest, "b", "b"
        )
        edges = materialize(relabelled_edges.filter("a != b"))
    return forest
