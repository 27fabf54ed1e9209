"""Tree ensembles stored as a node table, independent of the training algorithm."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemcast.session import materialize, create_literal_df
from redeemcast.sources.schemas import TREE_NODES_SCHEMA, enforce_schema

# Evaluates to zero. The lambda excludes the projection from whole-stage codegen, which would put
# all trees into one method too large to compile; regular expression codegen splits them up.
_OPAQUE_ZERO_SQL = "transform(array(0D), zero -> zero)[0]"


class Node(NamedTuple):
    """A split on `feature` at threshold `value`, or a leaf with that value if `feature` is None."""

    feature: str | None
    value: float
    null_goes_left: bool = False


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeEnsemble:
    """In-memory trees keyed by `tree_no`. The root is node 1; node n has children 2n and 2n + 1.

    Values below a split's threshold go left. Nulls and features missing from the input follow
    `null_goes_left`. A path that reaches a missing node contributes 0.
    """

    trees: Mapping[int, Tree]

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> TreeEnsemble:
        """Collect a node table to the driver. Use `StoredEnsemble` for tables of unknown size."""
        trees = defaultdict(dict)
        for tree_no, node_no, *node in nodes_df.select(
            *TREE_NODES_SCHEMA.names
        ).collect():
            trees[tree_no][node_no] = Node(*node)
        return cls(dict(trees))

    def to_nodes(self, spark: SparkSession) -> DataFrame:
        """Convert the ensemble to a node table that `StoredEnsemble` can read."""
        rows = (
            (tree_no, node_no, *node)
            for tree_no, tree in self.trees.items()
            for node_no, node in tree.items()
        )
        return create_literal_df(spark, rows, TREE_NODES_SCHEMA.simpleString())

    def up_to(self, last_tree_no: int) -> TreeEnsemble:
        """Return the ensemble truncated after tree `last_tree_no`."""
        return TreeEnsemble(
            {
                tree_no: tree
                for tree_no, tree in self.trees.items()
                if tree_no <= last_tree_no
            }
        )

    def runs(self, batch_size: int) -> Iterator[TreeEnsemble]:
        """Yield the trees in order, in batches of up to `batch_size`."""
        sorted_trees = sorted(self.trees.items())
        for start in range(0, len(sorted_trees), batch_size):
            yield TreeEnsemble(dict(sorted_trees[start : start + batch_size]))

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature."""
        node_features = (
            node.feature for tree in self.trees.values() for node in tree.values()
        )
        return Counter(feature for feature in node_features if feature is not None)

    def margin(self, features: Collection[str]) -> Column:
        """Return a column that sums each row's leaf values, using the given feature columns."""
        return F.expr(
            _prevent_subexpression_elimination(
                _balanced_sum(["0D", *self._leaves(features)])
            )
        )

    def staged_margins(
        self, df: DataFrame, features: Collection[str], *keep_cols: str
    ) -> DataFrame:
        """Return one row per input row and `tree_no`, with `keep_cols` and the cumulative `margin`.

        Prefix sums are computed within blocks of trees and then across blocks, so the query plan
        does not grow quadratically with the number of trees.
        """
        tree_cols = [f"tree_{i}" for i in range(len(self.trees))]
        block_size = math.isqrt(len(tree_cols)) + 1
        tree_exprs = [f"{_OPAQUE_ZERO_SQL} AS start"]
        block_sums = ["start"]
        prefix_sums = []
        for i, (name, tree_sql) in enumerate(
            zip(tree_cols, self._leaves(features), strict=True)
        ):
            block_start = i - i % block_size
            tree_exprs.append(
                f"{_prevent_subexpression_elimination(tree_sql)} AS {name}"
            )
            block_sums.append(
                f"{' + '.join(['start', *tree_cols[block_start : i + 1]])} AS {name}"
            )
            prefix_sums.append(
                " + ".join(
                    [*tree_cols[block_size - 1 : block_start : block_size], name]
                )
            )
        tree_nos_sql = ", ".join(f"{tree_no}L" for tree_no in sorted(self.trees))
        return (
            df.selectExpr(*keep_cols, *tree_exprs)
            .selectExpr(*keep_cols, *block_sums)
            .selectExpr(
                *keep_cols,
                f"posexplode(array({', '.join(prefix_sums)})) AS (position, margin)",
            )
            .selectExpr(
                *keep_cols, f"array({tree_nos_sql})[position] AS tree_no", "margin"
            )
        )

    def count_walk_ends(
        self, df: DataFrame, features: Collection[str]
    ) -> dict[tuple[int, int], int]:
        """Count rows per `tree_no` and terminal node (a leaf or a missing node)."""
        terminals, indexed_trees = [], {}
        for tree_no, tree in self.trees.items():
            splits = {
                node_no: node
                for node_no, node in tree.items()
                if node.feature is not None
            }
            referenced_nodes = {
                1,
                *(2 * node_no + side for node_no in splits for side in (0, 1)),
            }
            indexed_trees[tree_no] = dict(splits)
            for node_no in referenced_nodes - splits.keys():
                indexed_trees[tree_no][node_no] = Node(None, float(len(terminals)))
                terminals.append((tree_no, node_no))
        indices_sql = ", ".join(TreeEnsemble(indexed_trees)._leaves(features))
        indices_df = df.selectExpr(
            f"explode(transform(array({indices_sql}), mark -> int(mark))) AS mark"
        )
        return {
            terminals[i]: count
            for i, count in indices_df.groupBy("mark").count().collect()
        }

    def _leaves(self, features: Collection[str]) -> list[str]:
        return [
            _tree_to_sql(self.trees[tree_no], 1, features)
            for tree_no in sorted(self.trees)
        ]


class StoredEnsemble:
    """An ensemble backed by a node table of any size, applied in groups to limit query plan size.

    A group holds the consecutive trees that start within the same range of `group_nodes` nodes.
    Groups are loaded one at a time, and rows are materialized with their cumulative margin between
    groups.
    """

    def __init__(self, nodes_df: DataFrame, group_nodes: int = 20_000) -> None:
        self._nodes = enforce_schema(nodes_df, TREE_NODES_SCHEMA, "tree nodes")
        # The window is unpartitioned, but its input is only one row per tree.
        group_expr = (
            f"(sum(nodes) OVER (ORDER BY tree_no) - nodes) DIV {group_nodes} AS group"
        )
        groups = sorted(
            self._nodes.groupBy("tree_no")
            .agg(
                F.count("*").alias("nodes"),
                F.collect_set("feature_name").alias("names"),
            )
            .selectExpr("*", group_expr)
            .selectExpr("group", "tree_no", "explode_outer(names) AS name")
            .groupBy("group")
            .agg(F.min("tree_no"), F.max("tree_no"), F.collect_set("name"))
            .collect()
        )
        self._spans = [(first, last) for _, first, last, _ in groups]
        self._tested = {name for *_, names in groups for name in names}

    def tested(self, features: Sequence[str]) -> list[str]:
        """Return the `features` used by at least one split. The others need not be computed."""
        return [name for name in features if name in self._tested]

    def groups(self) -> Iterator[TreeEnsemble]:
        """Lazily load and yield each group of trees in order."""
        for first, last in self._spans:
            yield TreeEnsemble.from_nodes(
                self._nodes.filter(F.col("tree_no").between(first, last))
            )

    def steps(
        self, df: DataFrame, features: Collection[str]
    ) -> Iterator[tuple[TreeEnsemble, DataFrame]]:
        """Yield each group, paired with `df` plus the cumulative `margin` of all earlier groups."""
        df = df.withColumn("margin", F.lit(0.0))
        previous_group = None
        for group in self.groups():
            if previous_group is not None:
                df = materialize(_add_group_margin(df, previous_group, features))
            yield group, df
            previous_group = group

    def with_margin(self, df: DataFrame, features: Collection[str]) -> DataFrame:
        """Add a `margin` column summed over all trees, using the given feature columns."""
        scored_df = df.withColumn("margin", F.lit(0.0))
        for group, partial_df in self.steps(df, features):
            scored_df = _add_group_margin(partial_df, group, features)
        return scored_df


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def rank_features_by_split_count(nodes_df: DataFrame) -> DataFrame:
    """Rank the features used in splits by split count (`importance`). Ties share a rank."""
    splits_by_feature = nodes_df.filter("feature_name IS NOT NULL").groupBy(
        "feature_name"
    )
    # The window is unpartitioned, but its input is only one row per feature.
    rank = F.rank().over(Window.orderBy(F.desc("importance")))
    return (
        splits_by_feature.agg(F.count("*").alias("importance"))
        .withColumn("importance_rank", rank)
        .orderBy("importance_rank", "feature_name")
    )


def _add_group_margin(
    df: DataFrame, group: TreeEnsemble, features: Collection[str]
) -> DataFrame:
    return df.withColumn("margin", F.col("margin") + group.margin(features))


def _tree_to_sql(tree: Tree, node_no: int, features: Collection[str]) -> str:
    """Compile the subtree at `node_no` to SQL. Only names listed in `features` are interpolated."""
    node = tree.get(node_no, Node(None, 0.0))
    value = f"double('{node.value!r}')"
    if node.feature is None:
        return value
    left, right = (
        _tree_to_sql(tree, child, features) for child in (2 * node_no, 2 * node_no + 1)
    )
    if node.feature not in features:
        return left if node.null_goes_left else right
    if node.null_goes_left:
        return f"IF({node.feature} >= {value}, {right}, {left})"
    return f"IF({node.feature} < {value}, {left}, {right})"


def _prevent_subexpression_elimination(expr: str) -> str:
    """Wrap `expr` in an always-true condition to prevent subexpression elimination across trees.

    Otherwise every task would search the trees for common split conditions and evaluate them even
    for rows that never reach those splits.
    """
    return f"coalesce(CASE WHEN {_OPAQUE_ZERO_SQL} = 0 THEN {expr} END, 0D)"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum `terms` as a balanced tree, since a long chain would overflow the analyzer's stack."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
