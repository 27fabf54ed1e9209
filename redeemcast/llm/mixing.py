"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count through that document, divided by the source's target. Sorting
by finish time interleaves the queues into one stream in which every segment has the target mix.
The stream is truncated at the total budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemcast.llm.columns import split_words
from redeemcast.operators.running_totals import with_running_total
from redeemcast.session import materialize, get_shuffle_partitions

_RANGES_PER_PARTITION = 4
_MAX_BROADCAST_BYTES = 8 * 2**20
_BYTES_PER_SOURCE = 64
_EPSILON = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: a mapping of source name to weight, where unlisted sources are excluded; or a list
            of weights assigned round-robin to the sources, sorted by code point with null last.
        budget: the size of the mix as a multiple of the corpus size.
        max_epochs: the maximum number of times a document may be drawn. A source's shortfall is
            redistributed to the others by weight. If all are exhausted, the mix is under budget.
        seed: the seed for the document order within each source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or not all(
            0 <= value < math.inf for value in (*values, self.budget)
        ):
            raise ValueError(
                "A recipe needs weights and a budget, all finite and not negative."
            )
        if self.max_epochs < 1:
            raise ValueError("A recipe needs at least one epoch.")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. Holds ids and sizes but no text.

    Attributes:
        sizes: `document` (a struct of `doc_id` and `source`) and `size` for each input row.
        targets: `queue` (a struct of `source`), `source_size` and `target` for each source.
        stream: `document`, `epoch`, `finish` and `position` for each draw. `position` is the
            stream's cumulative word count, including that draw.
    """

    sizes: DataFrame
    targets: DataFrame
    stream: DataFrame

    def amounts(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` per input row."""
        draw_counts = self.stream.groupBy("document").agg(F.count("*").alias("draws"))
        return (
            self.sizes.join(draw_counts, "document", "left")
            .join(self.targets, _source_key() == F.col("queue"))
            .select(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.coalesce("draws", F.lit(0))).alias("taken"),
                "document.source",
            )
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs` with all columns, once per draw, in stream order."""
        keyed_docs = docs.select(
            _document_key().alias("document"), F.struct("*").alias("row")
        )
        return (
            keyed_docs.join(self.stream, "document").orderBy("position").select("row.*")
        )


def plan_mix(docs: DataFrame, config: MixConfig, size: Column | None = None) -> MixPlan:
    """Build a sampling plan for `docs`. `size` defaults to the word count of `text`.

    Documents are never split. The stream never exceeds the budget, and each source's shortfall
    from its target is smaller than its next document. The plan depends only on the rows and config.

    Null is treated as a separate source. Rows with the same id and source, including nulls, are
    drawn together as one document. Documents of size 0, such as those with null text, are never
    drawn. Ties in finish time are broken by source. Texts of any length are counted in full, other
    columns are ignored, and empty input yields an empty mix.
    """
    size = F.size(split_words("text")) if size is None else F.greatest(size, F.lit(0))
    sizes = materialize(
        docs.select(_document_key().alias("document"), size.cast("long").alias("size"))
    )
    targets = materialize(_allocate_source_budgets(sizes, config))
    row_bytes = F.coalesce(F.octet_length("queue.source"), F.lit(0)) + _BYTES_PER_SOURCE
    budget, table_bytes = targets.agg(F.sum("target"), F.sum(row_bytes)).first()
    if (table_bytes or 0) <= _MAX_BROADCAST_BYTES:
        targets = F.broadcast(targets)

    stream = _assign_positions(_schedule_draws(sizes, targets, config))
    within_budget = stream.filter(
        F.col("position") <= int((budget or 0) * (1 + _EPSILON))
    )
    return MixPlan(
        sizes, targets, within_budget.select("document", "epoch", "finish", "position")
    )


def _document_key() -> Column:
    """Return a null-safe document join key. Null fields compare equal inside a struct."""
    return F.struct("doc_id", "source")


def _source_key() -> Column:
    return F.struct("document.source")


def _allocate_source_budgets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by water-filling: each source gets `min(capacity, weight * level)`.

    Sources saturate in order of capacity / weight. Each source yields a candidate level by assuming
    that all earlier sources are saturated. Wrong assumptions underestimate the level, so the
    maximum candidate is the correct one.
    """
    saturation_window = Window.orderBy(F.try_divide("capacity", "weight"), "queue")
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_window = Window.orderBy(
        F.try_divide("capacity", "weight").desc(), F.desc("queue")
    )
    budget = config.budget * F.sum("source_size").over(full_window)
    remaining_budget = budget - F.coalesce(
        F.sum("capacity").over(preceding_window), F.lit(0)
    )
    capacity = F.when(
        F.col("weight") > 0, config.max_epochs * F.col("source_size")
    ).otherwise(0)
    return (
        sizes.groupBy(_source_key().alias("queue"))
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(config.weights))
        .withColumn("capacity", capacity)
        .withColumn(
            "level",
            F.try_divide(remaining_budget, F.sum("weight").over(remaining_window)),
        )
        .withColumn("level", F.coalesce(F.max("level").over(full_window), F.lit(0.0)))
        .selectExpr("queue", "source_size", "least(capacity, weight * level) AS target")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("queue.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_idx = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[source_idx % len(weights)]


def _schedule_draws(
    sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return every candidate draw with its virtual `finish` time."""
    sort_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "epoch", "document"), 32
    )
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(sizes.sparkSession)
    draws = (
        sizes.filter("size > 0")
        .groupBy("document")
        .agg(F.sum("size").alias("size"))
        .join(targets.filter("target > 0"), _source_key() == F.col("queue"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(config.max_epochs))))
        .withColumn("place", sort_hash)
        .withColumn(
            "stretch",
            F.col("epoch") * num_ranges + F.shiftright(sort_hash * num_ranges, 32),
        )
    )
    order_cols = ["place", "document"]
    running_totals = with_running_total(
        draws, "sent", F.col("size"), ["queue"], "stretch", order_cols
    )
    return running_totals.selectExpr(
        "document", "epoch", "size", "sent / target AS finish"
    )


def _assign_positions(draws: DataFrame) -> DataFrame:
    """Add `position`, the running total of `size` in finish-time order.

    The sort is range-partitioned on finish time. Ranges are log-scaled so that each holds a small
    part of every source, even one that is much larger than its target.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(draws.sparkSession)
    bucketed = materialize(
        draws.withColumn("range", F.floor(num_ranges * F.log1p("finish")))
    )
    order_cols = ["finish", "document.source"]
    return with_running_total(
        bucketed, "position", F.col("size"), [], "range", order_cols
    )
