"""Early stopping: find the boosting round after which validation error stops improving."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.models.blocks import BinnedTree, ExampleBlock
from redeemcast.models.examples import BinnedDataset
from redeemcast.models.margin_auc import margin_auc

DEFAULT_PATIENCE = 5
_RADIX = 2.0**20


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The validation error for each round up to the stopping point, and the best round."""

    errors: Mapping[int, float]
    best: int | None


def mean_squared_error(examples: BinnedDataset) -> float:
    """Return the MSE of the margins.

    The sum is exact (fixed-point), so a no-op tree cannot be mistaken for an improvement.
    """

    def sum_squared_errors(block: ExampleBlock) -> np.ndarray:
        frac_part, int_part = np.modf((block.margins - block.labels) ** 2 * _RADIX)
        terms = np.stack(
            [np.ones_like(int_part), int_part, np.rint(frac_part * _RADIX)]
        )
        return terms.astype(np.int64) @ block.copies

    num_rows, int_part, frac_part = examples.total(sum_squared_errors).tolist()
    return (int_part + frac_part / _RADIX) / _RADIX / num_rows


def negative_auc(examples: BinnedDataset) -> float:
    """Return the exact AUC of the margins, negated so that lower is better.

    With only one class the result is always -0.5, so no round counts as an improvement.
    """
    auc = margin_auc(examples)
    return -0.5 if auc is None else -auc


@dataclass(frozen=True)
class EarlyStopping:
    """Stops training when `error` on `held_out` has not improved for `patience` consecutive trees.

    If `held_out` is empty, training stops after `patience` trees and there is no best round.
    """

    held_out: DataFrame
    error: Callable[[BinnedDataset], float] = mean_squared_error
    patience: int = DEFAULT_PATIENCE


class ValidationMonitor:
    """Tracks validation error during training. Round 0 is the warm-start model, if any."""

    def __init__(
        self,
        stop: EarlyStopping,
        create_dataset: Callable[[DataFrame, int], BinnedDataset],
        has_round_zero: bool,
    ) -> None:
        num_rows = stop.held_out.count()
        self._stop = stop
        self._examples = create_dataset(stop.held_out, num_rows) if num_rows else None
        self._errors = (
            {0: stop.error(self._examples)} if num_rows and has_round_zero else {}
        )

    @property
    def replay(self) -> EarlyStoppingResult:
        return apply_early_stopping(self._errors, self._stop.patience)

    @property
    def last_round(self) -> int:
        """The last round to run if the error does not improve any further."""
        return (self.replay.best or 0) + self._stop.patience

    def add(self, tree: BinnedTree) -> None:
        if self._examples:
            self._examples.add(tree)
            self._errors[max(self._errors, default=0) + 1] = self._stop.error(
                self._examples
            )


def squared_error_by_tree(staged_df: DataFrame, prediction: Column) -> dict[int, float]:
    """Compute the mean squared error of `prediction` against `label` per `tree_no` in one pass.

    Partition sums are added as decimals, making the result independent of their order. A tree that
    changes no predictions therefore cannot be mistaken for an improvement.
    """
    partition_sums_df = (
        staged_df.withColumn("miss", prediction - F.col("label"))
        .groupBy("tree_no", F.spark_partition_id().alias("part"))
        .agg(
            F.expr("CAST(sum(miss * miss) AS DECIMAL(35, 20)) AS error"),
            F.expr("count(*) AS receipts"),
        )
    )
    mse_df = partition_sums_df.groupBy("tree_no").agg(
        F.expr("double(sum(error)) / sum(receipts)")
    )
    return dict(mse_df.collect())


def apply_early_stopping(
    errors: Mapping[int, float], patience: int = DEFAULT_PATIENCE
) -> EarlyStoppingResult:
    """Scan `errors` in tree order until `patience` consecutive trees fail to beat the best."""
    history, best_round, stalled_rounds = {}, None, 0
    for tree_no, error in sorted(errors.items()):
        history[tree_no] = error
        if best_round is None or error < history[best_round]:
            best_round, stalled_rounds = tree_no, 0
        else:
            stalled_rounds += 1
        if stalled_rounds == patience:
            break
    return EarlyStoppingResult(history, best_round)
