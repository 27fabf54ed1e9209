"""Features and predictions for a stream of raw scoring receipts."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from redeemcast.features import history
from redeemcast.features.builder import aggregate_group, with_features
from redeemcast.features.catalogue import HISTORY_FEATURES, STANDARD_FEATURES
from redeemcast.features.groups import FeatureGroup
from redeemcast.features.matrix import MATRIX_ID_COLUMNS, finalize_matrix
from redeemcast.models.trees import StoredEnsemble, sigmoid
from redeemcast.operators.cleaning import RECEIPT_COLUMNS, clean_and_label
from redeemcast.operators.folds import HISTORY, LABEL, TEST, Fold, assign_folds
from redeemcast.operators.hot_keys import find_hot_keys
from redeemcast.operators.lookup import join_profile
from redeemcast.operators.measures import get_measure_defaults, distinct_keys
from redeemcast.session import run_in_parallel
from redeemcast.sources.buckets import cluster_by_bucket, lookup_by_keys
from redeemcast.sources.stored_table import StoredTable
from redeemcast.streaming.job import BatchTable, StreamJob


class AttachHistory(StreamJob):
    """Enrich incoming receipts with history features and append them to a table.

    The history is static, so its profiles are computed and persisted once, on the first run.
    Micro-batches only look up the keys they need, including after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labelled: DataFrame,
        fold: Fold = TEST,
        features: Sequence[str] = HISTORY_FEATURES,
    ) -> None:
        super().__init__(spark, path)
        self._log = clean_and_label(labelled)
        self._fold = fold
        self._features = features
        groups = (group.narrowed_to(features) for group in history.GROUPS)
        self._profiles = [
            (group, StoredTable(spark, f"{path}/profiles/{'-'.join(group.keys)}"))
            for group in groups
            if group.measures
        ]
        self._receipts = BatchTable(spark, f"{path}/receipts")

    def writer(self, scoring_stream: DataFrame) -> DataStreamWriter:
        history_df = assign_folds(self._log, [self._fold], roles=[HISTORY])

        def write_profile_if_missing(profile: tuple[FeatureGroup, StoredTable]) -> None:
            group, table = profile
            if not table.exists():
                table.replace_all(
                    cluster_by_bucket(
                        aggregate_group(history_df, group).drop("fold"), group.keys
                    )
                )

        run_in_parallel(self.spark, write_profile_if_missing, self._profiles)
        return scoring_stream.writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        return self._receipts.read().selectExpr(*RECEIPT_COLUMNS, *self._features)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        receipts_df = assign_folds(
            self._log, [self._fold], clean_and_label(batch_df), roles=[LABEL]
        )
        hot_keys = find_hot_keys(
            receipts_df, [group.keys for group, _ in self._profiles]
        )
        for group, table in self._profiles:
            # For a small batch, Spark broadcasts the keys and avoids shuffling the profile table.
            profile_df = lookup_by_keys(
                table.read(), distinct_keys(batch_df, group.keys), group.keys
            )
            defaults = get_measure_defaults(group.measures)
            receipts_df = join_profile(
                receipts_df, profile_df, group.keys, defaults, hot_keys
            )
            receipts_df = receipts_df.withColumns(group.derived_columns())
        self._receipts.write(receipts_df, batch_id)


class RescoreMonth(AttachHistory):
    """Refresh a stored ensemble's predictions as receipts arrive for the scoring period.

    History features are computed once per receipt. Label-window features change as more receipts
    arrive: the counts per merchant and discount rate mean that one micro-batch affects nearly
    every earlier receipt. Micro-batches therefore only persist their receipts, and all
    predictions are overwritten once the backlog has been processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labelled: DataFrame,
        ensemble: StoredEnsemble,
        fold: Fold = TEST,
    ) -> None:
        super().__init__(
            spark, path, labelled, fold, ensemble.tested(STANDARD_FEATURES)
        )
        self._ensemble = ensemble
        self._predictions = StoredTable(spark, f"{path}/predictions")

    def result(self) -> DataFrame:
        return self._predictions.read()

    def follow(self, *streams: DataFrame, every: str) -> None:
        epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(every).cast(
            "interval"
        )
        (interval_ms,) = (
            self.spark.range(1).select(F.unix_millis(epoch_plus_interval)).first()
        )
        while True:
            self.drain(*streams)
            time.sleep(interval_ms / 1000)

    def drain(self, *streams: DataFrame) -> None:
        super().drain(*streams)
        latest_batch_id = self._receipts.last_batch_id()
        if latest_batch_id > self._predictions.last_batch_id():
            receipts_df = with_features(self._receipts.read(), self._features)
            matrix_df = finalize_matrix(receipts_df, self._features)
            scored_df = self._ensemble.with_margin(matrix_df, self._features)
            prob = sigmoid(F.col("margin")).alias("prob")
            self._predictions.replace_all(
                scored_df.select(*MATRIX_ID_COLUMNS, prob), latest_batch_id
            )
