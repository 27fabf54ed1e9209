"""Streaming jobs that update labels and model quality metrics as outcomes arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from redeemcast.functions.dates import parse_date
from redeemcast.operators.auc import (
    roc_auc_from_counts,
    has_valid_label_and_score,
    merge_tallies,
    count_classes_by_score,
)
from redeemcast.operators.cleaning import RECEIPT_COLUMNS
from redeemcast.operators.measures import distinct_keys
from redeemcast.operators.reports import RECEIPT_KEY, label_by_reports, standing_reports
from redeemcast.plans.evaluation import RUN_KEYS, average_aucs
from redeemcast.session import materialize
from redeemcast.sources.stored_table import StoredTable
from redeemcast.streaming.job import BatchTable, StreamJob, upsert_by

_REPORT_COLUMNS = (*RECEIPT_KEY, "date_used", "sent_at", "update_id")
# Labelled receipts store the yyyyMMdd date as `received_ymd`. Arrival order distinguishes duplicates.
_STORED_KEY_COLUMNS = ("user_id", "coupon_id", "received_ymd")
_ARRIVAL_ORDER_COLUMNS = ("arrival_batch", "arrival_no")
_RUN_COUPON_KEY = (*RUN_KEYS, "coupon_id")


class LabelReceipts(StreamJob):
    """Label a stream of scoring receipts using a stream of purchase reports.

    A stream-stream join cannot retract a label. Instead, the current reports and the labelled
    receipts are both stored, and each batch writes only its new receipts and the earlier ones
    affected by its reports. A report that arrives before its receipt is buffered in the table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._standing = BatchTable(
            spark, f"{path}/reports", standing_reports, RECEIPT_KEY
        )
        self._labelled = BatchTable(
            spark,
            f"{path}/receipts",
            upsert_by(_ARRIVAL_ORDER_COLUMNS),
            _STORED_KEY_COLUMNS,
        )

    def writer(self, receipts_df: DataFrame, reports_df: DataFrame) -> DataStreamWriter:
        events_df = receipts_df.select(*RECEIPT_COLUMNS).unionByName(
            reports_df.select(*_REPORT_COLUMNS), allowMissingColumns=True
        )
        valid_df = events_df.filter(parse_date("date_received").isNotNull())
        return valid_df.writeStream.foreachBatch(self._process)

    def result(self) -> DataFrame:
        return self._labelled.read().select(*RECEIPT_COLUMNS, "date_used", "label")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = batch_df.filter("update_id IS NOT NULL").select(*_REPORT_COLUMNS)
        self._standing.write(standing_reports(reports_df), batch_id)

        receipts_df = batch_df.filter("update_id IS NULL").selectExpr(
            "user_id",
            "merchant_id",
            "coupon_id",
            "date_received AS received_ymd",
            f"{batch_id}L AS arrival_batch",
            "monotonically_increasing_id() AS arrival_no",
        )
        if self._labelled.last_batch_id() >= 0:
            report_keys_df = materialize(
                distinct_keys(reports_df, RECEIPT_KEY).toDF(*_STORED_KEY_COLUMNS)
            )
            affected_receipts_df = self._labelled.look_up(
                report_keys_df, before=batch_id
            )
            receipts_df = receipts_df.unionByName(
                affected_receipts_df.select(*receipts_df.columns)
            )
        receipts_df = materialize(
            receipts_df.withColumn("date_received", F.col("received_ymd"))
        )
        current_reports_df = self._standing.look_up(
            distinct_keys(receipts_df, RECEIPT_KEY)
        )
        self._labelled.write(
            label_by_reports(receipts_df, current_reports_df), batch_id
        )


class MonitorAuc(StreamJob):
    """Maintain each run's exact mean per-coupon AUC over a stream of labelled scores.

    Per-batch AUCs cannot be merged, but class counts per score can. Each batch appends its counts,
    then reads the totals once for only the affected coupons and recomputes their AUCs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        merge_counts = partial(merge_tallies, keys=_RUN_COUPON_KEY)
        self._tallies = BatchTable(
            spark, f"{path}/tallies", merge_counts, _RUN_COUPON_KEY
        )
        self._coupons = BatchTable(spark, f"{path}/coupons", upsert_by(_RUN_COUPON_KEY))
        self._metric = StoredTable(spark, f"{path}/metric")

    def writer(self, scores_df: DataFrame) -> DataStreamWriter:
        return scores_df.filter(has_valid_label_and_score()).writeStream.foreachBatch(
            self._process
        )

    def result(self) -> DataFrame:
        return self._metric.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tallies.write(count_classes_by_score(batch_df, _RUN_COUPON_KEY), batch_id)
        changed_keys_df = materialize(distinct_keys(batch_df, _RUN_COUPON_KEY))
        counts_df = materialize(self._tallies.look_up(changed_keys_df))
        self._coupons.write(roc_auc_from_counts(counts_df, _RUN_COUPON_KEY), batch_id)
        metrics_df = average_aucs(self._coupons.read(), RUN_KEYS)
        self._metric.replace_all(
            metrics_df.select(*RUN_KEYS, "receipts", "coupons", "mean_auc")
        )
