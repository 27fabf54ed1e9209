"""Running counts over a stream of raw log rows."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from redeemcast.operators.cleaning import extract_receipts
from redeemcast.streaming.job import BatchTable, StreamJob, upsert_by

_DEDUPLICATION_SALTS = 64


class RunningAggregate(StreamJob):
    """A stateful aggregation of receipts. Each micro-batch upserts the keys that it changed."""

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = BatchTable(spark, f"{path}/table", upsert_by(self.keys))

    @abstractmethod
    def aggregate(self, receipts_df: DataFrame) -> DataFrame:
        """Aggregate receipts to one row per key."""

    def writer(self, log_df: DataFrame) -> DataStreamWriter:
        update_writer = self.aggregate(extract_receipts(log_df)).writeStream.outputMode(
            "update"
        )
        return update_writer.foreachBatch(self._table.write)

    def result(self) -> DataFrame:
        return self._table.read()


class MerchantDaily(RunningAggregate):
    """Aggregate receipt counts, coupon mix and redemptions per merchant and receipt date."""

    keys = ("merchant_id", "date_received")

    def aggregate(self, receipts_df: DataFrame) -> DataFrame:
        return (
            receipts_df.groupBy(*self.keys)
            .agg(
                F.count("*").alias("received"),
                F.sum("is_threshold").alias("threshold_received"),
                F.sum("label").alias("redeemed"),
            )
            .selectExpr("*", "redeemed / received AS redeemed_share")
        )


class SameDayRepeats(RunningAggregate):
    """Find users who received the same coupon more than once in a day, however late rows arrive."""

    keys = ("user_id", "coupon_id", "date_received")

    def aggregate(self, receipts_df: DataFrame) -> DataFrame:
        counts_df = receipts_df.groupBy(*self.keys).agg(F.count("*").alias("received"))
        return counts_df.filter("received > 1")


class UserActivity(RunningAggregate):
    """Aggregate receipt counts, coupon mix, distinct coupons, and first and last dates per user."""

    keys = ("user_id",)

    def aggregate(self, receipts_df: DataFrame) -> DataFrame:
        # Count distinct coupons by deduplicating (user, coupon) pairs, so no state entry holds a
        # user's full set. Deduplication has no map-side combine, so run a salted pass first.
        salt_sql = f"spark_partition_id() % {_DEDUPLICATION_SALTS} AS salt"
        distinct_pairs_df = (
            receipts_df.selectExpr("user_id", "coupon_id", salt_sql)
            .dropDuplicates()
            .drop("salt")
            .dropDuplicates()
        )
        return (
            receipts_df.select("user_id", "date_received", "is_threshold")
            .unionByName(distinct_pairs_df, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.expr("count(date_received) AS received"),
                F.expr("count_if(is_threshold = 1) AS threshold_received"),
                F.expr("count_if(is_threshold = 0) AS plain_received"),
                F.expr("count(coupon_id) AS coupons"),
                F.expr("min(date_received) AS first_day"),
                F.expr("max(date_received) AS last_day"),
            )
        )
