"""Shared streaming infrastructure: job directories, checkpoints and idempotent batch tables."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from redeemcast.operators.ranking import greatest_per_key
from redeemcast.sources.buckets import BUCKET, cluster_by_bucket, lookup_by_keys
from redeemcast.sources.stored_table import StoredTable

_BATCH_ID_COLUMN = "batch_id"
_QUERY_START_LOCK = threading.Lock()
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under `path`.

    Restarting with the same path resumes from the checkpoint. Spark then replays the micro-batch
    that was in progress, so every job's writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def drain(self, *streams: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self._run(streams, availableNow=True)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available data with `drain` and return the result."""
        self.drain(*streams)
        return self.result()

    def follow(self, *streams: DataFrame, every: str) -> None:
        """Run until interrupted, with `every` as the trigger interval, such as "5 minutes"."""
        self._run(streams, processingTime=every)

    def _run(self, streams: Sequence[DataFrame], **trigger_options) -> None:
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        with _QUERY_START_LOCK, _temporary_conf_defaults(
            self.spark, _ROCKSDB_STATE_CONF
        ):
            query = writer.trigger(**trigger_options).start()
        query.awaitTermination()


class BatchTable:
    """A stored table with one partition per micro-batch. A replayed batch replaces its partition.

    Compaction is tiered: every `fan_in` batches are merged into one partition, every `fan_in` of
    those are merged again, and so on. Both the partition count and write amplification therefore
    grow only logarithmically with the number of batches.

    `merge` reduces rows from multiple batches to their current state during reads and compaction.
    `keys` are the lookup key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        keys: Sequence[str] = (),
        fan_in: int = 8,
    ) -> None:
        self._table = StoredTable(spark, path, _BATCH_ID_COLUMN)
        self._merge = merge
        self._keys = keys
        self._fan_in = fan_in

    def last_batch_id(self) -> int:
        """Return the ID of the most recently written batch, or -1 if there is none."""
        return self._table.last_batch_id()

    def write(self, df: DataFrame, batch_id: int) -> None:
        tier_size = 1
        while batch_id and batch_id % (tier_size * self._fan_in) == 0:
            tier_size *= self._fan_in
        to_compact = [
            batch
            for batch in self._batches(before=batch_id)
            if batch >= batch_id - tier_size
        ]
        if len(to_compact) > 1:
            compacted_df = self._current(self._table.read(to_compact), to_compact)
            self._table.replace_partitions(
                self._as_stored(compacted_df, max(to_compact)), emptied=to_compact
            )
        self._table.replace_partitions(
            self._as_stored(df, batch_id), [batch_id], batch_id
        )

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self._current(self._table.read(), self._batches())

    def look_up(self, keys_df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the state of the distinct keys in `keys_df`, optionally from `before` a batch."""
        batch_ids = self._batches(before)
        return self._current(
            lookup_by_keys(self._table.read(batch_ids), keys_df, self._keys), batch_ids
        )

    def _batches(self, before: float = math.inf) -> list[int]:
        return [
            batch_id
            for batch_id in map(int, self._table.partitions())
            if batch_id < before
        ]

    def _current(self, df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        if self._merge and len(batch_ids) > 1:
            df = self._merge(df)
        return df.drop(_BATCH_ID_COLUMN, BUCKET)

    def _as_stored(self, df: DataFrame, batch_id: int) -> DataFrame:
        df = cluster_by_bucket(df, self._keys) if self._keys else df
        return df.selectExpr("*", f"{batch_id}L AS {_BATCH_ID_COLUMN}")


def upsert_by(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a `BatchTable` merge function that keeps the latest row for each key."""
    return lambda df: greatest_per_key(df, keys, [_BATCH_ID_COLUMN])


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A query copies the session config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
