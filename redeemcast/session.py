"""Spark session defaults and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
PARALLEL_JOBS_CONF = "spark.redeemcast.parallelJobs"
_DEFAULT_PARALLEL_JOBS = 6

_Item = TypeVar("_Item")
_Outcome = TypeVar("_Outcome")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # AQE regenerates the plan description on every replan, dozens of times per feature matrix.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated classes across folds and batches; one feature matrix has over a hundred.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM won't JIT-compile longer methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site per expression is slow for DataFrames with a hundred columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with this library's defaults. Jobs also run on any other session."""
    options = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("redeemcast").config(map=options).getOrCreate()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as one per fold, without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet to `path` or the checkpoint directory and read it back.

    Prefer this to `materialize` for wide, frequently read data: a checkpoint uses eight bytes per
    number and needs a full scan even to count rows.
    """
    path = path or new_scratch_path(df.sparkSession, "columns")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, func: Callable[[_Item], _Outcome], items: Iterable[_Item]
) -> list[_Outcome]:
    """Run independent Spark jobs concurrently to improve cluster utilization."""
    max_workers = int(spark.conf.get(PARALLEL_JOBS_CONF, str(_DEFAULT_PARALLEL_JOBS)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's part of `spark.checkpoint.dir`.

    A local session may leave the setting out and gets a temporary folder. A cluster may not,
    because no executor could read what another had written.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and not _is_subdirectory(current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _is_subdirectory(directory: str, parent: str) -> bool:
    """Return whether `directory` is directly under `parent`, comparing URI paths only.

    Spark reports `directory` with a scheme and host, which the configured `parent` may omit.
    """
    actual_parent = posixpath.dirname(urlparse(directory).path)
    return actual_parent.endswith(posixpath.normpath(urlparse(parent).path or "/"))


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="redeemcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
